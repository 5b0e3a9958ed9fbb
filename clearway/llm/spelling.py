"""Spelling variants: words that differ by one letter, and the form they most likely stand for.

Words hang on a trie, whose edges are a distributed table.  Every word walks it
from its middle down, and each branch beside its own path costs the one edit
allowed; after that the rest must match.  A word's first half is searched the same
way on a trie of reversed words: one edit leaves one half intact, so no walk
passes the crowded top of the trie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearway.session import materialize

#: A-Z in lower case; Latin-1 bytes that are no letter from A to Z or from U+00C0 on become spaces.
LETTERS = bytes(i if i >= 0xC0 or chr(i) in "abcdefghijklmnopqrstuvwxyz" else
                i + 32 if chr(i) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for i in range(256))
#: Words that a task counts before it hands them on.
COUNTED = 1 << 18
#: Closes every word; sorts before all letters.
END = "$"
#: Words with more code points are matched by hashes instead of one level for each.
LONG = 24
#: Odd factor of the hash of long words, and its inverse modulo 2^64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def count_words(documents: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of whole texts with their number of occurrences ``n``.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    Words under ``shortest`` code points or with fewer than ``least`` occurrences
    are left out, and null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in words], pa.string()),
                 pa.array(list(words.values()), pa.int64())], ["word", "n"])

        words: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    plain = text.as_py().encode("latin-1", "replace").translate(LETTERS)
                    words.update(w for w in plain.split(b" ") if len(w) >= shortest)
                    if len(words) > COUNTED:
                        yield counted()
                        words.clear()
        yield counted()

    return (documents.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def letter_bit(letter: Column) -> Column:
    """A letter's bit in a set of letters: the end has one of its own, others may share theirs."""
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.when(letter == END, 0).otherwise(F.ascii(letter) % 63 + 1))


def trie_edges(forms: DataFrame) -> DataFrame:
    """Edges of the trie below the middle of its words: depth, node, letter, and what can follow.

    ``forms`` has closed words and the depth at which their search starts.
    ``next`` is the set of letters after the edge, so that a walk looks one letter ahead.
    """
    places = forms.select("form", F.explode(F.sequence("start", F.length("form") - 1)).alias("depth"))
    return (places.groupBy("depth", F.expr("substring(form, 1, depth)").alias("node"),
                           F.expr("substring(form, depth + 1, 1)").alias("letter"))
            .agg(F.bit_or(letter_bit(F.expr("substring(form, depth + 2, 1)"))).alias("next")))


def steps_down(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Search states one level further down the trie.

    States with an edit follow their own next letter.  The others make their edit
    here: another letter in place of the next one, or the next one left out.  Letters
    are only replaced by later ones and only the longer of two words drops one, so
    that a pair is found from one side.
    """
    own, second, third = (F.expr(f"substring(form, position + {i}, 1)") for i in (1, 2, 3))
    # Read once for each state, not for every edge it meets.
    read = states.select("*", own.alias("own"), second.alias("second"), letter_bit(second).alias("second_bit"),
                         F.when(second == END, -1).otherwise(letter_bit(third)).alias("third_bit"))
    leads_to = lambda bit: F.col("next").bitwiseAND(F.col(bit)) != 0
    fresh = (F.col("edits") == 0) & (F.col("own") != END)
    one_on = ((F.col("edits") == 1) & (F.col("letter") == F.col("own"))
              | fresh & (F.col("letter") > F.col("own"))) & leads_to("second_bit")
    # Nothing follows the end, so an edge that is the end has to pass here.
    two_on = fresh & (F.col("own") != F.col("second")) & (F.col("letter") == F.col("second")) & leads_to("third_bit")
    ahead = F.filter(F.array(F.when(one_on, 1), F.when(two_on, 2)), lambda x: x.isNotNull())
    return (read.join(edges, "node").where(one_on | two_on)
            .select("form", "position", F.concat("node", "letter").alias("node"), F.explode(ahead).alias("ahead"))
            .select("form", (F.col("position") + F.col("ahead")).alias("position"), "node", F.lit(1).alias("edits")))


def walk_trie(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of words at one edit, by level-wise joins of search states with the trie.

    A state is (form, position, node, edits).  At every level the words whose search
    has started enter without an edit, beside the states that the last level left.
    """
    length = F.length("word")
    forms = materialize(
        words.select(F.explode(F.array(
            F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("form"),
                     (F.floor(length / 2) + 1).cast("int").alias("start")),
            F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("form"),
                     (F.ceil(length / 2) + 1).cast("int").alias("start")))).alias("at")).select("at.*"),
        "trie-words")
    # Sorted by depth, so that a level reads only its own part.
    edges = materialize(trie_edges(forms).sortWithinPartitions("depth"), "trie-edges")
    first, last = forms.agg(F.min("start"), F.max(F.length("form"))).first()
    found = []
    states = words.sparkSession.createDataFrame([], "form string, position int, node string, edits int")
    for depth in range(first or 0, last or 0):
        entering = (forms.where((F.col("start") <= depth) & (F.length("form") > depth))
                    .select("form", F.lit(depth).alias("position"),
                            F.substring("form", 1, depth).alias("node"), F.lit(0).alias("edits")))
        level = materialize(steps_down(entering.unionByName(states), edges.where(F.col("depth") == depth)), "trie-states")
        # The walk is over when its word is: the letter ahead is the end, and the node has it.
        over = (F.substring("node", -1, 1) == END) | (F.expr("substring(form, position + 1, 1)") == END)
        found.append(level.where(over).select("form", "node"))
        states = level.where(~over)
    if not found:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def word_of(form: str) -> Column:
        inner = F.regexp_replace(form, "[<>$]", "")
        return F.when(F.startswith(F.col(form), F.lit("<")), F.reverse(inner)).otherwise(inner)

    return pairs.select(word_of("form").alias("a"), word_of("node").alias("b"))


def shortened_hashes(word: str) -> np.ndarray:
    """Hashes of a word without its first, second, ... letter, then of the whole word."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(letters), FACTOR))
        sums = np.r_[np.uint64(0), np.cumsum(letters * powers, dtype=np.uint64)]
        without = sums[:-1] + (sums[-1] - sums[1:]) * INVERSE
    return np.r_[without, sums[-1]].view(np.int64)


def match_long_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of words at one edit, for words too long to walk letter by letter.

    Two words differ by a replaced letter if they agree without it, and by a
    dropped one if one word without a letter is the other.
    """
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch["word"].to_pylist():
                hashes = shortened_hashes(word)
                places = np.arange(len(hashes), dtype=np.int64)
                places[-1] = -1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word] * len(hashes)), pa.array(places), pa.array(hashes)],
                    ["word", "place", "hash"])

    keys = materialize(words.select("word").mapInArrow(shorten, "word string, place long, hash long"),
                       "long-words")
    whole, without = keys.where("place < 0"), keys.where("place >= 0")
    a, b = without.alias("a"), without.alias("b")
    replaced = a.join(b, F.expr("a.hash = b.hash and a.place = b.place and a.word < b.word"))
    dropped = without.alias("a").join(whole.alias("b"), F.expr("a.hash = b.hash"))
    # Hashes can collide: compare the words.
    return (replaced.select("a.word", F.col("b.word").alias("other"))
            .union(dropped.select("a.word", F.col("b.word").alias("other"))).distinct()
            .where(F.levenshtein("word", "other", 1) == 1).toDF("a", "b"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point, both ways round."""
    length = F.length("word")
    pairs = walk_trie(words.where(length <= LONG))
    # A word of LONG letters can be near one of LONG + 1.
    long = words.where(length >= LONG)
    if not words.where(length > LONG).isEmpty():
        pairs = pairs.unionByName(match_long_words(long))
    pairs = pairs.distinct()
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def spelling_variants(words: DataFrame, dominance: int = 10) -> DataFrame:
    """The form that each word most likely stands for.

    ``words`` has distinct words and their occurrences ``n``.  Returns word, n,
    n_near (words at one edit), form (the most common of these, the first in
    code-point order among equals, if it is ``dominance`` times as common as the
    word; else null), form_n, and root: where following forms ends, or the word itself.
    """
    words = materialize(words.select("word", "n"), "words")
    other = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = (near_words(words).join(other, "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("order"), "b")).alias("best"))
            .select("word", "n_near", F.col("best.b").alias("form"), (-F.col("best.order")).alias("form_n")))
    found = words.join(near, "word", "left")
    clear = F.col("form_n") >= F.col("n") * dominance
    found = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")), "word-forms")
    steps = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = steps.select(F.col("root").alias("word"), F.col("next").alias("root"))
    while True:  # n grows by ``dominance`` with each step, so chains are short
        roots = materialize(roots.join(steps, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
