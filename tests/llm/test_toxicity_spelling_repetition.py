"""Toxicity, spelling variants and repetition on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clearway.llm import repetition, spelling, toxicity

SCHEMA = "doc_id long, text string, score string, runs int, n int, word string"


def documents_of(spark, texts):
    """Rows with extra columns that are named like results."""
    return spark.createDataFrame([(i, t, "s", 1, 2, "w") for i, t in enumerate(texts)], SCHEMA)


# ------------------------------------------------------------ toxicity


@pytest.fixture(scope="module")
def toxic_corpus(spark):
    """Texts of syllables; invented insults mark the toxic ones, in several inflected forms."""
    dice = random.Random(11)
    syllables = "ba ko ri mun tel sha vor ime".split()
    word = lambda: "".join(dice.choices(syllables, k=dice.randint(1, 4)))
    texts, labels = [], []
    for i in range(900):
        words = [word() for _ in range(dice.randint(5, 120))]
        if i % 5 == 0:
            for _ in range(3):
                insult = dice.choice(["snurgle", "blatherpig", "gromflik" + word()])
                words.insert(dice.randrange(len(words)), insult)
        texts.append(" ".join(words).capitalize() + ".")
        labels.append((i, int(i % 5 == 0)))
    return documents_of(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unseen_toxic_texts_are_found(toxic_corpus):
    documents, labels = toxic_corpus
    model = toxicity.learn_toxicity(documents, labels.where("doc_id < 700"))
    scored = documents.withColumn("found", toxicity.toxicity_score("text", model)).where("doc_id >= 700")
    rows = [(r.doc_id % 5 == 0, r.found) for r in scored.collect()]
    assert all(0 <= s <= 1 for _, s in rows)
    assert sum(s >= 0.5 for toxic, s in rows if toxic) >= 36  # of 40
    assert sum(s >= 0.5 for toxic, s in rows if not toxic) <= 3  # of 160


def test_odd_texts_get_a_score(spark, toxic_corpus):
    documents, labels = toxic_corpus
    repeated = labels.union(labels).union(spark.createDataFrame([(None, 1), (3, None), (4, 7)], labels.schema))
    model = toxicity.learn_toxicity(documents, repeated)
    texts = [None, "", " 12 ", "x", "SNURGLE", "a" * 300_000, "漢字 é", "ko ri " * 50_000 + "snurgle blatherpig"]
    found = [r[0] for r in documents_of(spark, texts).orderBy("doc_id")
             .select(toxicity.toxicity_score("text", model)).collect()]
    assert len(found) == len(texts) and found[0] == found[1] == found[2] < 0.5


def test_without_labels_nothing_is_toxic(spark, toxic_corpus):
    documents, labels = toxic_corpus
    for known in (labels.limit(0), labels.where("toxic = 0")):
        model = toxicity.learn_toxicity(documents, known)
        assert documents.where(toxicity.toxicity_score("text", model) >= 0.5).isEmpty()


# ------------------------------------------------------------ spelling variants


def near(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def test_variants_equal_brute_force(spark, monkeypatch):
    """Words of few letters, so that most have neighbours; long ones take the other way."""
    monkeypatch.setattr(spelling, "LONG", 10)
    dice = random.Random(5)
    counts: dict[str, int] = {}
    for _ in range(120):
        word = "".join(dice.choices("abé", k=dice.choice([1, 5, 7, 9, 10, 11, 12, 60])))
        for _ in range(4):
            counts[word] = dice.choice([2, 3, 20, 25, 300, 4000])
            i, new = dice.randrange(len(word) + 1), dice.choice(["", "a", "ÿ"])
            word = word[:i] + new + word[i + dice.randint(0, 1):] or "a"
    found = {r.word: r for r in
             spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        best = others[0] if others and -others[0][0] >= 10 * n else (None, None)
        forms[word] = best[1]
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(others), best[1])
        assert found[word].form_n == (best[0] and -best[0])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert len(found) == len(counts)


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Éclairs éclairs Éclairs", "abcdefg1ABCDEFG", "漢abcdefgh漢", "short", "Straße÷x" * 3,
             "word " * 3000 + "lastword LastWord", "lastword " * 2]
    found = {r.word: r.n for r in spelling.count_words(documents_of(spark, texts)).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert found == {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert found["lastword"] == 4 and found["Éclairs"] == 2


def test_no_words_have_no_variants(spark):
    none = spelling.count_words(documents_of(spark, ["a b c"]).limit(0))
    assert spelling.spelling_variants(none).collect() == []


# ------------------------------------------------------------ repetition


def runs_by_comparison(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every run, by comparing all words at all distances."""
    found, size = [], len(words)
    for q in range(1, size // 2 + 1):
        i = 0
        while i < size - q:
            end = i
            while end < size - q and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if length >= max(12, 2 * q) and not smaller:
                found.append((i, length, q))
            i = max(end, i + 1)
    return sorted(found)


def test_runs_equal_brute_force():
    dice = random.Random(3)
    for _ in range(400):
        kinds, words = dice.choice([1, 2, 3, 8]), []
        while len(words) < dice.randint(0, 90):
            some = [b"%d" % dice.randrange(kinds) for _ in range(dice.randint(1, 12))]
            words += dice.choice([some, some * dice.randint(2, 9) + some[:3], [b"u%d" % dice.randrange(999)]])
        assert repetition.periodic_runs(words) == runs_by_comparison(words)


def test_repetition_is_collapsed(spark):
    texts = [None, "", "one  two\n", "x " * 12, "x " * 11, "start " + "a b c " * 5 + "end",
             "a b " * 200_000 + "tail"]
    found = repetition.find_repetition(documents_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.collapsed_text for r in found] == [
        "", "", "one two", "x", " ".join("x" * 11), "start a b c end", "a b tail"]
    assert [[tuple(x) for x in r.runs] for r in found] == [
        [], [], [], [(0, 12, 1)], [], [(1, 15, 3)], [(0, 400_000, 2)]]
    assert (found[0].score, found[0].word) == ("s", "w")
    assert repetition.find_repetition(documents_of(spark, ["a"]).limit(0)).collect() == []
