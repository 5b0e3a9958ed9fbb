"""Personal identifiers found by pattern and by context.

Patterns find e-mail and IP addresses, card and phone numbers.  These entities
are seeds: the word before a whole entity and the entity's shape form a lexical
pattern.  Patterns and the tokens they surround are scored in turns, and
patterns whose tokens are mostly known identifiers point out unknown ones.
Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearway.session import materialize

#: Kinds in the order in which spans at the same place are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Regular expressions of the kinds, written so that long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
             r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a kind to occur.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A token that could be an identifier: three words or more joined by signs, " at " or " dot ", or
#: seven digits or more (four with dots) with signs and single spaces between them.
TOKEN = (r"(?<![\p{L}0-9])(?=[^\s\p{L}]{0,60}+\p{L})[\p{L}0-9]++"
         r"(?:(?:\x20[(\[{<]?(?:at|dot)[)\]}>]?\x20|[^\s\p{L}0-9]++)[\p{L}0-9]++){2,}+"
         r"|\+?\(?[0-9](?:[()\[\]./-]*+\x20?+[()\[\]./-]*+[0-9]){3,}+")
#: Shapes of identifiers: names that end in a domain, four numbers with dots, and long and shorter numbers.
SHAPES = {
    "name": r"\p{L}.*(?:\.|[^\p{L}0-9]dot[^\p{L}0-9]{1,2})[\p{L}0-9]+$",
    "dotted": r"^[0-9]+(?:[^\p{L}0-9\x20]*\.[^\p{L}0-9\x20]*[0-9]+){3}$",
    "long": r"^(?:[^\p{L}0-9]*[0-9]){12}[^\p{L}]*$",
    "number": r"^(?:[^\p{L}0-9]*[0-9]){7}[^\p{L}]*$",
}
#: Characters of a block of text.
BLOCK = 1000
MENTIONS = "array<struct<start:int,end:int,token:string,before:string,shape:string,seed:int>>"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every number combined with all numbers before it.

    Steps double: after step s a number covers the 2s numbers up to itself.  A
    fold that appends to an array would copy the array for every number.
    """
    def double(done: Column, step: Column) -> Column:
        return F.when(F.size(done) > step, F.transform(done, lambda number, i: F.when(
            i >= step, combine(F.get(done, i - step), number)).otherwise(number))).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(31)]), numbers, double)


def located(text: Column, pattern: str) -> Column:
    """All matches in order, as structs (start, end, value, left) in characters.

    ``left`` is the text between the previous match and this one.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda left, value: F.struct(left.alias("left"), value.alias("value")))

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda m: F.length(m["left"]) + F.length(m["value"])),
                       lambda before, length: before + length)
        return F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m["value"])).alias("start"), end.alias("end"),
            m["value"].alias("value"), m["left"].alias("left")))

    # The text after the last match has no value.
    return bind(F.filter(parts, lambda m: m["value"].isNotNull()), place)


def blocks(text: Column) -> Column:
    """The text in blocks of BLOCK characters, from which :func:`cut` takes pieces."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to before ``end``, without reading the text from its beginning."""
    first = F.floor(start / BLOCK).cast("int")
    count = F.ceil(end / BLOCK).cast("int") - first
    return F.substring(F.array_join(F.slice(parts, first + 1, count), ""), start % BLOCK + 1, end - start)


def replaced(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """The text with ``fill(span, covered)`` in place of every span.

    Spans are in order and may overlap; ``covered`` is the end of what earlier spans cover.
    """
    reaches = running(F.transform(spans, lambda s: s["end"]), F.greatest)

    def join(known: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(known["reaches"], i - 1), F.lit(0))
            return F.concat(cut(known["blocks"], covered, F.greatest(covered, span["start"])), fill(span, covered))

        return F.concat(F.array_join(F.transform(known["spans"], piece), ""),
                        F.substring(text, F.element_at(known["reaches"], -1) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bind(
        F.struct(blocks(text).alias("blocks"), spans.alias("spans"), reaches.alias("reaches")), join))


def passes_luhn(digits: Column) -> Column:
    """True if the check digit of a string of digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The checks that a match of a kind must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros don't count; more than three digits are more than 255.
        return F.forall(F.split(value, r"\."), lambda part: (
            F.length(F.ltrim(part, F.lit("0"))) < 4)
            & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Spans (start, kind, end) of all kinds in a text without nulls, in order."""
    found = []
    for number, kind in enumerate(KINDS):
        spans = F.transform(F.filter(located(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"])),
                            lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"),
                                               m["end"].alias("end")))
        occurs = text.contains(SIGNS[kind]) if SIGNS[kind] else F.lit(True)
        found.append(F.when(occurs & text.rlike(PATTERNS[kind]), spans).otherwise(
            F.from_json(F.lit("[]"), SPANS)))
    return F.array_sort(F.concat(*found))


def blanked(text: Column, spans: Column) -> Column:
    """The text with line breaks in place of every character of a span."""
    return replaced(text, spans, lambda span, covered: F.repeat(
        F.lit("\n"), F.greatest(covered, span["end"]) - F.greatest(covered, span["start"])))


def mentions(text: Column, rest: Column, spans: Column, look_back: int, longest: int) -> Column:
    """Spans found by pattern and tokens that could be identifiers, with the word before and the shape.

    ``rest`` is the blanked text, in which the tokens are looked for.  ``seed`` is the
    kind of a span and null for other tokens.
    """
    def describe(start: Column, end: Column, token: Column, left: Column, seed: Column) -> Column:
        before = F.regexp_extract(F.lower(F.right(left, F.lit(look_back))), r"([\p{L}0-9]+)[^\p{L}0-9]*$", 1)
        shape = F.when(F.length(token) <= longest, F.coalesce(
            *[F.when(token.rlike(form), name) for name, form in SHAPES.items()]))
        return F.struct(start.alias("start"), end.alias("end"), token.alias("token"),
                        before.alias("before"), shape.alias("shape"), seed.cast("int").alias("seed"))

    none = F.from_json(F.lit("[]"), MENTIONS)
    seeds = F.when(F.size(spans) > 0, bind(
        F.struct(blocks(text).alias("text"), blocks(rest).alias("rest"), spans.alias("spans")),
        lambda known: F.transform(known["spans"], lambda s: describe(
            s["start"], s["end"], cut(known["text"], s["start"], s["end"]),
            cut(known["rest"], F.greatest(s["start"] - look_back, F.lit(0)), s["start"]), s["kind"])))
        ).otherwise(none)
    others = F.when(rest.rlike(TOKEN), F.transform(located(rest, TOKEN), lambda m: describe(
        m["start"], m["end"], m["value"], m["left"], F.lit(None)))).otherwise(none)
    return F.filter(F.concat(seeds, others), lambda m: m["shape"].isNotNull())


def spans_by_context(scanned: DataFrame, rounds: int = 3, confidence: float = 0.8,
                     support: int = 5) -> DataFrame:
    """Identifiers that only their context gives away: doc_id, text_hash and ``context_spans``.

    In every round a pattern's score for a kind is the share of its distinct
    tokens that are of that kind, each weighed by its own score; a token's score is the
    mean over its patterns.  Seeds keep the score 1.  A token is taken where a
    pattern with at least ``support`` seeds and the token itself reach ``confidence``.
    """
    found = scanned.select("doc_id", "text_hash", F.explode("mentions").alias("m")) \
        .select("doc_id", "text_hash", "m.*")
    pattern = ["before", "shape"]
    links = materialize(found.groupBy(*pattern, "token").agg(F.min("seed").alias("seed")),
                        "pattern-tokens")
    sizes = links.groupBy(*pattern).agg(F.count("*").alias("tokens"))
    seeds = links.where("seed is not null").groupBy("token", F.col("seed").alias("kind")).agg(
        F.lit(1.0).alias("score"))
    open_links = links.join(seeds.select("token").distinct(), "token", "left_anti").select(*pattern, "token")
    degrees = open_links.groupBy("token").agg(F.count("*").alias("patterns"))
    scores, trusted = seeds, None
    for _ in range(rounds):
        trusted = materialize(
            links.join(scores, "token").groupBy(*pattern, "kind")
            .agg(F.sum("score").alias("sum"), F.count_if(F.col("seed").isNotNull()).alias("seeds"))
            .join(sizes, pattern).select(*pattern, "kind", "seeds", (F.col("sum") / F.col("tokens")).alias("trust")),
            "pattern-scores")
        fresh = materialize(
            open_links.join(trusted, pattern).groupBy("token", "kind").agg(F.sum("trust").alias("sum"))
            .join(degrees, "token").select("token", "kind", (F.col("sum") / F.col("patterns")).alias("score")),
            "token-scores")
        scores = seeds.unionByName(fresh)
    good = trusted.where((F.col("trust") >= confidence) & (F.col("seeds") >= support))
    sure = fresh.where(F.col("score") >= confidence)
    return (found.where("seed is null").join(good, pattern).join(sure, ["token", "kind"])
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct("start", "kind", "end")).alias("context_spans")))


def scan(documents: DataFrame, look_back: int, longest: int) -> DataFrame:
    """doc_id, text_hash, pattern spans and mentions of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"),
                            pattern_spans(text).alias("spans"))
    rows = rows.withColumn("rest", blanked(F.col("text"), F.col("spans")))
    return materialize(rows.select("doc_id", "text_hash", "spans", mentions(
        F.col("text"), F.col("rest"), F.col("spans"), look_back, longest).alias("mentions")), "identifiers")


def with_context(rows: DataFrame, found: DataFrame, text_hash: str = "text_hash", spans: str = "spans",
                 together: str = "all_spans") -> DataFrame:
    """Add ``together``: the column ``spans`` and what the context of the same document gives."""
    found = found.toDF("__id", "__hash", "__more")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col(text_hash).eqNullSafe(F.col("__hash"))
    # Context is looked for outside the spans of patterns, so none occurs twice.
    all_spans = F.when(F.col("__more").isNull(), F.col(spans)).otherwise(F.array_sort(F.concat(spans, "__more")))
    return (rows.join(found, same, "left")
            .withColumn(together, all_spans)
            .drop("__id", "__hash", "__more"))


def find_personal_data(documents: DataFrame, look_back: int = 60, longest: int = 254) -> DataFrame:
    """doc_id, spans (found by pattern) and all_spans (with those found by context).

    Context is the last word within ``look_back`` characters before an identifier.
    Only identifiers of up to ``longest`` characters (no e-mail address has more) teach
    contexts or are found by them; patterns find identifiers of any length.

    Spans are structs (start, kind, end) in characters, the end exclusive, with
    ``kind`` as a place in KINDS; those of one kind never overlap unless context added
    one.  Null and empty texts have none; repeated rows get equal spans.
    """
    scanned = scan(documents, look_back, longest)
    found = materialize(spans_by_context(scanned), "context-spans")
    return with_context(scanned.drop("mentions"), found).select("doc_id", "spans", "all_spans")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by the kind in brackets."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    return replaced(text, spans, lambda span, covered: F.when(
        span["start"] >= covered, F.get(names, span["kind"])).otherwise(""))


def mask_personal_data(documents: DataFrame, look_back: int = 60, longest: int = 254) -> DataFrame:
    """``documents`` with personal identifiers masked in the text; other columns are unchanged.

    ``look_back`` and ``longest`` are those of :func:`find_personal_data`.
    Texts stay where they are: only the spans found by context are joined to them.
    """
    found = materialize(spans_by_context(scan(documents, look_back, longest)), "context-spans")
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumns({"__text_hash": F.xxhash64("text"), "__spans": pattern_spans(text)})
    spans = F.col("__all_spans")
    clean = F.when(F.size(spans) > 0, masked(F.col("text"), spans)).otherwise(F.col("text"))
    return (with_context(rows, found, "__text_hash", "__spans", "__all_spans")
            .withColumn("text", clean).select(*documents.columns))
