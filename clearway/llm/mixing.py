"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearway.llm.grouping import running_totals
from clearway.session import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_key() -> F.Column:
    """Random but repeatable order of a source's documents."""
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, get the ``weights`` in turn and share ``share``
    times all words.  No source gives more than ``most`` times its own size; what
    it can't take is shared by weight among the others.  The common level of
    words per weight follows from running sums over the sources in the order in
    which they fill up.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    taken_before = F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) * F.lit(share) - taken_before) / weight_left
    return (sizes.withColumn("weight", weight).withColumn("full", full)
            .withColumn("fills_at", F.col("full") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("full", F.col("weight") * F.col("level")).alias("target")))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, key, size (words), source_size, target, copies and
    taken (size times copies).  Documents get hash-random keys and are
    range-sorted by them within their source; a distributed running total of
    words shows where the source's budget ends.  A budget beyond the source's
    size takes everything once for each full epoch and cuts in the next one.
    Documents are whole: the one at the cut is taken if its middle lies within
    the budget, so a source misses its target by half a document at most.

    Null and empty texts have size 0; a null source is a source of its own;
    repeated rows count as often as they occur.
    """
    sized = documents.select("doc_id", "source", mixing_key().alias("key"),
                             word_count("text").alias("size"))
    laid = running_totals(sized, ["size"], ["source"], ["key", "doc_id"])
    sizes = laid.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A stored table of one row per source, so the planner knows its size when it joins.
    targets = materialize(source_targets(sizes, weights, share, most), "source-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    inside = (F.col("rest") > 0) & (F.col("size_before") + F.col("size") / 2 <= F.col("rest"))
    targets = (targets.withColumn("epochs", epochs).withColumn("rest", rest)
               .withColumnRenamed("source", "__source"))
    return (laid.join(targets, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("copies", (F.col("epochs") + inside.cast("int")).cast("int"))
            .select("doc_id", "source", "key", "size", "source_size", "target", "epochs", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as ``mixing_plan`` takes it.

    Each source's cut is one key, so the texts are filtered in place by a small
    table of cuts instead of being shuffled.  Columns are those of ``documents``.
    """
    plan = mixing_plan(documents, weights, share, most)
    last = F.max(F.when(F.col("copies") > F.col("epochs"), F.struct("key", "doc_id")))
    cuts = materialize(plan.groupBy(F.col("source").alias("__source"))
                       .agg(F.max("epochs").alias("__epochs"), last.alias("__cut")), "source-cuts")
    here = F.struct(mixing_key().alias("key"), F.col("doc_id"))
    more = F.coalesce((here <= F.col("__cut")).cast("int"), F.lit(0))
    copies = F.array_repeat(F.lit(0), (F.col("__epochs") + more).cast("int"))
    return (documents.join(cuts, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(copies)).select(*documents.columns))
