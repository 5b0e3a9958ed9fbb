"""Contiguous shards of near-equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.llm.grouping import running_totals


def shard_by_bytes(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """Cut ``rows`` in the given order into ``shards`` contiguous shards of near-equal size.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard,
    from 0).  The running total of ``size`` comes from per-partition totals; a
    row belongs to the shard that holds the middle of its own stretch of bytes,
    so a shard misses the equal target by one row at most.

    ``size`` must be positive and not null.  Nulls in the ordering columns come
    first, equal rows follow each other in any order, and an empty table gives
    no rows.  Shards can stay empty when single rows exceed the target.
    """
    laid = running_totals(rows.withColumn("__one", F.lit(1)), [size, "__one"], [], order)
    total = laid.agg(F.sum(size)).first()[0] or 1
    middle = (F.col(f"{size}_before") + F.col(size) / 2) / F.lit(float(total))
    cut = laid.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1))
                          .cast("int"))
    # One row per shard.
    starts = cut.groupBy("shard").agg(F.min("__one_before").alias("__start"))
    return (cut.join(F.broadcast(starts), "shard")
            .select(*rows.columns, "shard", (F.col("__one_before") - F.col("__start")).alias("slot")))
