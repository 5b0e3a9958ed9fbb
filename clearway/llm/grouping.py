"""Building blocks shared by the operators: distributed running totals, and work on
large groups split over tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearway.session import materialize

PART = "__part"


def running_totals(rows: DataFrame, values: list[str], within: list[str],
                   order: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over the earlier rows of the group.

    Rows are range-partitioned by group and order, so a large group spreads over
    many tasks.  Each partition sums its own rows; the totals of the partitions
    before it are added as an offset.  Rows that agree in every ordering column
    share a partition and follow one another in any order.
    """
    spread = rows.repartitionByRange(*within, *order).withColumn(PART, F.spark_partition_id())
    stored = materialize(spread, "running-totals")
    groups = [PART, *within]
    earlier = (Window.partitionBy(*within).orderBy(PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (stored.groupBy(*groups).agg(*[F.sum(v).alias(v) for v in values])
               .select(*[F.col(g).alias(f"__of_{g}") for g in groups],
                       *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__offset_{v}")
                         for v in values]))
    here = (Window.partitionBy(*groups).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    same = reduce(lambda a, b: a & b,
                  [F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in groups])
    local = stored.select("*", *[F.coalesce(F.sum(v).over(here), F.lit(0)).alias(f"__here_{v}")
                                 for v in values])
    # One row per partition and group that meets it: bounded by the number of partitions.
    return (local.join(F.broadcast(offsets), same)
            .select(*rows.columns, *[(F.col(f"__here_{v}") + F.col(f"__offset_{v}"))
                                     .alias(f"{v}_before") for v in values]))


def meeting_tasks(rows: DataFrame, keys: list[str], identity: str, most: int) -> DataFrame:
    """Deal rows to tasks so that every two rows of a group meet in exactly one task.

    Adds ``block``, ``first`` and ``second``.  A group of up to ``most`` rows is
    one task.  A larger one is split by a hash of ``identity`` into blocks of
    about that size, and each pair of blocks becomes a task: the task (i, i)
    compares block i with itself, the task (i, j) compares block i with block j.
    """
    large = materialize(rows.groupBy(*keys).agg(F.count("*").alias("__rows"))
                        .where(F.col("__rows") > most), "large-groups")
    blocks = F.ceil(F.coalesce(F.col("__rows"), F.lit(1)) / most).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    return (rows.join(large, keys, "left")
            .withColumn("__blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(identity, F.lit(17)), F.col("__blocks"))
                        .cast("int"))
            .withColumn("__other", other)
            .withColumn("first", F.least("block", "__other"))
            .withColumn("second", F.greatest("block", "__other"))
            .drop("__rows", "__blocks", "__other"))
