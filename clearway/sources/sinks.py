"""Writers for output datasets.

Outputs are Parquet folders.  House-level documents are partitioned by
shipment and importer so that each document set is one folder, and rewritten
with dynamic partition overwrite so a rerun replaces only the shipments it
produced.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway import schemas
from clearway.sources.tables import TEXT_OPTIONS


#: How Spark names the folder of a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_dataset(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier content.

    An empty DataFrame still leaves a readable folder with its schema.
    """
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      sort_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, rows ordered by ``sort_cols``.

    A range shuffle on the partition columns (and sort columns) keeps each
    task to a contiguous run of folders, so it writes few files, while a very
    large folder is spread over several tasks.  Rows are sorted within each
    file.  Only the partitions present in ``df`` are replaced.
    """
    keys = [*partition_cols, *(sort_cols or [])]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path))


def write_new(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str]) -> bool:
    """Write ``df`` like :func:`write_partitioned` if nothing is at ``path`` yet; return whether it was.

    Folders are put in place by shipment, not one by one as when partitions are replaced.
    Opening a file takes longer than filling it, so small tables too are spread over all tasks.
    """
    keys = [*partition_cols, *sort_cols]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    try:
        out.write.mode("error").partitionBy(*partition_cols).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True


def replace_groups(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str],
                   groups: DataFrame) -> None:
    """Write ``df`` partitioned by ``partition_cols`` so that nothing older is left of ``groups``.

    ``groups`` holds the values of the first partition column that ``df`` stands for,
    also those without rows.  Partitions that they had before and no longer have
    become empty; all other groups stay as they are.  A table without any rows can be
    read all the same.  After a stop, writing again
    completes the change.
    """
    spark, first = df.sparkSession, partition_cols[0]
    nothing = df.drop(*partition_cols).where(F.lit(False))
    no_rows = "/".join([path, *[f"{c}={NO_VALUE}" for c in partition_cols]])
    if write_new(df, path, partition_cols, sort_cols):
        if df.isEmpty():
            write_dataset(nothing, no_rows)
        return
    write_partitioned(df, path, partition_cols, sort_cols)
    # As declared text, a partition named 007 isn't read as a number.
    stored = spark.read.schema(", ".join(f"{c} string" for c in partition_cols))
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    current = df.select(*[F.col(c).cast("string").alias(c) for c in partition_cols]).distinct()
    gone = (stored.parquet(path).select(*partition_cols, folder).distinct()
            .join(groups.select(F.col(first).cast("string").alias(first)).distinct(), first, "left_semi")
            .join(current, partition_cols, "left_anti"))
    # Only folders that lost all their rows, which corrections rarely cause.
    for row in gone.select("folder").collect():
        write_dataset(nothing, unquote(row.folder))
    if stored.parquet(path).isEmpty():
        write_dataset(nothing, no_rows)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read back a dataset written by this module."""
    return spark.read.parquet(path)


def write_tariff_text(extended: DataFrame, path: str) -> None:
    """Write an extended tariff as tab-separated text with headers, for the next run.

    ``extended`` has ``is_new`` (see :func:`clearway.operators.tariff.extend_tariff`).
    The anti-dumping marker of rows known before stands under ``anti-dumping``,
    that of new rows under ``anti_dumping``.  :func:`clearway.sources.scan_tariff`
    reads the file back.
    """
    headers = {column: name for name, column in schemas.TARIFF_HEADERS.items() if column != "anti_dumping"}
    marker = lambda rows: F.when(rows & F.col("anti_dumping"), "anti-dumping")
    (extended.select(*[F.col(c).alias(name) for c, name in headers.items()],
                     marker(~F.col("is_new")).alias("anti-dumping"), marker(F.col("is_new")).alias("anti_dumping"))
     .write.options(**TEXT_OPTIONS, quoteAll="true", header="true", sep="\t").csv(path))
