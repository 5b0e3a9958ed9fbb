"""Loading manifest files into tables.

``ingest_manifest_files`` validates each file's header, sets aside files that
do not fit, types every line and writes the typed lines partitioned by
shipment, with lines that have validation issues also written to a quarantine
folder.

``append_lines`` adds a batch of manifest rows to a table of line versions, and
``read_current_lines`` derives the current lines from it.  A batch only ever
writes its own folder, so a stop at any point loses nothing that was stored,
and replaying a batch gives the same table.

``merge_batches`` puts the batches together as one history of every line, so that
reading doesn't slow down with every batch.  Beside the table lie ``-stored`` (which
batches are complete), ``-merged`` (the histories) and ``-merges`` (which batches each
history holds).  A history counts from the moment its only row stands in ``-merges``;
until then readers use the former one.  Merged batches and former histories are no
longer read, and whoever keeps the store may remove them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearway import schemas
from clearway.operators import manifest
from clearway.session import materialize
from clearway.sources import list_files, read_dataset, write_dataset, write_partitioned
from clearway.sources.exports import file_headers
from clearway.sources.sinks import replace_groups
from clearway.sources.tables import file_header, file_key, manifest_file_columns, scan_manifest

BATCH = "batch"
MERGE = "merge"
BUCKET = "shipment_bucket"
DEFAULT_BUCKETS = 64


@dataclass
class IngestResult:
    """Files taken and set aside by one ingestion run."""

    accepted: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)


def ingest_manifest_files(spark: SparkSession, source: str, table: str, quarantine: str,
                          fmt: str = "parquet") -> IngestResult:
    """Validate, type and write every manifest file below ``source``.

    Files whose header does not map onto the manifest columns are rejected
    and left untouched.  Loading a file again replaces its own lines and no
    others, also when the corrected file names other shipments or has no more lines
    with issues.  Files are read in groups of equal header, so
    spreadsheet exports and Parquet files with column names can be mixed.
    The headers of delimited text are read in tasks, those of Parquet files from
    their footers.
    """
    result = IngestResult()
    headers = (((p, file_header(spark, p, fmt)) for p in list_files(spark, source, ".parquet"))
               if fmt == "parquet" else file_headers(spark, source))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers:
        if manifest_file_columns(header) is None:
            result.rejected.append(path)
            continue
        result.accepted.append(path)
        groups.setdefault(tuple(header), []).append(path)
    if not groups:
        return result
    frames = [scan_manifest(spark, paths, fmt, with_file=True) for paths in groups.values()]
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    typed = materialize(manifest.ingest_manifest(raw, keep=["source_file"])
                        .withColumn("shipment", F.col("shipment_id")), "typed-lines")
    files = (spark.read.format("binaryFile").load(result.accepted)
             .select(file_key().alias("source_file")))
    replace_groups(typed, table, ["source_file", "shipment"], ["line_no"], files)
    replace_groups(typed.where(F.size("issues") > 0).drop("shipment"), quarantine, ["source_file"],
                   ["shipment_id", "line_no"], files)
    return result


def shipment_bucket(n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash bucket of the shipment that partitions the current-lines table."""
    return F.pmod(F.xxhash64("shipment_id"), F.lit(n_buckets)).cast("int")


def append_lines(batch: DataFrame, table: str, batch_id: int,
                 n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Store the rows of one batch in the versions table, in a folder of the batch's own."""
    rows = batch.select(*schemas.MANIFEST_COLUMNS).withColumn(BUCKET, shipment_bucket(n_buckets))
    write_partitioned(rows, f"{table}/{BATCH}={batch_id}", [BUCKET], ["shipment_id", "line_no"])
    write_dataset(batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).toDF(BATCH),
                  f"{table}-stored/{batch_id}")


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every stored version of every line, with its batch and bucket."""
    schema = T.StructType(schemas.MANIFEST.fields + [T.StructField(BATCH, T.LongType()),
                                                     T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(schema).parquet(table)


def newest_merge(spark: SparkSession, table: str) -> tuple[int, list[int]]:
    """The number of the newest history (0: none) and the batches that it holds."""
    merges = f"{table}-merges"
    if not _exists(spark, f"{merges}/*"):
        return 0, []
    newest = read_dataset(spark, f"{merges}/*").orderBy(F.desc(MERGE)).first()
    return newest[MERGE], newest["batches"]


def merge_batches(spark: SparkSession, table: str) -> None:
    """Merge all complete batches into the history of the versions table.

    A batch that arrives meanwhile waits for the next merge and is read beside the
    history until then.  A stopped merge leaves the store as it was and can be run
    again; one merge may run at a time.  Only the numbers of batches reach the driver.
    """
    number, merged = newest_merge(spark, table)
    stored = read_dataset(spark, f"{table}-stored/*")
    waiting = sorted(r[0] for r in stored.where(~F.col(BATCH).isin(merged)).collect())
    if not waiting:
        return
    columns = [*schemas.MANIFEST_COLUMNS, "copies"]
    rows = read_versions(spark, table).where(F.col(BATCH).isin(waiting)).withColumn("copies", F.lit(1).cast("long"))
    rows = rows.select(*columns)
    if number:
        rows = rows.unionByName(read_dataset(spark, f"{table}-merged/{number}").select(*columns))
    write_dataset(manifest.line_history(rows), f"{table}-merged/{number + 1}")
    switch = spark.range(number + 1, number + 2, numPartitions=1).toDF(MERGE)
    write_dataset(switch.withColumn("batches", F.lit([*merged, *waiting]).cast("array<long>")),
                  f"{table}-merges/{number + 1}")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The merged history: see :func:`clearway.operators.manifest.line_history`."""
    return read_dataset(spark, f"{table}-merged/{newest_merge(spark, table)[0]}")


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current lines of a versions table, from its history and the batches after it."""
    number, merged = newest_merge(spark, table)
    versions = read_versions(spark, table)
    if number:
        held = read_dataset(spark, f"{table}-merged/{number}").where("valid_until is null")
        versions = versions.where(~F.col(BATCH).isin(merged)).select(*schemas.MANIFEST_COLUMNS).unionByName(
            held.select(*schemas.MANIFEST_COLUMNS))
    return manifest.current_manifest(versions)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet dataset is stored at ``path``."""
    try:
        spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def merge_tariff_table(spark: SparkSession, rows: DataFrame, table: str, staging: str) -> DataFrame:
    """Upsert tariff ``rows`` into the stored tariff table at ``table``.

    The stored rows and the new ones are merged with
    :func:`clearway.operators.tariff.tariff_current`: one row per code, the
    newest lookup first.  The tariff is a dimension (one row per commodity
    code), so the table is rewritten whole, through ``staging``.  Returns the
    stored table.
    """
    from clearway.operators.tariff import tariff_current

    combined = rows.select(*schemas.TARIFF_COLUMNS)
    if _exists(spark, table):
        combined = spark.read.parquet(table).select(*schemas.TARIFF_COLUMNS).unionByName(combined)
    write_dataset(tariff_current(combined), staging)
    write_dataset(read_dataset(spark, staging), table)
    return read_dataset(spark, table)
