"""Incremental manifest ingestion and audit with Structured Streaming.

Manifest files are read as a file stream with the declared schema.  Each
micro-batch appends its rows to a table of line versions, from which the
current lines are derived on reading.  The audit stream also stores, for each
batch, which shipments it touched and their audit detail as of that batch; the
newest batch that touched a shipment wins, even if it left no candidates.

Progress lives in the stream's checkpoint.  A batch writes only folders of its
own, so a batch that is replayed after a stop or a lost executor leaves the
same tables, and nothing stored earlier is ever rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clearway import schemas
from clearway.operators import audit, manifest
from clearway.plans.ingest import (BATCH, BUCKET, DEFAULT_BUCKETS, append_lines, read_current_lines,
                                   read_versions, shipment_bucket)
from clearway.plans.jobs import AUDITED
from clearway.sources import read_dataset, write_dataset


def manifest_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """The manifest files below ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.MANIFEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _start(stream: DataFrame, workdir: str, step, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option(
        "checkpointLocation", os.path.join(workdir, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_current_lines(spark: SparkSession, source: str, workdir: str,
                        max_files_per_trigger: int | None = None, glob: str | None = None,
                        n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Start storing the manifest's line versions in ``workdir/versions``."""
    table = os.path.join(workdir, "versions")
    return _start(manifest_stream(spark, source, max_files_per_trigger, glob), workdir,
                  lambda batch, batch_id: append_lines(batch, table, batch_id, n_buckets), available_now)


def start_audit_stream(spark: SparkSession, source: str, workdir: str, lookup_tariff: DataFrame,
                       max_files_per_trigger: int | None = None, glob: str | None = None,
                       n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Start keeping the audit detail of the current lines below ``workdir``.

    ``lookup_tariff`` is the static refreshed tariff the candidates are
    checked against.  Of the stored versions only the buckets that a batch
    touches are read.
    """
    table, touched, detail = (os.path.join(workdir, x) for x in ("versions", "touched", "audit"))

    def step(batch: DataFrame, batch_id: int) -> None:
        append_lines(batch, table, batch_id, n_buckets)
        shipments = batch.select("shipment_id").distinct()
        write_dataset(shipments, f"{touched}/{BATCH}={batch_id}")
        shipments = read_dataset(batch.sparkSession, f"{touched}/{BATCH}={batch_id}")
        # At most n_buckets values, used to prune partitions.
        buckets = [r[0] for r in shipments.select(shipment_bucket(n_buckets)).distinct().collect()]
        versions = read_versions(batch.sparkSession, table).where(
            F.col(BUCKET).isin(buckets) & (F.col(BATCH) <= batch_id)).join(shipments, "shipment_id", "left_semi")
        lines = manifest.valued_lines(manifest.current_manifest(versions, AUDITED))
        write_dataset(audit.audit_invoice(lines, lookup_tariff), f"{detail}/{BATCH}={batch_id}")

    return _start(manifest_stream(spark, source, max_files_per_trigger, glob), workdir, step, available_now)


def read_audit_table(spark: SparkSession, workdir: str) -> DataFrame:
    """The audit detail kept by :func:`start_audit_stream`."""
    touched, detail = (read_dataset(spark, os.path.join(workdir, x)) for x in ("touched", "audit"))
    newest = touched.groupBy("shipment_id").agg(F.max(BATCH).alias(BATCH))
    return detail.join(newest, ["shipment_id", BATCH], "left_semi").select(*audit.DETAIL_COLUMNS)


def read_current_table(spark: SparkSession, workdir: str) -> DataFrame:
    """The current lines kept by :func:`start_current_lines`."""
    return read_current_lines(spark, os.path.join(workdir, "versions"))
