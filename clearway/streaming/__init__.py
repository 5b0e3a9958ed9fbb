"""Streaming jobs: the current manifest and the audit kept up to date as files arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clearway.plans.ingest import merge_batches, read_history
from clearway.plans.jobs import Inputs
from clearway.session import run_folder
from clearway.sources import read_dataset, write_dataset
from clearway.sources.tables import table_path
from clearway.streaming.manifest_stream import (
    manifest_stream,
    read_audit_table,
    read_current_table,
    start_audit_stream,
    start_current_lines,
)


def manifest_files(folder: str) -> str:
    """A pattern for the manifest of ``folder``, be it one file or a folder of part files.

    Spark accepts a single file as a stream only when it is named by a pattern.
    """
    return table_path(folder, "manifest")[:-1] + "[t]"


__all__ = ["manifest_stream", "read_audit_table", "read_current_table", "start_audit_stream",
           "start_current_lines", "manifest_stream_ingest", "manifest_history", "audit_stream"]


def manifest_stream_ingest(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Stream the manifest files of ``folder`` into a current-lines table; return it.

    Runs until every file present has been processed.  Called again with the
    same ``workdir`` it resumes from the checkpoint.
    """
    workdir = workdir or run_folder(spark, "manifest-stream")
    query = start_current_lines(spark, manifest_files(folder), workdir)
    query.awaitTermination()
    return read_current_table(spark, workdir)


def manifest_history(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Store the manifest files of ``folder`` batch by batch, merge the batches, return the history.

    One row per distinct manifest row, with ``copies`` and ``valid_until``: what was known at
    any instant are the rows received by then and valid until later.  Called again with
    the same ``workdir`` it adds the files that came since.
    """
    workdir = workdir or run_folder(spark, "manifest-history")
    start_current_lines(spark, manifest_files(folder), workdir).awaitTermination()
    table = os.path.join(workdir, "versions")
    merge_batches(spark, table)
    return read_history(spark, table)


def audit_stream(spark: SparkSession, folder: str, as_of: str,
                 workdir: str | None = None) -> DataFrame:
    """Stream the manifest files of ``folder`` through the audit; return the detail.

    The refreshed tariff is built once from the static tables and stored in
    the work folder, then every batch is audited against it.
    """
    workdir = workdir or run_folder(spark, "audit-stream")
    tariff_path = os.path.join(workdir, "lookup_tariff")
    write_dataset(Inputs(spark, folder, as_of).lookup_tariff, tariff_path)
    query = start_audit_stream(spark, manifest_files(folder), workdir, read_dataset(spark, tariff_path))
    query.awaitTermination()
    return read_audit_table(spark, workdir)
