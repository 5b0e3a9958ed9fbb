"""Streaming ingestion: any batch split, stop and restart, same final tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from clearway import schemas
from clearway.operators.manifest import current_manifest
from clearway.plans import jobs
from clearway.plans.ingest import append_lines, merge_batches, newest_merge, read_current_lines, read_history
from clearway.streaming import (
    manifest_history,
    read_audit_table,
    read_current_table,
    start_audit_stream,
    start_current_lines,
)

from conftest import AUDIT_DATE, rows_of


def split_manifest(spark, folder, out, parts=6):
    """Write the manifest as several files, amendments spread over them."""
    raw = spark.read.schema(schemas.MANIFEST).parquet(os.path.join(folder, "manifest.parquet"))
    raw.repartition(parts, F.xxhash64("shipment_id", "line_no", "received_at")) \
        .write.mode("overwrite").parquet(out)
    return raw


def wait_for_batches(query, n, timeout=120):
    start = time.time()
    while len(query.recentProgress) < n and time.time() - start < timeout:
        time.sleep(0.5)


def test_current_lines_survive_restart(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    source = os.path.join(scratch, "incoming")
    split_manifest(spark, folder, source)
    work = os.path.join(scratch, "work")
    first = start_current_lines(spark, source, work, max_files_per_trigger=1, available_now=False)
    wait_for_batches(first, 2)
    first.stop()
    second = start_current_lines(spark, source, work, max_files_per_trigger=2)
    second.awaitTermination()
    expected = jobs.current_manifest(spark, folder)
    assert rows_of(read_current_table(spark, work).collect()) == rows_of(expected.collect())


def test_audit_stream_matches_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    source = os.path.join(scratch, "incoming")
    split_manifest(spark, folder, source, parts=4)
    work = os.path.join(scratch, "work")
    lookup = jobs.Inputs(spark, folder, AUDIT_DATE).lookup_tariff
    first = start_audit_stream(spark, source, work, lookup, max_files_per_trigger=1, available_now=False)
    wait_for_batches(first, 2)
    first.stop()
    second = start_audit_stream(spark, source, work, lookup, max_files_per_trigger=1)
    second.awaitTermination()
    expected = jobs.audit_invoice(spark, folder, AUDIT_DATE)
    assert rows_of(read_audit_table(spark, work).collect()) == rows_of(expected.collect())


def test_jobs_start_from_a_kept_current_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    work = os.path.join(scratch, "work")
    query = start_current_lines(spark, os.path.join(folder), work, glob="manifest.parquet")
    query.awaitTermination()
    kept = jobs.Inputs(spark, folder, AUDIT_DATE, current_path=os.path.join(work, "versions"))
    expected = jobs.Inputs(spark, folder, AUDIT_DATE)
    assert rows_of(kept.detail.collect()) == rows_of(expected.detail.collect())


def test_merged_batches_lose_and_double_nothing(spark, data_root, scratch):
    folder, table = os.path.join(data_root, "odd"), os.path.join(scratch, "versions")
    raw = spark.read.schema(schemas.MANIFEST).parquet(os.path.join(folder, "manifest.parquet"))
    part = F.pmod(F.xxhash64("shipment_id", "line_no", "received_at"), F.lit(4))
    current = rows_of(jobs.current_manifest(spark, folder).collect())
    for i in (0, 2):
        append_lines(raw.where(part == i), table, i)
    merge_batches(spark, table)
    append_lines(raw.where(part == 1), table, 1)
    append_lines(raw.where(part == 3), table, 3)
    # Batches after the merge are read beside it.
    assert rows_of(read_current_lines(spark, table).collect()) == current
    # What a merge leaves that stops before its switch.
    raw.limit(1).write.parquet(f"{table}-merged/2")
    assert rows_of(read_current_lines(spark, table).collect()) == current
    merge_batches(spark, table)
    append_lines(raw.where(part == 3), table, 3)
    merge_batches(spark, table)
    assert newest_merge(spark, table) == (2, [0, 2, 1, 3])
    history = read_history(spark, table)
    assert history.agg(F.sum("copies")).first()[0] == raw.count()
    assert rows_of(history.where("valid_until is null").select(*schemas.MANIFEST_COLUMNS).collect()) == current
    assert rows_of(read_current_lines(spark, table).collect()) == current


def test_history_tells_what_was_known_at_an_instant(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.schema(schemas.MANIFEST).parquet(os.path.join(folder, "manifest.parquet"))
    instant = raw.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    then = manifest_history(spark, folder).where(
        (F.col("received_at") <= instant) & F.coalesce(F.col("valid_until") > instant, F.lit(True)))
    expected = current_manifest(raw.where(F.col("received_at") <= instant))
    assert rows_of(then.select(*schemas.MANIFEST_COLUMNS).collect()) == rows_of(expected.collect())
