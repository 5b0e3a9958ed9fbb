"""How often manifest rows are moved between tasks, and how new document folders are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clearway import schemas
from clearway.operators import documents, manifest
from clearway.plans import jobs
from clearway.sources import sinks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """An invented manifest: two lines in a house, one of them amended and repeated."""
    path = str(tmp_path_factory.mktemp("moved"))
    line = {c: "1" for c in schemas.MANIFEST_TEXT_COLUMNS}
    times = {1: ["2024-01-01"], 2: ["2024-01-01", "2024-01-02", "2024-01-02"]}
    rows = [{**line, "shipment_id": "s", "line_no": n, "at": t} for n in times for t in times[n]]
    made = spark.createDataFrame(rows).withColumn("received_at", F.to_timestamp("at"))
    made.select(*schemas.MANIFEST_COLUMNS).write.parquet(f"{path}/manifest.parquet")
    return path


def test_rows_are_moved_before_they_are_grouped(spark, folder):
    current = plan(jobs.current_manifest(spark, folder))
    assert current.count("Exchange") == 1
    assert current.rindex("Aggregate") < current.index("Exchange")


def test_exported_lines_are_moved_once(spark, folder):
    raw = jobs.Inputs(spark, folder).raw_manifest
    lines = manifest.current_manifest(raw, whole_shipments=True).repartition("shipment_id")
    assert plan(lines).count("Exchange") == 1 and lines.count() == 2


def test_history_moves_rows_once(spark, folder):
    history = manifest.line_history(jobs.Inputs(spark, folder).raw_manifest.withColumn("copies", F.lit(1)))
    assert plan(history).count("Exchange") == 1
    assert sorted((r.line_no, r.copies) for r in history.collect()) == [(1, 1), (2, 1), (2, 2)]


def test_quality_report_moves_rows_once(spark, folder):
    report = jobs.manifest_quality_report(spark, folder)
    assert plan(report).count("Exchange") == 2  # rows by line, then counts by shipment
    found = report.first()
    assert (found.raw_rows, found.repeated_rows, found.superseded_rows, found.current_lines) == (4, 1, 1, 2)


@pytest.mark.parametrize("job", [jobs.document_order, jobs.carton_count_flag, jobs.carton_runs, jobs.waybill_runs])
def test_positions_need_few_columns(spark, folder, job):
    moved = [x for x in job(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "RepartitionByExpression" in x or "Window" in x]
    assert moved and not any("product_url" in x for x in moved)


def test_new_folders_are_written_without_replacing_partitions(spark, scratch, monkeypatch):
    replaced = []
    write = sinks.write_partitioned
    monkeypatch.setattr(sinks, "write_partitioned", lambda *args: replaced.append(1) or write(*args))
    rows = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "x", 1), ("a", "x", 1)], "ship string, house string, n int")
    out = os.path.join(scratch, "docs")
    sinks.replace_groups(rows, out, ["ship", "house"], ["n"], rows.select("ship"))
    assert not replaced and sorted(map(tuple, spark.read.parquet(out).select("ship", "house", "n").collect())) == sorted(
        map(tuple, rows.collect()))
    sinks.replace_groups(rows.where("house = 'y'"), out, ["ship", "house"], ["n"], rows.select("ship"))
    assert replaced and spark.read.parquet(out).count() == 1
    sinks.replace_groups(rows.where("n > 5"), f"{out}-empty", ["ship", "house"], ["n"], rows.select("ship"))
    assert spark.read.parquet(f"{out}-empty").count() == 0


def test_printed_lines_store_and_move_only_printed_columns(spark, folder, monkeypatch):
    stored = []
    keep = jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, purpose="stage": stored.append(df.columns) or keep(df, purpose))
    for job in (jobs.invoice_lines, jobs.packing_list, jobs.totals_reconciliation):
        job(spark, folder).collect()
    assert stored and not any({"street", "consignee", "tracking_no"} & set(columns) for columns in stored)


def test_first_lines_are_found_by_house(spark, folder):
    lines = jobs.Inputs(spark, folder).lines
    for found in (documents.house_facts(lines), documents.declaration_lines(
            lines, *[spark.createDataFrame([], schemas.TABLES[t]) for t in ("shipment_params", "senders")])):
        groups = [x for x in plan(found).splitlines() if "Aggregate(" in x and "min(struct(" in x]
        assert groups and not any("hs_code" in x.split("functions=")[0] for x in groups)


def test_moved_lines_stay_in_many_partitions(spark, folder):
    moved = manifest.lines_together(jobs.Inputs(spark, folder).raw_manifest)
    assert moved.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
