"""Properties that hold whatever the data: totals, partitions of code sets, plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clearway.operators import documents, manifest
from clearway.plans import jobs

from conftest import AUDIT_DATE


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_shares_add_up_to_one(spark, odd):
    sums = jobs.gross_share(spark, odd).groupBy("shipment_id").agg(F.sum("gross_share").alias("s")).collect()
    assert all(r.s is None or math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_totals_reconcile(spark, odd):
    assert jobs.totals_reconciliation(spark, odd).filter(~F.col("consistent")).count() == 0


def test_freight_drift_is_bounded(spark, odd):
    assert jobs.freight_reconciliation(spark, odd).filter(~F.col("within_bound")).count() == 0


def test_new_and_unresolved_partition_the_missing_codes(spark, odd):
    missing = {r.hs_code for r in jobs.missing_hs_codes(spark, odd).collect()}
    new = {r.hs_code for r in jobs.new_tariff_rows(spark, odd, AUDIT_DATE).collect()}
    unresolved = {r.hs_code for r in jobs.unresolved_hs_codes(spark, odd, AUDIT_DATE).collect()}
    assert new | unresolved == missing and not new & unresolved
    assert jobs.refresh_tariff(spark, odd, AUDIT_DATE).count() == jobs.load_tariff(spark, odd).count() + len(new)


def test_positions_are_gap_free(spark, odd):
    order = jobs.document_order(spark, odd)
    bad = order.groupBy("shipment_id", "vat_no").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("m")) \
        .filter("n <> d OR n <> m")
    assert bad.count() == 0


def test_a_shipment_does_not_depend_on_others(spark, odd):
    raw = jobs.Inputs(spark, odd).raw_manifest
    one = raw.select("shipment_id").distinct().orderBy("shipment_id").first()[0]
    alone = manifest.prepare_manifest(manifest.current_manifest(raw.filter(F.col("shipment_id") == one)))
    together = jobs.prepare_manifest(spark, odd).filter(F.col("shipment_id") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0
    split = documents.house_totals(manifest.prepare_manifest(manifest.current_manifest(raw.repartition(13))))
    assert split.exceptAll(jobs.house_totals(spark, odd)).count() == 0


def test_approximate_counts_within_five_percent(spark, odd):
    lines = jobs.prepare_manifest(spark, odd)
    approx = {r.hs_code: r for r in jobs.approx_importers_per_code(spark, odd).collect()}
    exact = lines.filter("hs_code IS NOT NULL").groupBy("hs_code").agg(
        F.countDistinct("vat_no").alias("i"), F.countDistinct("shipment_id").alias("s")).collect()
    for r in exact:
        a = approx[r.hs_code]
        assert abs(a.importers - r.i) <= 0.05 * r.i and abs(a.shipments - r.s) <= 0.05 * r.s


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["prepare_manifest", "audit_invoice", "house_totals", "hs_summary",
                                  "declaration_lines", "importer_risk_profile"])
def test_plans_stay_in_the_jvm(spark, odd, name):
    dated = [AUDIT_DATE] if name in ("audit_invoice", "importer_risk_profile") else []
    plan = plan_text(getattr(jobs, name)(spark, odd, *dated))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, odd):
    plan = plan_text(jobs.missing_hs_codes(spark, odd))
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "line_no" in line]
    columns = {c.split(":")[0] for c in read[0].split("struct<")[1].split(">")[0].split(",")}
    assert columns == {"shipment_id", "line_no", "carton_id", "hs_code", "received_at"}


def test_audit_and_missing_codes_store_no_manifest_copy(spark, odd, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, purpose="stage": stored.append(df.columns) or df)
    jobs.missing_hs_codes(spark, odd).count()
    jobs.audit_invoice(spark, odd, AUDIT_DATE).count()
    assert all("shipment_id" not in columns for columns in stored)


def test_current_versions_take_one_shuffle(spark, odd):
    raw = jobs.Inputs(spark, odd).raw_manifest
    plan = plan_text(manifest.current_manifest(raw))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Window" not in plan


@pytest.mark.parametrize("name", [
    "house_bill_numbers", "document_references", "declaration_item_numbers", "consignee_profile", "map_regime",
    "address_lines", "shipment_overview", "allocate_freight", "freight_reconciliation", "importer_directory",
    "document_order", "carton_count_flag", "waybill_runs", "carton_runs", "description_lists", "shared_cartons"])
def test_narrow_jobs_store_no_manifest_copy(spark, odd, monkeypatch, name):
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, purpose="stage": stored.append(df.columns) or df)
    getattr(jobs, name)(spark, odd).count()
    assert not stored


@pytest.mark.parametrize("summary", [documents.hs_summary, documents.description_lists])
def test_commodity_summary_reads_the_lines_once(spark, odd, summary):
    assert plan_text(summary(jobs.Inputs(spark, odd).shared_lines)).count("FileScan parquet") == 1
