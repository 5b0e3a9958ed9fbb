"""Written outputs read back unchanged; bad manifest files are set aside."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from clearway import schemas
from clearway.plans import jobs, reports
from clearway.plans.ingest import ingest_manifest_files, merge_tariff_table
from clearway.sources import read_dataset

from conftest import AUDIT_DATE, rows_of


def test_audit_report_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    counts = {r.output: r.rows for r in reports.audit_report(spark, folder, AUDIT_DATE, out=scratch).collect()}
    assert set(counts) == set(reports.AUDIT_OUTPUTS)
    detail = jobs.audit_invoice(spark, folder, AUDIT_DATE)
    back = read_dataset(spark, os.path.join(scratch, "detail"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in detail.schema]
    assert rows_of(back.collect()) == rows_of(detail.collect())
    assert counts["detail"] == detail.count()
    assert counts["new_tariff_rows"] == jobs.new_tariff_rows(spark, folder, AUDIT_DATE).count()
    assert counts["unresolved"] == jobs.unresolved_hs_codes(spark, folder, AUDIT_DATE).count()
    # A rerun replaces the earlier results.
    again = {r.output: r.rows for r in reports.audit_report(spark, folder, AUDIT_DATE, out=scratch).collect()}
    assert again == counts


def test_clearance_docs_round_trip(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    counts = reports.clearance_docs(spark, folder, AUDIT_DATE, out=scratch)
    per_output = {r.output: r.n for r in counts.groupBy("output").agg(F.sum("rows").alias("n")).collect()}
    invoice = jobs.invoice_lines(spark, folder)
    assert per_output["invoice_lines"] == invoice.count()
    back = reports.read_documents(spark, os.path.join(scratch, "invoice_lines"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in invoice.schema]
    assert rows_of(back.collect()) == rows_of(invoice.collect())
    assert per_output["house_bill_summary"] == jobs.house_bill_summary(spark, folder, AUDIT_DATE).count()


def test_ingest_rejects_bad_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.schema(schemas.MANIFEST).parquet(os.path.join(folder, "manifest.parquet"))
    source = os.path.join(scratch, "incoming")
    raw.limit(200).write.parquet(os.path.join(source, "good"))
    raw.drop("regime").limit(50).write.parquet(os.path.join(source, "bad"))
    # A spreadsheet export with the original headers, made up for the test.
    headers = {v: k for k, v in schemas.MANIFEST_HEADERS.items()}
    export = os.path.join(source, "export")
    os.makedirs(export)
    rows = raw.orderBy("shipment_id", "line_no").limit(20).collect()
    with open(os.path.join(export, "sheet.parquet.csv"), "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([headers.get(c, c) for c in schemas.MANIFEST_COLUMNS])
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    result = ingest_manifest_files(spark, source, os.path.join(scratch, "typed"),
                                   os.path.join(scratch, "quarantine"))
    assert len(result.accepted) >= 1 and len(result.rejected) >= 1
    assert all("/bad/" in p for p in result.rejected)
    typed = read_dataset(spark, os.path.join(scratch, "typed")).drop("shipment")
    assert typed.count() == 200
    quarantined = read_dataset(spark, os.path.join(scratch, "quarantine"))
    assert quarantined.count() == typed.filter(F.size("issues") > 0).count()
    csv_result = ingest_manifest_files(spark, export, os.path.join(scratch, "typed_csv"),
                                       os.path.join(scratch, "quarantine_csv"), fmt="csv")
    assert csv_result.rejected == [] and len(csv_result.accepted) == 1
    assert read_dataset(spark, os.path.join(scratch, "typed_csv")).count() == 20


def test_tariff_table_upsert(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    table, staging = os.path.join(scratch, "tariff"), os.path.join(scratch, "tariff_staging")
    loaded = jobs.load_tariff(spark, folder)
    first = merge_tariff_table(spark, loaded, table, staging)
    assert first.count() == loaded.filter("hs_code IS NOT NULL").select("hs_code").distinct().count()
    refreshed = jobs.refresh_tariff(spark, folder, AUDIT_DATE)
    merged = merge_tariff_table(spark, refreshed, table, staging)
    expected = jobs.tariff_current(spark, folder, AUDIT_DATE)
    assert rows_of(merged.collect()) == rows_of(expected.collect())
    # Merging the same rows again changes nothing.
    again = merge_tariff_table(spark, refreshed, table, staging)
    assert rows_of(again.collect()) == rows_of(expected.collect())


def test_shipment_named_after_its_file(spark, data_root, scratch):
    from clearway.sources import scan_manifest

    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.schema(schemas.MANIFEST).parquet(os.path.join(folder, "manifest.parquet"))
    one = raw.select("shipment_id").orderBy("shipment_id").first()[0]
    path = os.path.join(scratch, f"{one}.csv")
    rows = raw.filter(F.col("shipment_id") == one).drop("shipment_id").collect()
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([c for c in schemas.MANIFEST_COLUMNS if c != "shipment_id"])
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    loaded = scan_manifest(spark, path, "csv")
    assert loaded.columns == schemas.MANIFEST_COLUMNS
    assert {r.shipment_id for r in loaded.select("shipment_id").distinct().collect()} == {one}
    assert loaded.count() == len(rows)


def test_documents_of_a_later_run_replace_earlier_ones(spark, data_root, scratch):
    """The second run lacks one importer of a shipment and another shipment altogether."""
    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "docs")
    reports.clearance_docs(spark, folder, AUDIT_DATE, out=out)
    before = jobs.invoice_lines(spark, folder)
    houses = before.groupBy("shipment_id").agg(F.min("vat_no").alias("vat_no"), F.countDistinct("vat_no").alias("n"))
    changed = houses.where("n > 1 and vat_no <> ''").orderBy("shipment_id").first()
    inputs = jobs.Inputs(spark, folder, AUDIT_DATE)
    inputs.raw_manifest = inputs.raw_manifest.where(
        (F.col("shipment_id") == changed.shipment_id) & (F.coalesce("vat_no", F.lit("")) != changed.vat_no))
    reports.write_clearance_docs(inputs, out)
    # Whoever reads the folder itself sees the same as read_documents.
    found = spark.read.parquet(os.path.join(out, "invoice_lines")).groupBy("shipment_id", "vat_no").count().collect()
    gone = (changed.shipment_id, changed.vat_no)
    expected = before.groupBy("shipment_id", "vat_no").count().collect()
    assert sorted(map(tuple, found)) == sorted(tuple(r) for r in expected if tuple(r)[:2] != gone)


def test_corrected_file_replaces_all_its_lines(spark, data_root, scratch):
    """A file named two shipments, one with a bad price; its correction names one, and no issue is left."""
    row = {c: "1" for c in schemas.MANIFEST_COLUMNS} | {"hs_code": "1234567890", "received_at": "2024-03-01"}
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)

    def write(name, *rows):
        with open(os.path.join(source, name), "w", newline="") as fh:
            w = csv.DictWriter(fh, schemas.MANIFEST_COLUMNS)
            w.writeheader()
            w.writerows([row | r for r in rows])

    def load():
        result = ingest_manifest_files(spark, source, f"{scratch}/typed", f"{scratch}/quarantine", fmt="csv")
        assert len(result.accepted) == 2 and not result.rejected
        return [sorted(r[0] for r in spark.read.parquet(f"{scratch}/{t}").select("shipment_id").collect())
                for t in ("typed", "quarantine")]

    write("a.csv", {"shipment_id": "007"}, {"shipment_id": "S 2/b", "unit_price": "n/a"})
    write("b.csv", {"shipment_id": "S3", "gross_kg": "?"})
    assert load() == [["007", "S 2/b", "S3"], ["S 2/b", "S3"]]
    write("a.csv", {"shipment_id": "007"})
    assert load() == [["007", "S3"], ["S3"]]
    write("a.csv")
    assert load() == [["S3"], ["S3"]]
    write("b.csv", {"shipment_id": "S3"})
    assert load() == [["S3"], []]
