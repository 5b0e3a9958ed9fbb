"""Small cases whose results were worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearway import functions, schemas
from clearway.operators import audit, documents, manifest, tariff
from clearway.plans import ingest, reports
from clearway.sources import read_dataset, scan_manifest, scan_tariff
from clearway.sources.tables import _typed_select
from clearway.streaming import read_audit_table, read_current_table, start_audit_stream

from conftest import AUDIT_DATE

DAY = datetime.datetime(2024, 3, 1)
LINE = {c: "x" for c in schemas.MANIFEST_COLUMNS} | {
    "shipment_id": "S1", "line_no": 1, "carton_id": "C1", "hs_code": "1234567890", "unit_price": "2", "quantity": "3",
    "gross_kg": "2", "vat_no": "V1", "received_at": DAY}


def lines_of(spark, *changes):
    rows = [LINE | change for change in changes]
    return spark.createDataFrame([tuple(r[c] for c in schemas.MANIFEST_COLUMNS) for r in rows], schemas.MANIFEST)


def one(spark, column, **values):
    names = list(values)
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"{n} string" for n in names)).select(column).first()[0]


@pytest.mark.parametrize("text, price, quantity, weight", [
    ("12\n", None, None, None), ("2.99999999999", Decimal("3.0000"), 2, Decimal("3.000")), (" 2.9 ", Decimal("2.9"), 2, Decimal("2.9")),
    ("1.00005", Decimal("1.0001"), 1, Decimal("1.000")), ("-1.5", Decimal("-1.5"), -1, Decimal("-1.5")), ("1,5", None, None, None)])
def test_numbers(spark, text, price, quantity, weight):
    assert one(spark, functions.to_price("t"), t=text) == price
    assert one(spark, functions.to_quantity("t"), t=text) == quantity
    assert one(spark, functions.to_weight("t"), t=text) == weight


def test_codes_with_a_line_end_are_not_codes(spark):
    assert one(spark, functions.normalize_hs_code("t"), t="12\n") is None
    assert one(spark, functions.normalize_hs_code("t"), t="123456789.0") == "0123456789"


def test_character_references(spark):
    text = "5 &#176;C caf&eacute; &lt;b&gt; &amp;lt; &#x1F600; &unknown; a & b &#39;q&#39;"
    assert one(spark, functions.text.decode_entities("t"), t=text) == "5 °C café <b> &lt; \U0001F600 &unknown; a & b 'q'"
    assert one(spark, functions.text.decode_entities("t"), t=None) is None


def test_json_numbers_are_read_as_written(spark):
    body = '{"rows":[{"country":"DE","samples":{"2021":{"importValue":12345678.9,"importQuantity": 1.5000}}}]}'
    row = tariff.trade_stats_rows(spark.createDataFrame([("12345678", body)], schemas.TRADE_STATS_RAW)).first()
    assert (row.value_text, row.quantity_text) == ("12345678.9", "1.5000")
    assert (row.import_value, row.import_quantity) == (12345678900.0, 1.5)


def test_document_order_flags_and_runs(spark):
    made = [dict(line_no=i, carton_id=c, waybill=w) for i, (c, w) in enumerate(
        [("B", "w1"), ("A", "w1"), ("A", "w2"), ("B", "w2"), ("C", "w1")], start=1)]
    placed = documents.document_positions(manifest.prepare_manifest(lines_of(spark, *made)))
    flags = {r.line_no: (r.position, r.carton_count) for r in documents.carton_count_flag(placed).collect()}
    assert flags == {2: (1, 1), 3: (2, 0), 1: (3, 1), 4: (4, 0), 5: (5, 1)}
    runs = lambda df: sorted(tuple(r)[2:] for r in df.collect())
    assert runs(documents.carton_runs(placed)) == [(1, 2, 2, "A"), (3, 4, 2, "B"), (5, 5, 1, "C")]
    assert runs(documents.waybill_runs(placed)) == [
        (1, 1, 1, "w1"), (2, 2, 1, "w2"), (3, 3, 1, "w1"), (4, 4, 1, "w2"), (5, 5, 1, "w1")]


def test_capacity_flag(spark):
    base = manifest.prepare_manifest(lines_of(spark, {}))
    for count, over in ((1979, False), (1980, True)):
        lines = base.drop("line_no").join(spark.range(count).withColumnRenamed("id", "line_no"))
        row = documents.shipment_overview(lines).first()
        assert (row.lines, row.over_capacity) == (count, over)


def test_repeated_tariff_codes_and_means(spark):
    lines = manifest.valued_lines(lines_of(spark, {}, dict(line_no=2, gross_kg="1")))
    known = [("1234567890", "4 %", price, False, "d", "中", None, None) for price in (4.0, 5.0)]
    table = spark.createDataFrame(known, "hs_code string, duty string, benchmark_eur_kg double, anti_dumping boolean, "
                                         "description_en string, description_zh string, looked_up_on date, link string")
    detail = audit.audit_invoice(lines, table)
    assert sorted((r.value_per_kg, r.benchmark_eur_kg, r.undervalued) for r in detail.collect()) == [
        (3.0, 4.0, True), (3.0, 5.0, True), (6.0, 4.0, False), (6.0, 5.0, False)]
    mean = audit.hs_value_profile(detail).first()
    assert (mean.mean_benchmark_eur_kg, mean.mean_value_per_kg) == (4.5, 4.5)
    assert audit.undervaluation_summary(audit.undervalued_lines(detail)).first().mean_gap == -1.5


def test_amendment_rate(spark):
    later = DAY + datetime.timedelta(days=2)
    raw = lines_of(spark, {}, {}, dict(received_at=later, unit_price="5"), dict(line_no=2), dict(line_no=3, quantity="n/a"),
                   dict(line_no=3, received_at=later, vat_no=None))
    found = {r.vat_no: tuple(r)[1:] for r in manifest.importer_amendment_rate(raw).collect()}
    assert found == {"V1": (2, 1, 0.5, Decimal(6), Decimal(15), Decimal(9)), "": (1, 1, 1.0, Decimal(0), Decimal(6), Decimal(6))}


def test_freight_by_country(spark):
    raw = lines_of(spark, dict(country_name="Germany", country_code="de", delivery_country="germany "),
                   dict(line_no=2, vat_no="V2", country_name="", country_code="", delivery_country="DE"),
                   dict(line_no=3, vat_no="V3", delivery_country=None, country_name=None, gross_kg="4"),
                   dict(shipment_id="S2", received_at=datetime.datetime(2024, 4, 30), delivery_country="FR", country_name="F"))
    fees = spark.createDataFrame([("S1", 1, "800"), ("S2", 1, "100")], schemas.SHIPMENT_PARAMS)
    found = documents.shipment_freight_by_country(manifest.prepare_manifest(raw), raw, fees).collect()
    march, april = datetime.date(2024, 3, 1), datetime.date(2024, 4, 1)
    assert sorted(tuple(r) for r in found) == [(march, "", 1, 1, 400), (march, "DE", 1, 2, 400), (april, "FR", 1, 1, 100)]


def test_files_replace_only_their_own_lines(spark, scratch):
    table, rejected = os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine")
    for name, rows in (("a", [{}, dict(line_no=2)]), ("b", [dict(unit_price="9")])):
        lines_of(spark, *rows).write.parquet(os.path.join(scratch, name))
        for _ in range(2):
            ingest.ingest_manifest_files(spark, os.path.join(scratch, name), table, rejected)
    assert sorted(float(r.unit_price) for r in read_dataset(spark, table).collect()) == [2, 2, 9]


def test_workbook_export_with_only_the_known_headers(spark, scratch):
    path = os.path.join(scratch, "S7.csv")
    with open(path, "w", newline="") as out:
        writer = csv.writer(out)
        writer.writerow(schemas.MANIFEST_HEADERS)
        writer.writerows([[f"{c}{i}" for c in schemas.MANIFEST_HEADERS.values()] for i in range(1, 30)])
    rows = scan_manifest(spark, path, "csv").collect()
    assert [(r.shipment_id, r.line_no, r.waybill) for r in sorted(rows, key=lambda r: r.line_no)] == [
        ("S7", i, f"waybill{i}") for i in range(1, 30)]
    assert all(r.received_at for r in rows)


@pytest.mark.parametrize("headers", [["anti-dumping"], ["anti_dumping"], ["anti-dumping", "anti_dumping"]])
def test_tab_separated_tariffs(spark, scratch, headers):
    path = os.path.join(scratch, "tariff.tsv")
    with open(path, "w") as out:
        out.write("\t".join(["hscode", "import_euro_kg", *headers]) + "\n")
        for code, marks in (("1234567890", ["anti-dumping", ""]), ("1234567891", ["", "anti-dumping"]), ("1234567892", ["", ""])):
            out.write("\t".join([code, "1.5", *marks[:len(headers)]]) + "\n")
    found = {r.hs_code[-1]: r.anti_dumping for r in scan_tariff(spark, path).collect()}
    assert found == {"0": True, "1": len(headers) == 2, "2": False}


def test_whole_numbers_written_as_floats(spark):
    df = spark.createDataFrame([("7.0",), ("x",)], "sender_id string")
    assert [r.sender_id for r in _typed_select(df, schemas.SENDERS).collect()] == [7, None]


def test_rerun_drops_documents_of_importers_that_are_gone(spark, scratch):
    for run, vat_no in enumerate(["V1", "V2"]):
        df = spark.createDataFrame([("S1", vat_no, 1), ("S2" if run == 0 else "S1", "V3", 2)], "shipment_id string, vat_no string, position int")
        reports._write_documents(df, os.path.join(scratch, "out"), True, ["position"], df.select("shipment_id"))
    back = reports.read_documents(spark, os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in back.collect()) == [("S1", "V2", 1), ("S1", "V3", 2), ("S2", "V3", 2)]


def test_streams_keep_lines_and_drop_old_candidates(spark, scratch, monkeypatch):
    source, work = os.path.join(scratch, "manifest.parquet"), os.path.join(scratch, "work")
    table = spark.createDataFrame([], "hs_code string, duty string, benchmark_eur_kg double, anti_dumping boolean, "
                                      "description_en string, description_zh string, looked_up_on date, link string")
    lines_of(spark, {}, dict(shipment_id="S2")).coalesce(1).write.parquet(source)
    start_audit_stream(spark, source, work, table).awaitTermination()
    assert read_audit_table(spark, work).count() == 2
    # The amendment takes the shipment's only line out of its carton; the first attempt stops half-way.
    lines_of(spark, dict(carton_id=None, received_at=DAY + datetime.timedelta(days=1))).coalesce(1).write.mode("append").parquet(source)
    def stop(*_):
        raise RuntimeError("stopped for the test")
    with monkeypatch.context() as broken:
        broken.setattr(audit, "audit_invoice", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            start_audit_stream(spark, source, work, table).awaitTermination()
    start_audit_stream(spark, source, work, table).awaitTermination()
    assert [r.shipment_id for r in read_audit_table(spark, work).collect()] == ["S2"]
    assert read_current_table(spark, work).count() == 2
