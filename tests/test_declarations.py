"""Importers, corrections, duties, blockers and suggested codes on cases worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearway import schemas
from clearway.operators import audit, classification, declarations, manifest
from clearway.operators import tariff as tariff_steps
from clearway.operators.components import connected_components
from clearway.operators.importers import importer_groups
from clearway.plans import jobs
from clearway.sources import scan_tariff

from conftest import AUDIT_DATE

DAY = datetime.datetime(2024, 3, 1)
LATER = DAY + datetime.timedelta(days=3)
LINE = {c: "x" for c in schemas.MANIFEST_COLUMNS} | {
    "shipment_id": "S1", "line_no": 1, "carton_id": "C1", "hs_code": "1234567890", "unit_price": "2", "quantity": "3",
    "gross_kg": "2", "vat_no": "V1", "eori": "", "received_at": DAY}


def raw_lines(spark, *changes):
    rows = [LINE | {"line_no": i} | change for i, change in enumerate(changes, start=1)]
    return spark.createDataFrame([tuple(r[c] for c in schemas.MANIFEST_COLUMNS) for r in rows], schemas.MANIFEST)


def lines_of(spark, *changes):
    return manifest.prepare_manifest(manifest.current_manifest(raw_lines(spark, *changes)))


def tariff_of(spark, *rows):
    """Tariff rows from (code, duty, anti-dumping flag, lookup date)."""
    full = [(code, duty, 1.0, flag, "d", "d", day, "") for code, duty, flag, day in rows]
    return spark.createDataFrame(full, schemas.TARIFF)


# ------------------------------------------------------------ importers


def test_vat_numbers_are_linked_through_chains(spark):
    """V0 - V1 - ... - V30 share a customs id with the next; the order of the rows is no help."""
    chain = [dict(vat_no=f"V{i:02}", eori=f"E{j:02}") for i in range(31) for j in (i, i + 1) if 0 < j < 31]
    found = importer_groups(lines_of(spark, *chain[::2], *chain[1::2])).collect()
    assert len(found) == 1 and found[0].importer_id == "V00"
    assert found[0].vat_nos == [f"V{i:02}" for i in range(31)] and found[0].eoris == [f"E{i:02}" for i in range(1, 31)]
    assert (found[0].shipments, found[0].houses, found[0].lines, found[0].value) == (1, 31, 60, Decimal(360))


def test_importers_are_compared_without_case_space_and_document_suffix(spark):
    found = importer_groups(lines_of(
        spark, dict(vat_no="nl 1-1", eori="e 1"), dict(vat_no="NL1", eori="", unit_price="n/a"), dict(vat_no="NL1-2"),
        dict(vat_no="DE2", eori="E1", shipment_id="S2"), dict(vat_no="FR3", eori=None), dict(vat_no="FR4", eori=" "),
        dict(vat_no=None, eori="E1"), dict(vat_no="-7", eori="E1"), dict(vat_no="E1", eori="FR3"))).collect()
    assert sorted((r.importer_id, r.vat_nos, r.eoris, r.shipments, r.houses, r.lines, r.value) for r in found) == [
        ("DE2", ["DE2", "NL1"], ["E1"], 2, 4, 4, Decimal(18)),
        ("E1", ["E1"], ["FR3"], 1, 1, 1, Decimal(6)),
        ("FR3", ["FR3"], [], 1, 1, 1, Decimal(6)), ("FR4", ["FR4"], [], 1, 1, 1, Decimal(6))]


def test_no_importers(spark):
    assert importer_groups(lines_of(spark, dict(vat_no=""))).collect() == []


def test_components_of_text_nodes(spark):
    links = [("a", "b"), ("c", "b"), ("x", "y"), ("z", "z")]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found["a"] == found["b"] == found["c"] != found["x"] == found["y"] and len(found) == 5


# ------------------------------------------------------------ corrections


def test_corrections(spark):
    """One case for each kind of change, and amendments that change nothing declared."""
    raw = raw_lines(
        spark,
        dict(line_no=1), dict(line_no=1, received_at=LATER, quantity="4"),  # other quantity
        dict(line_no=2, hs_code="2222222222"), dict(line_no=2, hs_code="3333333333", received_at=LATER),  # moved to another code
        dict(line_no=3, vat_no="V2"), dict(line_no=3, vat_no="V2", received_at=LATER, name_en="other"),  # other name only
        dict(line_no=4, vat_no="V3", unit_price="n/a"), dict(line_no=4, vat_no="V3", unit_price="0", received_at=LATER),  # NULL, then 0
        dict(line_no=5, vat_no="V4"), dict(line_no=5, vat_no="V4", carton_id=None, received_at=LATER),  # dropped from the manifest
        dict(line_no=6, vat_no="V5", hs_code="TBD", quantity="1"),
        dict(line_no=6, vat_no="V5", hs_code="TBD", quantity="9", received_at=DAY + datetime.timedelta(days=1)),
        dict(line_no=6, vat_no="V5", hs_code="TBD", quantity="1", received_at=LATER),  # changed and changed back
        dict(line_no=7, shipment_id="S2"), dict(line_no=7, shipment_id="S2"))  # a repeat
    found = {(r.vat_no, r.hs_code): tuple(r)[3:] for r in declarations.declaration_corrections(raw).collect()}
    assert found == {
        ("V1", "1234567890"): ("changed", 3, 4, Decimal(6), Decimal(8), Decimal(2), Decimal(2)),
        ("V1", "2222222222"): ("removed", 3, None, Decimal(6), None, Decimal(2), None),
        ("V1", "3333333333"): ("added", None, 3, None, Decimal(6), None, Decimal(2)),
        ("V3", "1234567890"): ("changed", 3, 3, None, Decimal(0), Decimal(2), Decimal(2)),
        ("V4", "1234567890"): ("removed", 3, None, Decimal(6), None, Decimal(2), None)}


# ------------------------------------------------------------ duties


@pytest.mark.parametrize("duty, expected", [
    ("4.70 %", 4.7), (" 4.70% ", 4.7), ("0 %", 0.0), ("4.70 % + 94.00 EUR / 100 kg", 9.4), ("4.70%+94 EUR/100kg", 9.4),
    ("4.70 % + 94.00 EUR / 1000 p/st", None), ("free", None), ("", None), (None, None), ("4,70 %", None)])
def test_duty_rates(spark, duty, expected):
    lines = lines_of(spark, {}).selectExpr("shipment_id", "vat_no", "hs_code", "cast(100 as decimal(38,4)) line_value", "5.0D net_kg")
    row = declarations.duty_forecast(lines, tariff_of(spark, ("1234567890", duty, False, None))).first()
    assert row.duty_eur == (expected if expected is None else pytest.approx(expected)) and row.anti_dumping is False


def test_newest_and_highest_duty_counts(spark):
    old, new = datetime.date(2022, 1, 1), datetime.date(2024, 1, 1)
    tariff = tariff_of(spark, ("1", "90 %", True, old), ("1", "5 %", False, new), ("1", "7 %", True, new), ("1", "free", False, new),
                       ("2", "3 %", False, None), ("2", "free", False, old), ("3", "1 % + 1 EUR / 100 kg", False, None))
    lines = lines_of(spark, dict(hs_code="1"), dict(hs_code="2"), dict(hs_code="TBD"), dict(hs_code="9"),
                     dict(hs_code="3", gross_kg="n/a"))
    found = {r.hs_code: (r.duty_eur, r.anti_dumping) for r in declarations.duty_forecast(lines, tariff).collect()}
    assert found == {"1": (pytest.approx(0.42), True), "2": (None, False), None: (None, None), "9": (None, None), "3": (None, False)}


# ------------------------------------------------------------ blockers


def test_each_blocker(spark):
    tariff = tariff_of(spark, ("1234567890", "1 %", False, None), ("1234567890", "2 %", False, None))
    params = spark.createDataFrame([("S1", 1, ""), ("S2", 9, "")], schemas.SHIPMENT_PARAMS)
    senders = spark.createDataFrame([(1, *"abcdef"), (1, *"ghijkl")], schemas.SENDERS)
    lines = lines_of(
        spark, dict(vat_no="ok", regime="4000GVR", incoterm="ddp"), dict(vat_no="ok", regime="4000 GVR", incoterm="DDP "),
        dict(vat_no="number", gross_kg="n/a", hs_code="TBD"), dict(vat_no="number", quantity=None), dict(vat_no="number"),
        dict(vat_no="code", hs_code="5555555555"), dict(vat_no="terms", incoterm_city="A"), dict(vat_no="terms", incoterm_city=None),
        dict(vat_no="sender", shipment_id="S2"), dict(vat_no="sender", shipment_id="S3"))
    found = {(r.shipment_id, r.vat_no): tuple(r)[2:] for r in
             declarations.clearance_blockers(lines, tariff, params, senders).collect()}
    assert found == {
        ("S1", "ok"): (2, 0, [], True), ("S1", "number"): (3, 2, ["bad_number", "code_not_found"], False),
        ("S1", "code"): (1, 1, ["code_not_found"], False), ("S1", "terms"): (2, 0, ["mixed_terms"], False),
        ("S2", "sender"): (1, 0, ["no_sender"], False), ("S3", "sender"): (1, 0, ["no_sender"], False)}


# ------------------------------------------------------------ suggested codes


def test_usual_code_is_suggested(spark):
    tariff = tariff_of(spark, ("1", "", False, None), ("2", "", False, None), ("2", "", True, None))
    lamp, cup = dict(name_en="Lamp ", name_zh="灯"), dict(name_en="cup", name_zh="杯")
    found = {r.product_en: tuple(r)[1:] for r in classification.suggest_hs_codes(lines_of(
        spark, lamp | dict(hs_code="2"), lamp | dict(hs_code="1", name_en=" LAMP"), lamp | dict(hs_code="TBD"),
        lamp | dict(hs_code="7", unit_price="n/a"),  # a tie between 1 and 2; 7 has no tariff row
        cup | dict(hs_code="2"), cup | dict(hs_code="2"), cup | dict(hs_code="1"), cup | dict(hs_code=None),
        dict(name_en="new", name_zh="", hs_code=""), dict(name_en="", name_zh=None, hs_code=""),
        dict(name_en=None, name_zh=" ", hs_code="1"), dict(name_en="known", hs_code="1")), tariff).collect()}
    assert found == {"lamp": ("灯", 2, Decimal(6), "1", 1, 0.5), "cup": ("杯", 1, Decimal(6), "2", 2, 2 / 3),
                     "new": ("", 1, Decimal(6), None, 0, None), "": ("", 1, Decimal(6), None, 0, None)}


def test_conflicting_codes(spark):
    """A lamp under two codes, the second on more lines; a cup under one; a tie between two codes."""
    tariff = tariff_of(spark, ("1", "10 %", False, None), ("2", "5 %", False, None), ("2", "7 %", False, None))
    lines = lines_of(spark, dict(name_en="Lamp ", hs_code="1"), dict(name_en="lamp", hs_code="2"),
                     dict(name_en="LAMP", hs_code="2", vat_no="V2", unit_price="n/a"), dict(name_en="cup", hs_code="1"),
                     dict(name_en="lamp", hs_code="TBD"), dict(name_en=" ", hs_code="1"), dict(name_en=None, hs_code="2"),
                     dict(name_en="tie", hs_code="9", unit_price=None), dict(name_en="tie", hs_code="1"))
    found = {(r.product_en, r.hs_code): (r.lines, r.importers, r.value, r.main_code, r.duty_eur, r.main_duty_eur)
             for r in classification.classification_conflicts(lines, tariff).collect()}
    assert found == {
        ("lamp", "1"): (1, 1, Decimal(6), "2", pytest.approx(0.6), pytest.approx(0.42)),
        ("lamp", "2"): (2, 2, Decimal(6), "2", pytest.approx(0.42), pytest.approx(0.42)),
        ("tie", "1"): (1, 1, Decimal(6), "1", pytest.approx(0.6), pytest.approx(0.6)),
        ("tie", "9"): (1, 1, None, "1", None, None)}


def test_low_weight_hides_a_low_value(spark):
    """Pieces usually weigh 2 kg and cost 2; the benchmark is 1.5 per kg."""
    tariff = tariff_of(spark, ("1234567890", "", False, None)).withColumn("benchmark_eur_kg", F.lit(1.5))
    weights = ["2", "2", "1", "0", "n/a", "3"]
    lines = lines_of(spark, *[dict(name_en=" Lamp" if i % 2 else "lamp", quantity="1", gross_kg=w) for i, w in enumerate(weights)],
                     dict(name_en="alone", quantity="1", gross_kg="1"), dict(name_en="", name_zh=None, quantity="1", gross_kg="1"))
    found = audit.masked_undervaluation(lines, tariff.union(tariff)).collect()
    assert [tuple(r)[1:2] + tuple(r)[4:] for r in found] == [(3, 2.0, 1.5, 1.0, 2.0, 1.0)]


def test_renewed_tariff(spark):
    """Code 1 has an older lookup than its page, code 2 a newer one, code 3 none, and one row no code."""
    old, page, new = (datetime.date(year, 1, 1) for year in (2022, 2023, 2024))
    known = tariff_of(spark, ("1", "4 %", True, old), ("1", None, False, None), ("1", "4 %", True, old), ("2", "4 %", False, new),
                      ("2", "4 %", False, old), ("3", "5 %", False, None), (None, "x", False, None), (None, "x", False, None))
    pages = spark.createDataFrame([(c, page, "") for c in "1234"], "hs_code string, fetched_on date, html string")
    assert sorted(r.hs_code for r in tariff_steps.renewable_codes(known, pages).collect()) == ["1", "3"]
    renewals = tariff_of(spark, ("1", "6 %", False, new), ("3", "5 %", False, new))
    renewed = tariff_steps.renew_tariff(known, renewals)
    found = sorted((r.hs_code or "", r.duty, r.renewed, r.old_duties, r.old_anti_dumping) for r in renewed.collect())
    assert found == [("", "x", False, None, None), ("", "x", False, None, None), ("1", "6 %", True, ["4 %"], True),
                     ("2", "4 %", False, None, None), ("2", "4 %", False, None, None), ("3", "5 %", True, ["5 %"], False)]
    assert [tuple(r) for r in tariff_steps.changed_rates(renewed).collect()] == [("1", ["4 %"], "6 %", True, False)]
    again = renewed.select(*schemas.TARIFF_COLUMNS)
    assert tariff_steps.renewable_codes(again, pages).count() == 0


def test_renewed_tariff_is_the_next_tariff_file(spark, data_root, scratch):
    """Renewing keeps every code, and the written file holds the same rows."""
    folder = os.path.join(data_root, "odd")
    renewed = jobs.renew_tariff(spark, folder, AUDIT_DATE, out=f"{scratch}/next").select(*schemas.TARIFF_COLUMNS)
    refreshed = jobs.refresh_tariff(spark, folder, AUDIT_DATE)
    codes = lambda rows: {r.hs_code for r in rows.select("hs_code").collect()}
    assert codes(renewed) == codes(refreshed)
    assert codes(scan_tariff(spark, f"{scratch}/next/tariff")) == codes(refreshed)
    assert scan_tariff(spark, f"{scratch}/next/tariff").count() == renewed.count()
