"""A small shipment computed by hand, end to end through the documents.

One shipment, two importers, one line without a carton.  An exact repeat of
line 1 and an earlier, superseded version of line 3 are added to check that
they change nothing.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clearway import schemas
from clearway.operators import audit, documents, manifest, tariff as tariff_ops

T0 = datetime.datetime(2024, 3, 1, 8, 0, 0)
T1 = datetime.datetime(2024, 3, 2, 8, 0, 0)


def line(no, carton, vat, code, price, qty, gross, received=T1, waybill="W1"):
    row = dict.fromkeys(schemas.MANIFEST_COLUMNS)
    row.update(shipment_id="S1", line_no=no, master_bill="MB1", waybill=waybill, carton_id=carton,
               tracking_no="123.0", hs_code=code, name_en=f"item {no}", name_zh=f"品{no}",
               unit_price=price, quantity=qty, gross_kg=gross, vat_no=vat, eori="E" + vat,
               consignee="C " + vat, street="1 Road", postcode="1000.0", city="Gent",
               country_code="BE", country_name="Belgium", delivery_country="BE", incoterm="DDP",
               incoterm_city="Gent", regime="4000 GVR", received_at=received)
    return row


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        line(1, "CARTON01", "BE01", "8517120000", "10.00", "7", "10"),
        line(1, "CARTON01", "BE01", "8517120000", "10.00", "7", "10"),
        line(2, "CARTON01", "BE01", "901210000.0", "4.00", "30", "30", waybill="W2"),
        line(3, "CARTON02", "FR02", "9503000000", "9.99", "11", "20", received=T0),
        line(3, "CARTON02", "FR02", "9503000000", "2.50", "11", "20"),
        line(4, None, "FR02", "9503000000", "1.00", "1", "99"),
    ]
    raw = spark.createDataFrame(rows, schemas.MANIFEST)
    lines = manifest.prepare_manifest(manifest.current_manifest(raw))
    tariff = spark.createDataFrame(
        [("8517120000", "0 %", 10.0, False, "phones", "电话", datetime.date(2024, 1, 1), ""),
         ("0901210000", "7.5 %", 4.0, True, "coffee", "咖啡", datetime.date(2024, 1, 1), "")],
        schemas.TARIFF)
    params = spark.createDataFrame([("S1", 7, "")], schemas.SHIPMENT_PARAMS)
    senders = spark.createDataFrame([(7, "Acme", "addr", "CN", "1 Port St", "Shenzhen", "518000.0")],
                                    schemas.SENDERS)
    return lines, tariff, params, senders


def test_lines(example):
    lines = example[0]
    got = {r.line_no: r for r in lines.collect()}
    assert sorted(got) == [1, 2, 3]
    expect = {1: (70.0, 1.38, 9.66, 7.00), 2: (120.0, 0.96, 28.80, 4.00), 3: (27.5, 1.75, 19.25, 1.38)}
    for no, (value, unit_net, net, per_kg) in expect.items():
        r = got[no]
        assert float(r.line_value) == value
        assert r.unit_net_kg == pytest.approx(unit_net, abs=1e-9)
        assert r.net_kg == pytest.approx(net, abs=1e-9)
        assert r.value_per_kg == pytest.approx(per_kg, abs=1e-9)
    assert got[2].hs_code == "0901210000" and got[2].cn8 == "09012100"
    assert got[1].tracking_no == "123" and got[1].postcode == "1000"
    assert sum(r.gross_share for r in got.values()) == pytest.approx(1.0)


def test_audit(example):
    lines, tariff = example[0], example[1]
    detail = {r.hs_code: r for r in audit.audit_invoice(lines, tariff).collect()}
    assert detail["8517120000"].gap == pytest.approx(-3.0) and detail["8517120000"].undervalued is True
    assert detail["0901210000"].gap == 0.0 and detail["0901210000"].undervalued is False
    assert detail["9503000000"].gap is None and detail["9503000000"].undervalued is None
    missing = tariff_ops.missing_hs_codes(audit.audit_candidates(lines), tariff).collect()
    assert [(r.hs_code, r.cn8) for r in missing] == [("9503000000", "95030000")]


def test_documents(example):
    lines, _, params, senders = example
    positioned = documents.document_positions(lines)
    flags = {r.line_no: r.carton_count for r in documents.carton_count_flag(positioned).collect()}
    assert flags == {1: 1, 2: 0, 3: 1}
    docs = {r.vat_no: r for r in documents.clearance_documents(lines, params, senders, "2025-01-31").collect()}
    be, fr = docs["BE01"], docs["FR02"]
    assert (be.house_bill, be.cartons, be.quantity, float(be.value), be.net_kg, float(be.gross_kg),
            be.hs_codes, be.freight) == ("MB1-HBL-1", 1, 37, 190.0, 38.46, 40.0, 2, 867)
    assert (fr.house_bill, fr.cartons, fr.quantity, float(fr.value), fr.net_kg, float(fr.gross_kg),
            fr.hs_codes, fr.freight) == ("MB1-HBL-2", 1, 11, 27.5, 19.25, 20.0, 1, 433)
    assert be.invoice_date == "31/01/2025" and be.sender_line2 == "Shenzhen 518000 CN"
    summary = documents.house_bill_summary(lines, params, senders, "2025-01-31")
    total = summary.filter("is_total").first()
    assert (total.master_bill, total.cartons, total.net_kg, float(total.gross_kg), float(total.value)) == \
        ("共计", 2, 57.71, 60.0, 217.5)
    decl = documents.declaration_lines(lines, params, senders).filter(F.col("vat_no") == "BE01") \
        .orderBy("Track_Trace").collect()
    assert [(r.HSCode, r.Track_Trace, r.Numberofpackages, r.or_4000_4200) for r in decl] == \
        [("0901210000", 1, 30, "4000"), ("8517120000", 2, 7, "4000")]
