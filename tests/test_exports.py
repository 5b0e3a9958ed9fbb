"""Files written by one run and read by the next come back unchanged.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from clearway import schemas
from clearway.operators import tariff
from clearway.sources import scan_tariff
from clearway.sources.exports import check_exports, scan_exports, shipment_of, write_exports
from clearway.sources.sinks import write_tariff_text
from clearway.sources.tables import file_stem

DAY = datetime.datetime(2024, 3, 1)
#: Cells that a careless reader or writer would change.
CELLS = [" inner  and outer ", "a,b", 'say "hi"', '"', "\\", '\\"', "two\nlines", "two\r\nlines", "\n", "#1", "0012", "7.0", "\t", "é 漢字"]


def lines_of(spark, rows):
    full = [{c: None for c in schemas.MANIFEST_COLUMNS} | {"received_at": DAY} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.MANIFEST_COLUMNS) for r in full], schemas.MANIFEST)


def test_exports_come_back_as_written(spark, scratch):
    ships = ["S1", "a b", "x/y%2F+", "k=v", "été"]
    rows = [{"shipment_id": s, "line_no": 10 * i, "name_en": cell, "regime": CELLS[i % len(CELLS)], "street": ""}
            for s in ships for i, cell in enumerate([*CELLS, None], start=1)]
    write_exports(lines_of(spark, rows[::-1]), f"{scratch}/out")
    assert all(f.endswith(".csv.gz") for _, _, files in os.walk(f"{scratch}/out") for f in files if f.startswith("part-"))
    found = scan_exports(spark, f"{scratch}/out").collect()
    assert len(found) == len(rows)
    got = {(r.shipment_id, r.line_no): (r.name_en, r.regime, r.street) for r in found}
    assert got == {(r["shipment_id"], r["line_no"] // 10): (r["name_en"], r["regime"], None) for r in rows}
    assert all(r.received_at is not None for r in found)


def test_large_export_is_numbered_without_gaps(spark, scratch):
    """Larger than what Spark reads as one batch, with a line break in every row."""
    os.makedirs(f"{scratch}/in")
    headers = list(schemas.MANIFEST_HEADERS)
    with open(f"{scratch}/in/SHP 1.csv", "w", encoding="utf-8") as f:
        f.write(",".join(["extra", *reversed(headers)]) + "\n")
        for i in range(30_000):
            f.write(f'"note\n{i}",' + ",".join(["r"] * 23) + f',"bill\n{i}"\n')
    found = scan_exports(spark, f"{scratch}/in")
    assert found.select("line_no").distinct().count() == found.count() == 30_000
    assert found.where("line_no <> cast(substring(master_bill, 6) as int) + 1 or shipment_id <> 'SHP 1'").isEmpty()


def test_files_without_a_header_are_set_aside(spark, scratch):
    os.makedirs(f"{scratch}/in")
    headers = list(schemas.MANIFEST_HEADERS)
    files = {"good": headers, "less": [h for h in headers if h not in ("VAT号", "EORI")], "more": ["x", *headers, "b", "a"]}
    for name, columns in files.items():
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(columns), "," * (len(columns) - 1), ",".join('"1\n2"' for _ in columns)]) + "\n")
    with open(f"{scratch}/in/none.csv", "w", encoding="utf-8") as f:
        f.write(",".join(headers) + "\n")
    checked = {r.shipment_id: tuple(r)[2:] for r in check_exports(spark, f"{scratch}/in").collect()}
    assert checked == {"good": (2, [], [], True), "less": (2, ["EORI", "VAT号"], [], False),
                       "more": (2, [], ["a", "b", "x"], True), "none": (0, [], [], True)}
    found = sorted((r.shipment_id, r.line_no, r.eori) for r in scan_exports(spark, f"{scratch}/in").collect())
    assert found == [("good", 1, None), ("good", 2, "1\n2"), ("more", 1, None), ("more", 2, "1\n2")]


def test_saved_tariff_is_the_next_one(spark, scratch):
    day = datetime.date(2024, 5, 6)
    old = [("0101210000", cell, 1 / 3, i % 2 == 0, cell, None, day, "") for i, cell in enumerate(CELLS)]
    known = spark.createDataFrame([*old, old[0], (None, None, None, False, None, None, None, None)], schemas.TARIFF)
    new = spark.createDataFrame([("0202000000", "1 %", 1e-7, True, "n", "新", day, "l"),
                                 ("0303000000", "2 %", 1e17, False, "n", "新", day, "l")], schemas.TARIFF)
    write_tariff_text(tariff.extend_tariff(known, new), f"{scratch}/tariff")
    order = lambda rows: sorted(rows, key=repr)
    expected = [tuple(None if v == "" else v for v in r) for r in tariff.refresh_tariff(known, new).collect()]
    assert order(tuple(r) for r in scan_tariff(spark, f"{scratch}/tariff").collect()) == order(expected)


def test_compressed_file_is_named_like_a_plain_one(spark):
    names = spark.createDataFrame([("/in/S 1.csv",), ("/in/S 1.csv.gz",), ("/in/a.b.parquet",)], "path string")
    assert [r[0] for r in names.select(file_stem(F.col("path"))).collect()] == ["S 1", "S 1", "a.b"]
    assert shipment_of("/in/S%201.csv.gz") == shipment_of("/in/S%201.csv") == "S 1"
