"""Column functions on hand-computed cases, including odd inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from clearway.functions import (
    address_line,
    document_references,
    exact_mean,
    freight_fee,
    map_regime,
    normalize_hs_code,
    repair_grouped_number,
    round_half_even,
    strip_decimal_suffix,
    to_price,
    to_quantity,
    to_weight,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_hs_code(spark):
    got = one_column(spark, ["851712000099", "901210000.0", "abc", "85O4400000", " 8517120000 ",
                             "", None, "12345", "0901210000.0"], normalize_hs_code)
    assert got == ["8517120000", "0901210000", None, None, "8517120000", None, None, "12345",
                   "0901210000"]


def test_strip_decimal_suffix(spark):
    got = one_column(spark, ["1000.0", " 123 ", "8017 HP", None, "1.2.3"], strip_decimal_suffix)
    assert got == ["1000", " 123 ", "8017 HP", None, "1"]


def test_measures_typed_from_text(spark):
    assert one_column(spark, ["2.9", "n/a", "12.0", " 7 ", "-3.5", "1,25", "", None], to_quantity) == \
        [2, None, 12, 7, -3, None, None, None]
    assert one_column(spark, ["3.5", "3.50", "800 EUR", "+1.00005"], to_price) == \
        [Decimal("3.5000"), Decimal("3.5000"), None, Decimal("1.0001")]
    assert one_column(spark, ["0", "1.0355"], to_weight) == [Decimal("0.000"), Decimal("1.036")]


def test_round_half_even(spark):
    got = one_column(spark, [1.015, 2.5, 3.5, -0.005, None], lambda c: round_half_even(c, 2), "double")
    assert got[:2] == [1.01, 2.5]
    got0 = one_column(spark, [2.5, 3.5, 0.5, None], lambda c: round_half_even(c, 0), "double")
    assert got0 == [2.0, 4.0, 0.0, None]


def test_repair_grouped_number(spark):
    got = one_column(spark, ["1.234", "1.23", "1.2", "1.234.567", "12", "1.2345", "x.1", None, "7.0"],
                     repair_grouped_number)
    assert got == [1234.0, 1230.0, 1200.0, 1234567.0, 12.0, 1.2345, None, None, 7000.0]


def test_freight_fee(spark):
    got = one_column(spark, ["950.5", "1200", " 950 ", "", "n/a", "1.300,00", "800 EUR", None], freight_fee)
    assert got == [950.5, 1200.0, 950.0, 1300.0, 1300.0, 1300.0, 1300.0, 1300.0]


def test_map_regime(spark):
    got = one_column(spark, ["4000 GVR", "4200", "4000GVR", " 4200", "4000 gvr", None], map_regime)
    assert got == ["4000", "4200", "4000", " 4200", "4000 gvr", None]


def test_references_and_address(spark):
    df = spark.createDataFrame([("MB1", 2, "Gent", None, "BE")], "b string, n int, c string, p string, k string")
    refs = document_references("b", "n")
    row = df.select(*[v.alias(k) for k, v in refs.items()], address_line("c", "p", "k").alias("a"),
                    address_line(F.lit(None), F.lit(None), F.lit(None)).alias("blank")).first()
    assert (row.reference, row.invoice_no, row.house_bill) == ("MB1 - 2", "HBL - MB1 - 2", "MB1-HBL-2")
    assert row.a == "Gent  BE"
    assert row.blank == "  "


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_mean_does_not_depend_on_split(spark, parts):
    values = [0.1 * i + 1e-7 for i in range(1000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    got = df.agg(exact_mean("x")).first()[0]
    exact = sum(Decimal(repr(v)).quantize(Decimal("1e-10"), ROUND_HALF_UP) for v in values if v is not None)
    assert got == float(exact) / 1000
