"""Products and their commodity codes: missing codes, and codes that contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearway.operators.declarations import duty_amount, duty_rates

PRODUCT = ["product_en", "product_zh"]


def suggest_hs_codes(lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """For each product with an unusable code, the code it is usually declared under.

    A product is a pair of names, compared in lower case without outer spaces.
    A line is open when its code has no tariff row, else settled.  The code on
    most settled lines is suggested, the smallest of equally frequent ones;
    products without settled lines or without any name get none.

    Lines are counted by product and code first, so a very common product is
    combined before it meets the tariff.
    """
    names = [F.lower(F.trim(c)).alias(p) for c, p in zip(("name_en", "name_zh"), PRODUCT)]
    known = tariff.select("hs_code").where("hs_code is not null").distinct().withColumn("settled", F.lit(True))
    codes = lines.groupBy(*names, "hs_code").agg(F.count("*").alias("lines"), F.sum("line_value").alias("value")) \
        .join(known, "hs_code", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    usable = F.col("settled") & ((F.col("product_en") != "") | (F.col("product_zh") != ""))
    products = codes.groupBy(*PRODUCT).agg(
        F.sum(F.when(~F.col("settled"), F.col("lines"))).alias("open_lines"),
        F.sum(F.when(~F.col("settled"), F.col("value"))).alias("open_value"),
        F.sum(F.when(usable, F.col("lines"))).alias("settled_lines"),
        F.min(F.when(usable, F.struct((-F.col("lines")).alias("order"), "hs_code"))).alias("best"))
    support = -F.col("best.order")
    return products.where("open_lines > 0").select(
        *PRODUCT, "open_lines", F.coalesce("open_value", F.lit(0)).cast("decimal(38,4)").alias("open_value"),
        F.col("best.hs_code").alias("suggested_code"), F.coalesce(support, F.lit(0)).alias("support_lines"),
        (support / F.col("settled_lines")).alias("support_share"))


def classification_conflicts(lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Products declared under several codes, with the duty under each and under the usual one.

    A product is an English name, compared in lower case without outer spaces; lines
    without a name or a code take no part.  The code on most lines is ``main_code``,
    the smallest of equally frequent ones.  ``duty_eur`` and ``main_duty_eur`` are the
    duty on the row's value and weight at the rates of its own code and of
    ``main_code``, by the rules of :func:`clearway.operators.declarations.duty_forecast`.

    The window runs over products and codes, so a common product is combined before.
    """
    product = F.lower(F.trim("name_en")).alias("product_en")
    codes = lines.where("hs_code is not null").groupBy(product, "hs_code").agg(
        F.count("*").alias("lines"), F.countDistinct("vat_no").alias("importers"),
        F.sum("line_value").cast("decimal(38,4)").alias("value"),
        F.sum(F.col("net_kg").cast("decimal(38,2)")).cast("double").alias("net_kg")).where("product_en <> ''")
    within = Window.partitionBy("product_en")
    usual = F.min(F.struct((-F.col("lines")).alias("order"), "hs_code")).over(within)
    conflicts = codes.withColumns({"codes": F.count("*").over(within), "main_code": usual["hs_code"]}).where("codes > 1")
    rates = duty_rates(tariff).select("hs_code", "rates")

    def duty(column: str) -> Column:
        return F.array_max(F.transform(column, lambda r: duty_amount(
            F.col("value").cast("double"), F.col("net_kg"), r["percent"], r["per_100_kg"])))

    return (conflicts.join(rates, "hs_code", "left")
            .join(rates.toDF("main_code", "main_rates"), "main_code", "left")
            .select("product_en", "hs_code", "lines", "importers", "value", "net_kg", "main_code",
                    duty("rates").alias("duty_eur"), duty("main_rates").alias("main_duty_eur")))
