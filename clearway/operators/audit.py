"""Valuation audit: declared value per kilogram against tariff benchmarks.

The audit checks distinct (waybill, code, value per kg, names) combinations of
each shipment.  The tariff is a dimension of commodity codes; adaptive execution
broadcasts it when its measured size is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearway.functions import exact_mean

CANDIDATE_COLUMNS = ["shipment_id", "waybill", "hs_code", "value_per_kg", "name_en", "name_zh"]
TARIFF_FACT_COLUMNS = ["duty", "benchmark_eur_kg", "anti_dumping", "description_en",
                       "description_zh", "looked_up_on", "link"]
DETAIL_COLUMNS = CANDIDATE_COLUMNS + TARIFF_FACT_COLUMNS + ["gap", "undervalued"]


def audit_candidates(lines: DataFrame) -> DataFrame:
    """Distinct combinations that the audit checks, per shipment."""
    return lines.select(*CANDIDATE_COLUMNS).distinct()


def tariff_lookup(candidates: DataFrame, tariff: DataFrame) -> DataFrame:
    """Every candidate with every tariff row of its code; unknown codes keep NULLs."""
    facts = tariff.select("hs_code", *TARIFF_FACT_COLUMNS)
    return candidates.join(facts, "hs_code", "left").select(*CANDIDATE_COLUMNS, *TARIFF_FACT_COLUMNS)


def valuation_risk(looked_up: DataFrame) -> DataFrame:
    """Gap to the benchmark and the undervaluation flag (NULL without a benchmark)."""
    gap = F.col("value_per_kg") - F.col("benchmark_eur_kg")
    gap = F.when(~F.isnan(gap), gap)
    return looked_up.withColumn("gap", gap).withColumn("undervalued", F.col("gap") < 0)


def audit_invoice(lines: DataFrame, extended_tariff: DataFrame) -> DataFrame:
    """Audit detail: candidates looked up in the extended tariff, with gap and flag."""
    detail = valuation_risk(tariff_lookup(audit_candidates(lines), extended_tariff))
    return detail.select(*DETAIL_COLUMNS)


def anti_dumping_lines(detail: DataFrame) -> DataFrame:
    """Detail rows whose code carries the anti-dumping flag."""
    return detail.filter(F.col("anti_dumping"))


def undervalued_lines(detail: DataFrame) -> DataFrame:
    """Detail rows at risk of undervaluation (gap below zero)."""
    return detail.filter(F.col("undervalued"))


def hs_value_profile(detail: DataFrame) -> DataFrame:
    """Mean benchmark and mean value per kg by shipment, code and Chinese names."""
    keys = ["shipment_id", "hs_code", "description_zh", "name_zh"]
    return detail.dropna(subset=keys).groupBy(*keys).agg(
        exact_mean("benchmark_eur_kg").alias("mean_benchmark_eur_kg"),
        exact_mean("value_per_kg").alias("mean_value_per_kg"))


def undervaluation_summary(undervalued: DataFrame) -> DataFrame:
    """Mean benchmark, value per kg and gap of undervalued rows by code and names."""
    keys = ["shipment_id", "hs_code", "name_en", "name_zh"]
    agg = undervalued.dropna(subset=keys).groupBy(*keys).agg(
        exact_mean("benchmark_eur_kg").alias("mean_benchmark_eur_kg"),
        exact_mean("value_per_kg").alias("mean_value_per_kg"),
        exact_mean("gap").alias("mean_gap"))
    return agg.select("shipment_id", "hs_code", F.lit(True).alias("undervalued"), "name_en",
                      "name_zh", "mean_benchmark_eur_kg", "mean_value_per_kg", "mean_gap")


def shipment_audit_summary(detail: DataFrame) -> DataFrame:
    """Per shipment: candidates, and those undervalued, anti-dumping or unknown.

    A candidate without a tariff match has exactly one detail row, whose
    anti-dumping flag is NULL (matched rows always carry true or false).
    """
    per_candidate = detail.groupBy(*CANDIDATE_COLUMNS).agg(
        F.bool_or(F.coalesce("undervalued", F.lit(False))).alias("u"),
        F.bool_or(F.coalesce("anti_dumping", F.lit(False))).alias("a"),
        F.bool_and(F.col("anti_dumping").isNull()).alias("n"))
    return per_candidate.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(F.col("u").cast("long")).alias("undervalued"),
        F.sum(F.col("a").cast("long")).alias("anti_dumping"),
        F.sum(F.col("n").cast("long")).alias("no_tariff"))


def tariff_coverage(lines: DataFrame, tariff: DataFrame, extended: DataFrame) -> DataFrame:
    """Per shipment: lines and value with a tariff row before and after the refresh."""
    before = tariff.select("hs_code").distinct().withColumn("kb", F.lit(True))
    after = extended.select("hs_code").distinct().withColumn("ka", F.lit(True))
    flagged = (lines.select("shipment_id", "hs_code", "line_value")
               .join(before, "hs_code", "left")
               .join(after, "hs_code", "left"))
    known_after = F.coalesce("ka", F.lit(False))
    return flagged.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("hs_code").isNull().cast("long")).alias("invalid_code"),
        F.sum(F.coalesce("kb", F.lit(False)).cast("long")).alias("known_before"),
        F.sum(known_after.cast("long")).alias("known_after"),
        F.coalesce(F.sum(F.when(known_after, F.col("line_value"))),
                   F.lit(0)).cast("decimal(38,4)").alias("value_known_after"))


def masked_undervaluation(lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Lines that reach the benchmark only because they weigh less than the product usually does.

    A low declared weight raises the value per kilogram.  ``typical_kg`` is the median
    weight per piece of all lines of the product (both names, in lower case without
    outer spaces); with it these lines would fall below their code's highest
    benchmark.  The median is exact; its memory grows with the distinct weights per
    piece of a product, not with its lines.
    """
    names = {"product_en": F.lower(F.trim("name_en")), "product_zh": F.lower(F.trim("name_zh"))}
    weighed = lines.where("quantity > 0 and gross_kg > 0").withColumns(
        names | {"piece_kg": F.col("gross_kg").cast("double") / F.col("quantity")}) \
        .where("product_en <> '' or product_zh <> ''")
    typical = weighed.groupBy(*names).agg(F.percentile("piece_kg", F.lit(0.5)).alias("typical_kg"))
    benchmarks = tariff.groupBy("hs_code").agg(F.max("benchmark_eur_kg").alias("benchmark_eur_kg"))
    # The comparisons that need no median come first, so few lines meet the products.
    passing = weighed.join(benchmarks, "hs_code").where("value_per_kg >= benchmark_eur_kg")
    return (passing.join(typical, list(names)).where("piece_kg < typical_kg")
            .withColumn("typical_value_per_kg", F.col("unit_price").cast("double") / F.col("typical_kg"))
            .where("typical_value_per_kg < benchmark_eur_kg")
            .select("shipment_id", "line_no", "vat_no", "hs_code", "value_per_kg", "benchmark_eur_kg",
                    "piece_kg", "typical_kg", "typical_value_per_kg"))
