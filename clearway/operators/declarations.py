"""Declaration items over time: corrections, expected duty, and what blocks a declaration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearway.operators import manifest
from clearway.operators.documents import HOUSE

ITEM = [*HOUSE, "hs_code"]
#: Measures of an item, with the type of their sums.
ITEM_MEASURES = {"quantity": ("quantity", "bigint"), "value": ("line_value", "decimal(38,4)"),
                 "gross_kg": ("gross_kg", "decimal(38,3)")}
#: A percentage of the value, and in compound rates an amount per 100 kg net; without white space.
DUTY_RATE = r"\A([0-9]+(?:\.[0-9]+)?)%(?:\+([0-9]+(?:\.[0-9]+)?)EUR/100kg)?\z"
#: Terms of which a document prints one for the whole house.
HOUSE_TERMS = ["incoterm", "incoterm_city", "delivery_country", "regime"]
BLOCKERS = ["bad_number", "code_not_found", "no_sender", "mixed_terms"]


def first_and_current_lines(raw: DataFrame) -> DataFrame:
    """Prepared lines of the first and of the current state of every manifest line.

    ``in_first`` and ``in_current`` tell which state a row belongs to; lines that
    were never amended belong to both.  All versions of a line meet once, in the
    aggregate that also finds the current lines.
    """
    columns = ["carton_id", "vat_no", "hs_code", "unit_price", "quantity", "gross_kg"]
    versions = raw.groupBy(*manifest.KEY).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("current_at"),
        F.collect_set(F.struct("received_at", *columns, manifest.row_hash())).alias("versions"))
    ends = F.filter("versions", lambda v: v["received_at"].isin(F.col("first_at"), F.col("current_at")))
    rows = versions.select(*manifest.KEY, "first_at", "current_at", F.explode(ends).alias("v")).select(
        *manifest.KEY, *[F.col(f"v.{c}").alias(c) for c in columns],
        (F.col("v.received_at") == F.col("first_at")).alias("in_first"),
        (F.col("v.received_at") == F.col("current_at")).alias("in_current"))
    return manifest.valued_lines(rows)


def declaration_corrections(raw: DataFrame) -> DataFrame:
    """Declaration items whose figures changed through amended manifest lines.

    An item is a house and commodity code.  ``change`` says whether it exists only
    now (``added``), only before (``removed``), or with other sums (``changed``);
    items that stayed the same are left out.  Sums are NULL where the item
    doesn't exist or all its values are NULL.
    """
    def sums(state: str) -> list[Column]:
        return [F.sum(F.when(F.col(f"in_{state}"), F.col(column))).cast(kind).alias(f"{name}_{state}")
                for name, (column, kind) in ITEM_MEASURES.items()]

    items = first_and_current_lines(raw).groupBy(*ITEM).agg(
        F.max("in_first").alias("was"), F.max("in_current").alias("is"), *sums("first"), *sums("current"))
    same = [F.col(f"{name}_first").eqNullSafe(F.col(f"{name}_current")) for name in ITEM_MEASURES]
    change = (F.when(~F.col("was"), "added").when(~F.col("is"), "removed")
              .when(~(same[0] & same[1] & same[2]), "changed"))
    return items.withColumn("change", change).where("change is not null").select(
        *ITEM, "change", *[f"{name}_{state}" for name in ITEM_MEASURES for state in ("first", "current")])


def duty_amount(value: Column, net_kg: Column, percent: Column, per_100_kg: Column) -> Column:
    """Duty in EUR; ``per_100_kg`` is NULL for rates without an amount by weight."""
    by_value = value * percent / 100
    return F.when(per_100_kg.isNull(), by_value).otherwise(by_value + net_kg * per_100_kg / 100)


def duty_rates(tariff: DataFrame) -> DataFrame:
    """Per code the readable duty rates of its newest tariff rows, and whether one has the anti-dumping flag.

    ``rates`` holds structs of ``percent`` and ``per_100_kg``; other duty texts give none.
    """
    text = F.regexp_replace("duty", r"[\s\p{Z}]+", "")
    part = lambda group: F.regexp_extract(text, DUTY_RATE, group).try_cast("double")
    rate = F.when(text.rlike(DUTY_RATE), F.struct(part(1).alias("percent"), part(2).alias("per_100_kg")))
    # A missing lookup date is the oldest.
    looked_up = F.coalesce("looked_up_on", F.lit("0001-01-01").cast("date"))
    rows = tariff.where("hs_code is not null").select("hs_code", looked_up.alias("at"), rate.alias("rate"), "anti_dumping")
    return rows.groupBy("hs_code", "at").agg(
        F.collect_set("rate").alias("rates"), F.max("anti_dumping").alias("anti_dumping")) \
        .groupBy("hs_code").agg(F.max_by(F.struct("rates", "anti_dumping"), "at").alias("newest")) \
        .select("hs_code", "newest.*")


def duty_forecast(lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Expected customs duty of every declaration item.

    ``lines`` are prepared lines with net weights.  Where several tariff rows are
    newest the highest duty counts.  ``duty_eur`` is NULL without a tariff row, with
    a rate text of another form, or when an amount that the rate needs is missing.
    """
    items = lines.groupBy(*ITEM).agg(
        F.sum("line_value").cast("decimal(38,4)").alias("value"),
        F.sum(F.col("net_kg").cast("decimal(38,2)")).cast("double").alias("net_kg"))
    duties = F.transform("rates", lambda r: duty_amount(
        F.col("value").cast("double"), F.col("net_kg"), r["percent"], r["per_100_kg"]))
    return items.join(duty_rates(tariff), "hs_code", "left").select(
        *ITEM, "value", "net_kg", F.array_max(duties).alias("duty_eur"), "anti_dumping")


def clearance_blockers(lines: DataFrame, tariff: DataFrame, params: DataFrame, senders: DataFrame) -> DataFrame:
    """For every house, why it can't be cleared as it is.

    ``blockers`` lists, in this order, ``bad_number`` (a line without a readable
    price, quantity or weight), ``code_not_found`` (a line whose code has no tariff
    row), ``no_sender`` (the shipment has no known exporter) and ``mixed_terms``
    (lines that disagree on terms of which documents print one).
    ``blocked_lines`` counts lines with one of the first two.
    """
    known = tariff.select("hs_code").where("hs_code is not null").distinct().withColumn("found", F.lit(True))
    bad = F.col("unit_price").isNull() | F.col("quantity").isNull() | F.col("gross_kg").isNull()
    judged = lines.join(known, "hs_code", "left").withColumns({"bad": bad, "unknown": F.col("found").isNull()})
    terms = [F.upper(F.regexp_replace(c, r"[\s\p{Z}]+", "")) for c in HOUSE_TERMS]
    mixed = [F.min(t) != F.max(t) for t in terms]
    houses = judged.groupBy(*HOUSE).agg(
        F.count("*").alias("lines"), F.count_if(F.col("bad") | F.col("unknown")).alias("blocked_lines"),
        F.max("bad").alias("bad_number"), F.max("unknown").alias("code_not_found"),
        (mixed[0] | mixed[1] | mixed[2] | mixed[3]).alias("mixed_terms"))
    sent = (params.join(senders.select("sender_id").distinct(), "sender_id", "left_semi")
            .select("shipment_id").distinct().withColumn("sent", F.lit(True)))
    named = F.filter(F.array(*[F.when(F.col(b), b) for b in BLOCKERS]), lambda b: b.isNotNull())
    return (houses.join(sent, "shipment_id", "left").withColumn("no_sender", F.col("sent").isNull())
            .select(*HOUSE, "lines", "blocked_lines", named.alias("blockers"))
            .withColumn("ready", F.size("blockers") == 0))
