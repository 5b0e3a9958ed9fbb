"""Manifest lines: current versions, typing and the derived measures.

``prepare_manifest`` is the common input of the audit and the documents.  Every
"whole file" total of a single workbook becomes a total per ``shipment_id``,
computed with a grouped aggregate (partial aggregation on the map side, so a
very large shipment does not land in one task) and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearway import schemas
from clearway.functions import (
    cn8_of,
    normalize_hs_code,
    round_half_even,
    strip_decimal_suffix,
    to_price,
    to_quantity,
    to_weight,
)

KEY = ["shipment_id", "line_no"]
#: Lines are moved in blocks of so many numbers; see :func:`lines_together`.
BLOCK, BLOCK_LINES = "__block", 1000
LINE = [*KEY, BLOCK]

# Text columns of prepared lines that are shown as '' when missing.
BLANKED_TEXT = [
    "master_bill", "waybill", "tracking_no", "name_en", "name_zh", "material",
    "product_url", "vat_no", "eori", "consignee", "street", "postcode", "city",
    "country_code", "country_name", "delivery_country", "incoterm",
    "incoterm_city", "regime",
]

ISSUES = ["no_carton", "bad_price", "bad_quantity", "bad_weight", "bad_hs_code"]


def lines_together(rows: DataFrame, whole_shipments: bool = False) -> DataFrame:
    """Manifest rows with all versions of a line in one task, for groups and windows by ``LINE``.

    Rows are moved before they are grouped: hardly any line has several versions, so
    grouping them first would sort and spill whole files for nothing.  Neighbouring lines go
    together, and a large shipment is spread over tasks unless ``whole_shipments`` is set.
    """
    block = F.lit(0) if whole_shipments else F.expr(f"line_no div {BLOCK_LINES}")
    # With a number, Spark doesn't merge partitions by their compressed size: a few columns
    # compress so well that merged ones would hold more lines than memory.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(BLOCK, block).repartition(tasks, "shipment_id", *([] if whole_shipments else [BLOCK]))


def current_manifest(raw: DataFrame, columns: list[str] = schemas.MANIFEST_COLUMNS,
                     every_line: bool = False, whole_shipments: bool = False) -> DataFrame:
    """One current version per shipment line.

    One grouped aggregate per line key collects the set of distinct versions
    and the latest arrival time; the versions at that time stay.  Exact
    repeats collapse in the set, so a line copied any number of times never
    grows a group.  Differing versions that share the latest time all stay.
    One shuffle (see :func:`lines_together`).

    With fewer ``columns`` only these are read and shuffled; versions that agree
    in them are then one row, which suits jobs that look at distinct values.
    With ``every_line`` they stay apart by a hash of the whole row, so that lines
    can be counted and summed.
    """
    rest = [c for c in schemas.MANIFEST_COLUMNS if c not in KEY and c in {*columns, "received_at"}]
    rows = raw.select(*KEY, *rest, *([row_hash()] if every_line else []))
    grouped = lines_together(rows, whole_shipments).groupBy(*LINE).agg(
        F.max("received_at").alias("__latest"),
        F.collect_set(F.struct(*rest, *(["__row"] if every_line else []))).alias("__versions"))
    current = grouped.select(
        *KEY, F.explode(F.filter("__versions", lambda v: v["received_at"] == F.col("__latest"))).alias("v"))
    return current.select(*KEY, *[F.col("v")[c].alias(c) for c in rest if c in columns])


def line_history(versions: DataFrame) -> DataFrame:
    """One row per distinct manifest row, with how often it arrived and until when it held.

    ``versions`` are manifest rows with ``copies``, so that a history and later rows can be
    put together.  ``valid_until`` is the next later arrival of the same line; rows without
    one are the current lines.  Rows are moved once, for the sums and for the times.
    """
    later = (Window.partitionBy(*LINE).orderBy(-F.unix_micros("received_at"))
             .rangeBetween(Window.unboundedPreceding, -1))
    return (lines_together(versions).groupBy(*schemas.MANIFEST_COLUMNS, BLOCK).agg(F.sum("copies").alias("copies"))
            .withColumn("valid_until", F.min("received_at").over(later)).drop(BLOCK))


def row_hash() -> Column:
    """Hash of a whole manifest row; NULL and another value never hash alike by their place."""
    missing = [F.col(c).isNull() for c in schemas.MANIFEST_TEXT_COLUMNS]
    return F.xxhash64(*schemas.MANIFEST_COLUMNS, *missing).alias("__row")


def typed_measures(df: DataFrame) -> DataFrame:
    """Replace the price, quantity and weight text with numbers (NULL if unreadable)."""
    return df.withColumns({
        "unit_price": to_price("unit_price"),
        "quantity": to_quantity("quantity"),
        "gross_kg": to_weight("gross_kg"),
    })


def coerce_measures(current: DataFrame) -> DataFrame:
    """Typed price, quantity and weight of every current line."""
    return typed_measures(current).select(*KEY, "unit_price", "quantity", "gross_kg")


def normalized_codes(current: DataFrame) -> DataFrame:
    """Declared code, its 10-digit normal form and the 8-digit statistics prefix."""
    code = normalize_hs_code("hs_code")
    return current.select(*KEY, F.col("hs_code").alias("hs_code_raw"),
                          code.alias("hs_code"), cn8_of(code).alias("cn8"))


def stripped_identifiers(current: DataFrame) -> DataFrame:
    """Tracking numbers and postcodes with their float ``.0`` tails removed."""
    return current.select(*KEY, strip_decimal_suffix("tracking_no").alias("tracking_no"),
                          strip_decimal_suffix("postcode").alias("postcode"))


def drop_uncartoned(current: DataFrame) -> DataFrame:
    """Keep lines with a carton id (empty text is a carton id, NULL is not)."""
    return current.filter(F.col("carton_id").isNotNull())


def issue_list(carton: Column, price: Column, quantity: Column, weight: Column,
               code: Column) -> Column:
    """Validation issues of a line, in a fixed order; empty when it is clean."""
    flags = [
        F.when(carton.isNull(), F.lit("no_carton")),
        F.when(price.isNull(), F.lit("bad_price")),
        F.when(quantity.isNull(), F.lit("bad_quantity")),
        F.when(weight.isNull(), F.lit("bad_weight")),
        F.when(code.isNull(), F.lit("bad_hs_code")),
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def ingest_manifest(raw: DataFrame, keep: list[str] = []) -> DataFrame:
    """Typed view of every input row, repeats included, with its issues and the columns ``keep``."""
    code = normalize_hs_code("hs_code")
    price, qty, weight = to_price("unit_price"), to_quantity("quantity"), to_weight("gross_kg")
    return raw.select(
        "shipment_id", "line_no", "received_at", "carton_id",
        code.alias("hs_code"), price.alias("unit_price"), qty.alias("quantity"),
        weight.alias("gross_kg"), "vat_no", "waybill",
        issue_list(F.col("carton_id"), price, qty, weight, code).alias("issues"), *keep,
    )


def shipment_totals(lines: DataFrame) -> DataFrame:
    """Per shipment: exact gross weight and distinct cartons.

    Distinct cartons are counted in two aggregation steps (shipment and carton,
    then shipment), so a large shipment is combined on the map side.
    """
    gross = lines.groupBy("shipment_id").agg(
        F.sum("gross_kg").cast("decimal(38,3)").alias("shipment_gross_kg"))
    cartons = (lines.select("shipment_id", "carton_id").distinct()
               .groupBy("shipment_id").agg(F.count("carton_id").alias("cartons_in_shipment")))
    return gross.join(cartons, "shipment_id", "full")


def with_values(lines: DataFrame) -> DataFrame:
    """Add ``line_value``, ``value_per_kg_raw`` and ``value_per_kg``, which need no totals."""
    line_value = (F.col("unit_price") * F.col("quantity")).cast("decimal(38,4)")
    per_kg_raw = F.when(F.col("gross_kg") != 0, line_value.cast("double") / F.col("gross_kg").cast("double"))
    return (lines.withColumn("line_value", line_value).withColumn("value_per_kg_raw", per_kg_raw)
            .withColumn("value_per_kg", round_half_even(F.col("value_per_kg_raw"))))


def valued_lines(current: DataFrame) -> DataFrame:
    """Carton lines with typed measures, values and normalized codes, blanks as ''.

    Like :func:`prepare_manifest` without what depends on shipment totals, so
    the current lines are read once.
    """
    code = normalize_hs_code("hs_code")
    lines = with_values(typed_measures(drop_uncartoned(current))).withColumn("hs_code", code)
    tails = {c: strip_decimal_suffix(c) for c in ("tracking_no", "postcode") if c in lines.columns}
    return fill_blanks(lines.withColumns(tails) if tails else lines)


def labelled_lines(current: DataFrame) -> DataFrame:
    """Carton lines with normalized codes and blanks as '', for jobs that need no measures."""
    kept = drop_uncartoned(current)
    return fill_blanks(kept.withColumn("hs_code", normalize_hs_code("hs_code")) if "hs_code" in kept.columns else kept)


def valued_codes(current: DataFrame) -> DataFrame:
    """Normalized codes of the carton lines."""
    return drop_uncartoned(current).select(normalize_hs_code("hs_code").alias("hs_code"))


def with_measures(current: DataFrame) -> DataFrame:
    """Carton lines with typed measures and every derived per-line value.

    Adds ``line_value``, ``gross_share``, ``cartons_in_shipment``,
    ``unit_net_kg``, ``net_kg``, ``value_per_kg`` and ``value_per_kg_raw``.
    """
    lines = typed_measures(drop_uncartoned(current))
    totals = shipment_totals(lines)
    df = with_values(lines).join(totals, "shipment_id", "left")
    gross = F.col("gross_kg").cast("double")
    total = F.col("shipment_gross_kg").cast("double")
    qty = F.col("quantity")
    share = F.when(total != 0, gross / total)
    raw_net = gross - F.col("cartons_in_shipment").cast("double") * share
    unit_net = round_half_even(F.when(qty != 0, raw_net / qty.cast("double") - F.lit(0.005)))
    return (df.withColumn("gross_share", share)
              .withColumn("unit_net_kg", unit_net)
              .withColumn("net_kg", round_half_even(F.col("unit_net_kg") * qty.cast("double"))))


PREPARED_COLUMNS = [
    "shipment_id", "line_no", "master_bill", "waybill", "carton_id", "tracking_no",
    "hs_code", "cn8", "name_en", "name_zh", "material", "product_url", "unit_price",
    "quantity", "gross_kg", "vat_no", "eori", "consignee", "street", "postcode",
    "city", "country_code", "country_name", "delivery_country", "incoterm",
    "incoterm_city", "regime", "received_at", "line_value", "gross_share",
    "unit_net_kg", "net_kg", "value_per_kg",
]


def fill_blanks(df: DataFrame, columns: list[str] = BLANKED_TEXT) -> DataFrame:
    """Show missing text as '' so that it can serve as a grouping key."""
    present = [c for c in columns if c in df.columns]
    return df.fillna("", subset=present)


def prepare_manifest(current: DataFrame) -> DataFrame:
    """The prepared lines ('lines') that every audit and document starts from.

    Lines without a carton are dropped before any total; measures are typed;
    codes normalized; float tails stripped from tracking numbers and
    postcodes; value, weight share, net weights and value per kilogram
    derived per shipment; finally missing text becomes ''.
    """
    return prepared(current).select(*PREPARED_COLUMNS)


def prepared(current: DataFrame) -> DataFrame:
    """:func:`prepare_manifest` for current lines that may lack columns it doesn't compute with."""
    code = normalize_hs_code("hs_code")
    tails = {c: strip_decimal_suffix(c) for c in ("tracking_no", "postcode") if c in current.columns}
    return fill_blanks(with_measures(current).withColumns({"hs_code": code, "cn8": cn8_of(code)} | tails))


def manifest_quality_report(raw: DataFrame) -> DataFrame:
    """Per shipment: raw rows, repeats, superseded versions and line issues.

    Equal rows are counted once per line, so that one pass over the distinct rows
    gives every figure of a shipment.
    """
    copies = (lines_together(raw).groupBy(*schemas.MANIFEST_COLUMNS, BLOCK).agg(F.count("*").alias("copies"))
              .withColumn("latest", F.max("received_at").over(Window.partitionBy(*LINE))))
    rows = ingest_manifest(copies, keep=["copies", "latest"])
    current = F.col("received_at") == F.col("latest")
    return rows.groupBy("shipment_id").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        (F.count("*") - F.count_if(current)).alias("superseded_rows"),
        F.count_if(current).alias("current_lines"),
        *[F.count_if(current & F.array_contains("issues", i)).alias(i) for i in ISSUES],
        F.count_if(current & (F.col("quantity") == 0)).alias("zero_quantity"),
        F.count_if(current & (F.col("gross_kg") == 0)).alias("zero_weight"))


def manifest_amendments(raw: DataFrame) -> DataFrame:
    """Shipment lines that arrived in more than one version.

    Quantity or price counts as changed when some row at the first arrival
    time and some row at the last differ (NULL-safe, exact text).  That holds
    exactly when the values seen at the two times are not one and the same
    single value, so each line's distinct values at its first and last time
    are collected as sets and compared; no pairs of rows are formed.
    """
    versions = raw.select(*KEY, "received_at", "quantity", "unit_price").distinct()
    bounds = versions.groupBy(*KEY).agg(
        F.countDistinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).filter(F.col("versions") >= 2)
    at_ends = versions.join(bounds, KEY).filter(
        (F.col("received_at") == F.col("first_received_at"))
        | (F.col("received_at") == F.col("last_received_at")))
    # Wrapping values in a struct keeps NULL as a value of its own in the sets.
    qty, price = F.struct(F.col("quantity").alias("v")), F.struct(F.col("unit_price").alias("v"))
    values = at_ends.groupBy(*KEY, "versions", "first_received_at", "last_received_at").agg(
        F.collect_set(F.when(F.col("received_at") == F.col("first_received_at"), qty)).alias("q1"),
        F.collect_set(F.when(F.col("received_at") == F.col("last_received_at"), qty)).alias("q2"),
        F.collect_set(F.when(F.col("received_at") == F.col("first_received_at"), price)).alias("p1"),
        F.collect_set(F.when(F.col("received_at") == F.col("last_received_at"), price)).alias("p2"),
    )
    return values.select(
        *KEY, F.col("versions").cast("bigint").alias("versions"), "first_received_at",
        "last_received_at",
        (F.size(F.array_union("q1", "q2")) > 1).alias("quantity_changed"),
        (F.size(F.array_union("p1", "p2")) > 1).alias("price_changed"))


def importer_amendment_rate(raw: DataFrame) -> DataFrame:
    """Per VAT number: how many lines arrive amended and how much declared value changes.

    A line counts for the importer of its current version, or for each if
    differing current versions name several.  Its value before is that of its
    first arrival and its value after that of its last.
    """
    money = "decimal(38,4)"
    value = F.coalesce((F.col("unit_price") * F.col("quantity")).cast(money), F.lit(0).cast(money))
    arrivals = typed_measures(raw.distinct()).groupBy(*KEY, "received_at").agg(
        F.sum(value).cast(money).alias("value"),
        F.collect_set(F.coalesce("vat_no", F.lit(""))).alias("importers"))
    lines = arrivals.groupBy(*KEY).agg(
        (F.count("*") > 1).alias("amended"),
        F.min_by("value", "received_at").alias("before"), F.max_by("value", "received_at").alias("after"),
        F.max_by("importers", "received_at").alias("importers"))
    total = lambda amount: F.coalesce(F.sum(F.when(F.col("amended"), amount)), F.lit(0)).cast(money)
    return lines.withColumn("vat_no", F.explode("importers")).groupBy("vat_no").agg(
        F.count("*").alias("lines"), F.count_if("amended").alias("amended_lines"),
        (F.count_if("amended") / F.count("*")).alias("amended_share"),
        total(F.col("before")).alias("value_before"), total(F.col("after")).alias("value_after"),
        total(F.abs(F.col("after") - F.col("before"))).alias("value_moved"))
