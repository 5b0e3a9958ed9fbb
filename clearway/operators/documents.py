"""Clearance documents for every house bill (shipment and VAT number).

All document sets of all importers are built by grouped aggregates and joins
over the prepared lines; there is no loop over importers.  Positions within a
house are windows by house: a house lies within one manifest file, so a window
never holds more than one file's lines.  Totals are summed exactly: money and gross weight as
decimals, rounded net weights cast back to decimals before summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clearway.functions import (
    address_line,
    document_date,
    document_references as reference_texts,
    freight_fee,
    map_regime as regime_code,
    round_half_even,
    strip_decimal_suffix,
)
from clearway.operators.analytics import utc_month

HOUSE = ["shipment_id", "vat_no"]
# Lines print by carton id, then line number.  Differing versions of one line
# that arrived at the same instant tie on both; the remaining columns order
# them so that positions are reproducible.
DOCUMENT_ORDER = ["carton_id", "line_no", "waybill", "hs_code", "name_en", "name_zh",
                  "quantity", "unit_price", "gross_kg", "material", "product_url", "tracking_no",
                  "master_bill", "eori", "consignee", "street", "postcode", "city", "country_code",
                  "country_name", "delivery_country", "incoterm", "incoterm_city", "regime"]
CAPACITY_LINES = 1980  # lines that fit one printed invoice
CURRENCY = "EUR"
ORIGIN_COUNTRY = "CN"
PACKAGE_TYPE = "PC"
TOTAL_LABEL = "共计"  # "total"

PROFILE_COLUMNS = ["consignee", "eori", "street", "postcode", "city", "country_code",
                   "country_name", "delivery_country", "incoterm", "incoterm_city", "regime"]
SENDER_COLUMNS = ["sender_name", "sender_street", "sender_city", "sender_postcode", "sender_country"]
BLANK_SUMMARY_COLUMNS = ["cbm", "place_of_receipt", "port_of_loading", "ocean_vessel",
                         "port_of_discharge", "seal_no", "type", "rate", "prepaid_at",
                         "place_date_issue"]


def _net_sum(col: str = "net_kg") -> Column:
    """Exact sum of rounded net weights, returned as a double."""
    return F.sum(F.col(col).cast("decimal(38,2)")).cast("double")


# ---------------------------------------------------------------- house facts


def commodity_items(lines: DataFrame) -> DataFrame:
    """Sums and distinct product names of every house and code, from one grouped aggregate."""
    return lines.groupBy(*HOUSE, "hs_code").agg(*_item_sums(), F.collect_set("name_en").alias("names"))


def _item_sums() -> list[Column]:
    return [F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("line_value").cast("decimal(38,4)").alias("value"),
            F.sum(F.col("net_kg").cast("decimal(38,2)")).cast("decimal(38,2)").alias("net_dec"),
            F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg")]


def _summed_items() -> list[Column]:
    """Totals over several commodity items, under the items' own column names."""
    return [F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("value").cast("decimal(38,4)").alias("value"),
            F.sum("net_dec").cast("decimal(38,2)").alias("net_dec"),
            F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg")]


def _first_line() -> Column:
    """The line that prints first, as a struct of its printed columns."""
    return F.min(F.struct(*DOCUMENT_ORDER))


def _first_lines(lines: DataFrame, name: str) -> DataFrame:
    """Every house's first line, under ``name``."""
    return lines.groupBy(*HOUSE).agg(_first_line().alias(name))


def _joined_names(names: str = "names") -> Column:
    """Sorted distinct texts of several sets, joined by ', '."""
    return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(names)))), ", ")


def house_facts(lines: DataFrame) -> DataFrame:
    """Everything the documents need per house.

    First-line importer details, totals, distinct cartons and codes, line count,
    product names and the house's master bills.  The lines are first combined by
    house and code; the first line is found by house, as hardly any two lines of a house
    share a code, and the cartons, of which each counts once, over three narrow columns.
    """
    items = lines.groupBy(*HOUSE, "hs_code").agg(
        *_item_sums(), F.collect_set("name_en").alias("names"),
        F.count("*").alias("lines"), F.collect_set("master_bill").alias("master_bills"))
    cartons = (lines.select(*HOUSE, "carton_id").distinct()
               .groupBy(*HOUSE).agg(F.count("carton_id").alias("cartons")))
    return items.groupBy(*HOUSE).agg(
        *_summed_items(), F.count("hs_code").alias("hs_codes"),
        F.sum("lines").alias("lines"), _joined_names().alias("descriptions"),
        F.array_distinct(F.flatten(F.collect_list("master_bills"))).alias("master_bills")
    ).join(cartons, HOUSE).join(_first_lines(lines, "profile"), HOUSE)


def _profile_of(facts: DataFrame) -> DataFrame:
    return facts.select(*HOUSE, *[F.col(f"profile.{c}").alias(c) for c in PROFILE_COLUMNS])


def _totals_of(facts: DataFrame) -> DataFrame:
    return facts.select(*HOUSE, "quantity", "value", F.col("net_dec").cast("double").alias("net_kg"),
                        "gross_kg", "cartons", "hs_codes")


def _numbers_of(facts: DataFrame) -> DataFrame:
    # One row per house: the window's groups are a shipment's importers.
    w = Window.partitionBy("shipment_id").orderBy("vat_no")
    return facts.select(*HOUSE).withColumn("house_no", F.row_number().over(w).cast("int"))


def _labels_of(facts: DataFrame) -> DataFrame:
    bills = F.array_sort(F.array_distinct(F.flatten(F.collect_list("master_bills"))))
    return facts.groupBy("shipment_id").agg(F.array_join(bills, ", ").alias("master_bill_label"))


def _references_of(facts: DataFrame) -> DataFrame:
    numbered = _numbers_of(facts).join(_labels_of(facts), "shipment_id")
    refs = reference_texts("master_bill_label", "house_no")
    return numbered.select(*HOUSE, "house_no", "master_bill_label",
                           *[refs[k].alias(k) for k in ("reference", "invoice_no", "house_bill")])


def _freight_of(facts: DataFrame, params: DataFrame) -> DataFrame:
    houses = facts.select(*HOUSE, F.col("gross_kg").alias("house_gross_kg"))
    ships = houses.groupBy("shipment_id").agg(
        F.sum("house_gross_kg").cast("decimal(38,3)").alias("shipment_gross_kg"))
    fees = params.select("shipment_id", freight_fee("freight_text").alias("fee"))
    df = houses.join(ships, "shipment_id").join(fees, "shipment_id", "left") \
        .withColumn("fee", F.coalesce("fee", freight_fee(F.lit(None).cast("string"))))
    total = F.col("shipment_gross_kg").cast("double")
    share = F.when(total != 0, F.col("house_gross_kg").cast("double") / total)
    freight = round_half_even(F.col("fee") * share, 0).cast("bigint")
    return df.select(*HOUSE, "fee", "house_gross_kg", "shipment_gross_kg", freight.alias("freight"))


def _header_of(facts: DataFrame, params: DataFrame, senders: DataFrame, as_of) -> DataFrame:
    profile = _profile_of(facts)
    sender = attach_sender(params, senders)
    lines2 = address_lines(profile, sender)
    df = (profile.join(_references_of(facts), HOUSE).join(lines2, HOUSE)
          .join(sender.select("shipment_id", "sender_name", "sender_street"), "shipment_id", "left"))
    return df.select(
        *HOUSE, "house_no", "reference", "invoice_no", "house_bill", "master_bill_label",
        document_date(as_of).alias("invoice_date"), F.lit(CURRENCY).alias("currency"),
        "sender_name", "sender_street", "sender_line2", "consignee", "eori",
        F.col("street").alias("consignee_street"), "consignee_line2", "incoterm",
        "incoterm_city", "delivery_country", "regime")


# ---------------------------------------------------------------- ordering


def house_bill_numbers(lines: DataFrame) -> DataFrame:
    """Number the distinct VAT numbers of each shipment 1..n in binary order.

    The window runs over distinct houses, not lines: its groups are bounded by
    the number of importers of one shipment, however many lines it has.
    """
    houses = lines.select(*HOUSE).distinct()
    w = Window.partitionBy("shipment_id").orderBy("vat_no")
    return houses.withColumn("house_no", F.row_number().over(w).cast("int"))


def document_positions(lines: DataFrame) -> DataFrame:
    """Lines with ``position`` in their house (by carton id, then line number).

    Also carries ``prev_carton_id`` and ``prev_waybill`` of the previous line
    in the house, from which carton flags and merged-cell runs follow.  Lines may lack
    columns that aren't printed: versions of a line that tie in all others look the same.
    """
    printed = Window.partitionBy(*HOUSE).orderBy(*[c for c in DOCUMENT_ORDER if c in lines.columns])
    return lines.withColumns({
        "position": F.row_number().over(printed),
        "prev_carton_id": F.lag("carton_id").over(printed),
        "prev_waybill": F.lag("waybill").over(printed)})


def document_order(positioned: DataFrame) -> DataFrame:
    """Position of every line within its house in document order."""
    return positioned.select("shipment_id", "line_no", "vat_no", "carton_id", F.col("position").cast("bigint"))


def _starts_run(column: str) -> Column:
    """1 where ``column`` differs from the previous line of the house, else 0."""
    same = (F.col("position") > 1) & F.col(column).eqNullSafe(F.col(f"prev_{column}"))
    return F.when(same, 0).otherwise(1)


def carton_count_flag(positioned: DataFrame) -> DataFrame:
    """1 on the first line of each carton of a house, 0 on the others."""
    return positioned.withColumn("carton_count", _starts_run("carton_id"))


def value_runs(positioned: DataFrame, column: str) -> DataFrame:
    """Runs of equal adjacent values of ``column`` in each house, in document order.

    ``positioned`` must carry ``prev_<column>`` (see :func:`document_positions`).
    """
    so_far = Window.partitionBy(*HOUSE).orderBy("position")
    runs = positioned.select(*HOUSE, "position", column,
                             F.sum(_starts_run(column)).over(so_far).alias("run"))
    start, end = (f("position").cast("bigint") for f in (F.min, F.max))
    return runs.groupBy(*HOUSE, "run", column).agg(
        start.alias("run_start"), end.alias("run_end"), (end - start + 1).alias("run_length")
    ).select(*HOUSE, "run_start", "run_end", "run_length", column)


def waybill_runs(positioned: DataFrame) -> DataFrame:
    """Runs of equal adjacent waybills in each house, in document order."""
    return value_runs(positioned, "waybill")


def carton_runs(positioned: DataFrame) -> DataFrame:
    """Runs of equal adjacent carton ids in each house, in document order."""
    return value_runs(positioned, "carton_id")


def declaration_item_numbers(lines: DataFrame) -> DataFrame:
    """Number each house's distinct codes 1..n ascending; a NULL code comes last.

    The window runs over distinct (house, code) pairs, so a group is bounded
    by the number of commodity codes, not by the house's lines.
    """
    codes = lines.select(*HOUSE, "hs_code").distinct()
    w = Window.partitionBy(*HOUSE).orderBy(F.col("hs_code").asc_nulls_last())
    return codes.withColumn("item_no", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- totals


def house_totals(lines: DataFrame) -> DataFrame:
    """Per house: quantity, value, net and gross weight, cartons and codes."""
    return lines.groupBy(*HOUSE).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("line_value").cast("decimal(38,4)").alias("value"),
        _net_sum().alias("net_kg"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg"),
        F.countDistinct("carton_id").alias("cartons"),
        F.countDistinct("hs_code").alias("hs_codes"))


def shipment_overview(lines: DataFrame) -> DataFrame:
    """Per shipment: master-bill label, importers, cartons, gross, lines, capacity flag."""
    agg = lines.groupBy("shipment_id").agg(
        F.array_join(F.array_sort(F.collect_set("master_bill")), ", ").alias("master_bill_label"),
        F.countDistinct("vat_no").alias("importers"),
        F.countDistinct("carton_id").alias("cartons"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg"),
        F.count(F.lit(1)).alias("lines"))
    return agg.withColumn("over_capacity", F.col("lines") >= CAPACITY_LINES)


def allocate_freight(lines: DataFrame, params: DataFrame) -> DataFrame:
    """Share each shipment's freight fee among its houses by gross weight."""
    houses = lines.groupBy(*HOUSE).agg(F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg"))
    return _freight_of(houses, params)


def freight_reconciliation(allocation: DataFrame) -> DataFrame:
    """Per shipment: fee, houses, allocated total and rounding drift."""
    agg = allocation.groupBy("shipment_id").agg(
        F.max("fee").alias("fee"), F.count(F.lit(1)).alias("houses"),
        F.sum("freight").cast("bigint").alias("allocated"))
    drift = F.col("allocated").cast("double") - F.col("fee")
    return agg.select("shipment_id", "fee", "houses", "allocated", drift.alias("drift"),
                      (F.abs(drift) <= F.col("houses") * 0.5).alias("within_bound"))


def shipment_freight_by_country(lines: DataFrame, raw: DataFrame, params: DataFrame) -> DataFrame:
    """Freight of all houses summed by month and delivery country, for freight invoicing.

    A country given by name is counted under its code if any line pairs the two
    (the smallest code if there are several).  The month (UTC) is that of the
    shipment's first arrival, so amendments never move freight.
    """
    plain = lambda column: F.upper(F.trim(F.coalesce(column, F.lit(""))))
    codes = (lines.select(plain("country_name").alias("name"), plain("country_code").alias("code"))
             .where("name <> '' and code <> ''").groupBy("name").agg(F.min("code").alias("code")))
    zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    months = raw.groupBy("shipment_id").agg(F.min("received_at").alias("received_at")).select(
        "shipment_id", utc_month("received_at", zone).alias("month"))
    houses = (allocate_freight(lines, params).select(*HOUSE, "freight")
              .join(consignee_profile(lines).select(*HOUSE, plain("delivery_country").alias("name")), HOUSE)
              .join(months, "shipment_id").join(codes, "name", "left"))
    return houses.groupBy("month", F.coalesce("code", "name").alias("country")).agg(
        F.countDistinct("shipment_id").alias("shipments"), F.count("*").alias("houses"),
        F.sum("freight").alias("freight"))


# ---------------------------------------------------------------- texts


def description_lists(names: DataFrame) -> DataFrame:
    """Sorted distinct product names joined by ', ', per house and per house and code.

    ``names`` has a line's house, hs_code and name_en; both levels come from one pass over it.
    """
    sets = names.groupBy(*HOUSE, "hs_code").agg(F.collect_set("name_en").alias("names"))
    level = F.when(F.grouping("hs_code") == 1, "house").otherwise("code")
    return _by_code_and_house(sets).agg(level.alias("level"), _joined_names().alias("descriptions")) \
        .select(*HOUSE, "level", "hs_code", "descriptions")


def _by_code_and_house(items: DataFrame) -> GroupedData:
    """Groups of every house and code, and of every house; ``grouping`` tells a house from a missing code."""
    house = [F.col(c) for c in HOUSE]
    return items.groupingSets([[*house, F.col("hs_code")], house], *house, F.col("hs_code"))


def hs_summary(lines: DataFrame) -> DataFrame:
    """Per house and code sums with product names, plus one total row per house.

    The lines are aggregated once, by house and code; the total rows are sums of
    those rows.  Money and weights stay exact, so code rows add up to the total.
    """
    rows = _by_code_and_house(commodity_items(lines)).agg(
        (F.grouping("hs_code") == 1).alias("is_total"), *_summed_items(), _joined_names().alias("descriptions"))
    return rows.select(*HOUSE, "is_total", "hs_code", "quantity", "value",
                       F.col("net_dec").cast("double").alias("net_kg"), "gross_kg", "descriptions")


# ---------------------------------------------------------------- parties


def consignee_profile(lines: DataFrame) -> DataFrame:
    """Importer name, ids, address and terms from each house's first line.

    The first line is the lowest in document order, chosen with an
    aggregate that combines partial results on the map side.
    """
    return _first_lines(lines, "p").select(*HOUSE, *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS])


def map_regime(profile: DataFrame) -> DataFrame:
    """Each house's regime and the code declared for it."""
    return profile.select(*HOUSE, "regime", regime_code("regime").alias("declaration_regime"))


def load_senders(senders: DataFrame) -> DataFrame:
    """Exporter directory as given, with the postcode's float tail removed."""
    return senders.withColumn("sender_postcode", strip_decimal_suffix("sender_postcode"))


def attach_sender(params: DataFrame, senders: DataFrame) -> DataFrame:
    """Each shipment's run parameters with its exporter's name and address.

    Of several directory rows with the same id, one is used whole (the least
    by value, which is deterministic).
    """
    one = load_senders(senders).groupBy("sender_id").agg(F.min(F.struct(*SENDER_COLUMNS)).alias("s"))
    joined = params.join(one, "sender_id", "left")
    return joined.select("shipment_id", "sender_id", *[F.col(f"s.{c}").alias(c) for c in SENDER_COLUMNS])


def document_references(lines: DataFrame) -> DataFrame:
    """Reference, invoice number and house-bill number per house."""
    houses = lines.groupBy(*HOUSE).agg(F.collect_set("master_bill").alias("master_bills"))
    return _references_of(houses).select(*HOUSE, "reference", "invoice_no", "house_bill")


def address_lines(profile: DataFrame, senders_by_shipment: DataFrame) -> DataFrame:
    """Second address lines of sender and consignee per house."""
    df = profile.join(senders_by_shipment, "shipment_id", "left")
    return df.select(
        *HOUSE,
        address_line("sender_city", "sender_postcode", "sender_country").alias("sender_line2"),
        address_line("city", "postcode", "country_name").alias("consignee_line2"))


HEADER_COLUMNS = [
    "shipment_id", "vat_no", "house_no", "reference", "invoice_no", "invoice_date", "currency",
    "sender_name", "sender_street", "sender_line2", "consignee", "eori", "consignee_street",
    "consignee_line2", "incoterm", "incoterm_city", "delivery_country", "regime",
]


def invoice_header(lines: DataFrame, params: DataFrame, senders: DataFrame, as_of,
                   facts: DataFrame | None = None) -> DataFrame:
    """One invoice header per house: parties, references, date, currency, terms.

    ``facts`` is :func:`house_facts` of ``lines`` if the caller already has it.
    """
    facts = house_facts(lines) if facts is None else facts
    return _header_of(facts, params, senders, as_of).select(*HEADER_COLUMNS)


def clearance_documents(lines: DataFrame, params: DataFrame, senders: DataFrame, as_of,
                        facts: DataFrame | None = None) -> DataFrame:
    """One row per house: invoice header, totals and allocated freight.

    Header, totals and freight all derive from one house-level aggregate;
    ``facts`` is that aggregate if the caller already has it.
    """
    facts = house_facts(lines) if facts is None else facts
    df = (_header_of(facts, params, senders, as_of)
          .join(_totals_of(facts), HOUSE)
          .join(_freight_of(facts, params).select(*HOUSE, "freight"), HOUSE))
    return df.select(
        *HOUSE, "house_no", "master_bill_label", "house_bill", "invoice_no", "reference",
        "invoice_date", "currency", "sender_name", "sender_street", "sender_line2",
        "consignee", "eori", "consignee_street", "consignee_line2", "incoterm",
        "incoterm_city", "delivery_country", "regime", "cartons", "quantity", "value",
        "net_kg", "gross_kg", "hs_codes", "freight")


# ---------------------------------------------------------------- documents


def invoice_lines(positioned: DataFrame) -> DataFrame:
    """Commercial-invoice body: the twelve printed columns in document order."""
    return positioned.select(
        *HOUSE, F.col("position").cast("bigint"), "line_no", "name_en", "hs_code", "unit_price",
        "name_zh", "material", "carton_id", "quantity", "line_value", "net_kg", "gross_kg",
        "product_url", "waybill")


def packing_list(positioned: DataFrame) -> DataFrame:
    """Packing list: nine printed columns per line with carton counts."""
    flagged = carton_count_flag(positioned)
    return flagged.select(
        *HOUSE, F.col("position").cast("bigint"), "line_no", "name_en", "unit_price", "name_zh",
        "carton_id", "unit_net_kg", "carton_count", "quantity", "net_kg", "gross_kg")


def declaration_lines(lines: DataFrame, params: DataFrame, senders: DataFrame) -> DataFrame:
    """Customs declaration: one 27-column row per house and code.

    Sums and product names come from one aggregate over the lines, a house's first line
    from another.  The window numbers a house's codes; it runs over the items, so a group
    is bounded by the number of commodity codes.
    """
    house = Window.partitionBy(*HOUSE)
    items = lines.groupBy(*HOUSE, "hs_code").agg(
        *_item_sums(), F.collect_set("name_en").alias("names")).withColumn(
            "item_no", F.row_number().over(house.orderBy(F.col("hs_code").asc_nulls_last())).cast("int")
    ).join(_first_lines(lines, "first"), HOUSE)
    df = items.select(
        *HOUSE, "hs_code", "quantity", "value", "gross_kg", "item_no", F.col("net_dec").cast("double").alias("net_kg"),
        F.array_join(F.array_sort("names"), ", ").alias("descriptions"),
        *[F.col(f"first.{c}").alias(c) for c in PROFILE_COLUMNS],
    ).join(attach_sender(params, senders).drop("sender_id"), "shipment_id", "left")
    blank = F.lit("")
    return df.select(
        *HOUSE,
        F.col("hs_code").alias("HSCode"),
        F.col("descriptions").alias("Gooddescription"),
        F.lit(PACKAGE_TYPE).alias("Typeofpackages"),
        F.col("quantity").alias("Numberofpackages"),
        blank.alias("Brand_Marks"),
        F.col("net_kg").alias("Netweight"),
        F.col("gross_kg").alias("Grossweight"),
        F.col("value").alias("Value"),
        F.lit(ORIGIN_COUNTRY).alias("Countryoforigin"),
        F.col("sender_name").alias("Nameofsender"),
        F.col("sender_street").alias("Streetsender"),
        F.col("sender_city").alias("Citysender"),
        F.col("sender_postcode").alias("Senderzipcode"),
        F.col("sender_country").alias("Sendercountrycode"),
        blank.alias("EORIsender"),
        F.col("consignee").alias("Nameofconsignee"),
        F.col("street").alias("Streetconsignee"),
        F.col("city").alias("Cityofconsignee"),
        F.col("postcode").alias("Zipcodeconsignee"),
        F.col("country_code").alias("Countrycodeconsignee"),
        F.col("item_no").alias("Track_Trace"),
        blank.alias("codeadditionnel"),
        F.lit(CURRENCY).alias("Invoicecurrency"),
        F.col("incoterm").alias("Incoterm"),
        F.col("delivery_country").alias("countrycodeofdestination"),
        F.col("eori").alias("consigneeID"),
        regime_code("regime").alias("or_4000_4200"))


def house_bill_summary(lines: DataFrame, params: DataFrame, senders: DataFrame, as_of,
                       facts: DataFrame | None = None) -> DataFrame:
    """Shipment summary: one row per house, then a total row per shipment.

    The total row recounts distinct cartons over the whole shipment, so a
    carton shared by two houses counts once there.  ``facts`` is
    :func:`house_facts` of ``lines`` if the caller already has it.
    """
    facts = house_facts(lines) if facts is None else facts
    totals = _totals_of(facts).join(facts.select(*HOUSE, "descriptions"), HOUSE)
    houses = _header_of(facts, params, senders, as_of).join(totals, HOUSE)
    blanks = [F.lit("").alias(c) for c in BLANK_SUMMARY_COLUMNS]
    null_blanks = [F.lit(None).cast("string").alias(c) for c in BLANK_SUMMARY_COLUMNS]
    house_rows = houses.select(
        "shipment_id", F.lit(False).alias("is_total"), F.col("master_bill_label").alias("master_bill"),
        "house_bill", "vat_no", "cartons", "net_kg", "gross_kg", "hs_codes", "value", "descriptions",
        "sender_name", "sender_street", "sender_line2", "consignee", "consignee_street",
        "consignee_line2", *blanks)
    ship_sums = facts.groupBy("shipment_id").agg(
        F.sum("net_dec").cast("double").alias("net_kg"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_kg"),
        F.sum("value").cast("decimal(38,4)").alias("value"))
    ship_cartons = (lines.select("shipment_id", "carton_id").distinct()
                    .groupBy("shipment_id").agg(F.count("carton_id").alias("cartons")))
    s = F.lit(None).cast("string")
    total_rows = ship_sums.join(ship_cartons, "shipment_id").select(
        "shipment_id", F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias("master_bill"),
        s.alias("house_bill"), s.alias("vat_no"), "cartons", "net_kg", "gross_kg",
        F.lit(None).cast("bigint").alias("hs_codes"), "value", s.alias("descriptions"),
        s.alias("sender_name"), s.alias("sender_street"), s.alias("sender_line2"),
        s.alias("consignee"), s.alias("consignee_street"), s.alias("consignee_line2"), *null_blanks)
    return house_rows.unionByName(total_rows)


# ---------------------------------------------------------------- checks


def totals_reconciliation(lines: DataFrame, positioned: DataFrame) -> DataFrame:
    """Per shipment: line, code and house totals side by side, and carton flags."""
    by_lines = lines.groupBy("shipment_id").agg(
        F.sum("line_value").cast("decimal(38,4)").alias("value_lines"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_lines"))
    houses = house_totals(lines).groupBy("shipment_id").agg(
        F.sum("value").cast("decimal(38,4)").alias("value_houses"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_houses"),
        F.sum("cartons").cast("bigint").alias("house_cartons"))
    codes = hs_summary(lines).filter(~F.col("is_total")).groupBy("shipment_id").agg(
        F.sum("value").cast("decimal(38,4)").alias("value_codes"),
        F.sum("gross_kg").cast("decimal(38,3)").alias("gross_codes"))
    flags = carton_count_flag(positioned).groupBy("shipment_id").agg(
        F.sum("carton_count").cast("bigint").alias("carton_flags"))
    df = by_lines.join(houses, "shipment_id").join(codes, "shipment_id").join(flags, "shipment_id")

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    consistent = (same("value_lines", "value_houses") & same("value_houses", "value_codes")
                  & same("gross_lines", "gross_houses") & same("gross_houses", "gross_codes")
                  & same("carton_flags", "house_cartons"))
    return df.select("shipment_id", "value_lines", "value_houses", "value_codes", "gross_lines",
                     "gross_houses", "gross_codes", "carton_flags", "house_cartons",
                     consistent.alias("consistent"))


def shared_cartons(lines: DataFrame) -> DataFrame:
    """Cartons holding lines of more than one house within a shipment."""
    key = ["shipment_id", "carton_id"]
    cartons = lines.groupBy(*key).agg(
        F.array_sort(F.collect_set("vat_no")).alias("vat_nos"), F.count("*").alias("lines"),
        F.countDistinct("waybill").alias("waybills"))
    return cartons.withColumn("houses", F.size("vat_nos").cast("bigint")).where("houses >= 2").select(
        *key, "houses", "vat_nos", "lines", "waybills")
