"""Tariff table: loading, refresh from stored sources and the current view.

Codes that the manifests use but the tariff lacks are looked up in stored
tariff-browser pages, stored translations and stored EU trade statistics.  All
three are tables, so the lookups are joins: the unknown codes are found with an
anti-join, the stored responses narrowed to them, parsed with native
expressions and aggregated per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearway import schemas
from clearway.functions import (
    cn8_of,
    normalize_hs_code,
    repair_grouped_number,
    round_half_even,
)
from clearway.functions.text import all_element_texts, element_text, strip_tags

UNRESOLVED_STATUS = "未找到，人工核实"  # "not found, verify manually"

# Measure-block layout of a tariff-browser page: the text of a block splits on
# newlines into tokens; measures start at token 19 and take 20 tokens each.
MEASURES_START = 19
MEASURE_WIDTH = 20
THIRD_COUNTRY_BLOCK = "Tariff measures"
THIRD_COUNTRY_MEASURE = "Third country duty"
CHINA_AREA = "CN - China"

# Runs of this many spaces separate description levels in the page text.
DESCRIPTION_LEVEL_GAP = " " * 35


def latest_tariff_pages(pages: DataFrame, as_of) -> DataFrame:
    """Per normalized code, the newest page fetched on or before ``as_of``.

    Of differing pages fetched the same day, the greatest text is kept, so
    reruns agree.
    """
    code = normalize_hs_code("hs_code")
    eligible = (pages.withColumn("hs_code", code)
                .filter(F.col("hs_code").isNotNull()
                        & (F.col("fetched_on") <= F.lit(as_of).cast("date"))))
    newest = eligible.groupBy("hs_code").agg(
        F.max_by(F.struct("fetched_on", "html"), F.struct("fetched_on", "html")).alias("p"))
    return newest.select("hs_code", "p.fetched_on", "p.html")


def _squeeze_text(text: Column) -> Column:
    """Newlines removed and surrounding white space trimmed."""
    no_nl = F.replace(text, F.lit("\n"), F.lit(""))
    return F.regexp_replace(no_nl, r"^\s+|\s+$", "")


def page_field_columns(html: Column | str) -> list[Column]:
    """Title code, description, footnotes and supplementary unit of a page."""
    title = element_text(html, "span", ["smaller-title"])
    desc = element_text(html, "ul", ["nostyle"])
    foot = element_text(html, "table", ["table-nopadding"])
    unit = element_text(html, "table", ["table-nopadding", "bottom-aligned"])
    description = F.replace(F.replace(desc, F.lit("\n"), F.lit("")),
                            F.lit(DESCRIPTION_LEVEL_GAP), F.lit(" /"))
    return [
        F.replace(title, F.lit(" "), F.lit("")).alias("title_code"),
        description.alias("description"),
        F.replace(_squeeze_text(foot), F.lit("Footnotes:"), F.lit("")).alias("footnotes"),
        F.replace(_squeeze_text(unit), F.lit("Supplementary unit:"), F.lit("")).alias("supplementary_unit"),
    ]


def _complete() -> Column:
    return (F.col("title_code").isNotNull() & F.col("description").isNotNull()
            & F.col("footnotes").isNotNull() & F.col("supplementary_unit").isNotNull())


def tariff_page_fields(pages: DataFrame) -> DataFrame:
    """Title code, description, footnotes and supplementary unit of each page."""
    fields = pages.select("hs_code", "fetched_on", *page_field_columns("html"))
    return fields.withColumn("complete", _complete())


def tariff_measures(pages: DataFrame) -> DataFrame:
    """One row per measure of every measure block of every page."""
    return pages.select("hs_code", "fetched_on", F.inline(page_measures("html")))


def _measure_pair(t: Column, k: Column, offset: int) -> Column:
    first = F.element_at(t, (k + offset + 1).cast("int"))
    second = F.element_at(t, (k + offset + 2).cast("int"))
    return F.trim(F.concat(first, F.lit("  "), second))


def page_measures(html: Column | str) -> Column:
    """All measures of a page as an array of structs, in block and measure order.

    They stay inside the row, so per-page facts need no explode or shuffle.
    """
    blocks = all_element_texts(html, "div", ["meas-header"])

    def of_block(block: Column, i: Column) -> Column:
        t = F.split(strip_tags(block), "\n", -1)
        n = F.when(F.size(t) >= MEASURES_START + MEASURE_WIDTH,
                   F.floor((F.size(t) - MEASURES_START) / MEASURE_WIDTH)).otherwise(0).cast("int")
        index = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(index, lambda m: F.struct(
            (i + 1).alias("block_no"), F.element_at(t, 1).alias("block_type"),
            (m + 1).alias("measure_no"),
            _measure_pair(t, F.lit(MEASURES_START) + m * MEASURE_WIDTH, 0).alias("area"),
            _measure_pair(t, F.lit(MEASURES_START) + m * MEASURE_WIDTH, 2).alias("measure_type"),
            _measure_pair(t, F.lit(MEASURES_START) + m * MEASURE_WIDTH, 4).alias("rate")))

    return F.flatten(F.transform(blocks, of_block))


def page_duty(measures: Column) -> Column:
    """Rate of the first third-country duty of a tariff-measures block, else NULL."""
    duties = F.filter(measures, lambda m: (F.trim(m["block_type"]) == THIRD_COUNTRY_BLOCK)
                      & (m["measure_type"] == THIRD_COUNTRY_MEASURE))
    return F.try_element_at(duties, F.lit(1))["rate"]


def page_anti_dumping(measures: Column) -> Column:
    """Whether any measure, of any type, applies to the area ``CN - China``."""
    return F.coalesce(F.exists(measures, lambda m: m["area"] == CHINA_AREA), F.lit(False))


def tariff_facts(latest_pages: DataFrame) -> DataFrame:
    """Per page code: third-country duty and anti-dumping exposure.

    The duty is the rate of the first third-country-duty measure of a tariff
    measures block; NULL leaves the code unresolved.  Any measure of any type
    for the area ``CN - China`` counts as anti-dumping exposure.  Computed
    within each page row.
    """
    m = page_measures("html")
    return latest_pages.select("hs_code", page_duty(m).alias("duty"),
                               page_anti_dumping(m).alias("anti_dumping"))


def parsed_bodies(raw: DataFrame) -> DataFrame:
    """Each stored response parsed once: validity and its rows array.

    ``valid`` is false for text that is not JSON, so a truncated body is never
    read partially.
    """
    # Numbers are quoted first, as a JSON reader would rewrite 12345678.9 and 1.5000.
    as_text = F.regexp_replace(
        "body", r'("import(?:Value|Quantity)"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    parsed = F.from_json(as_text, schemas.TRADE_STATS_BODY)
    return raw.select("cn8", F.try_parse_json("body").isNotNull().alias("valid"),
                      parsed["rows"].alias("rows"))


def _rows_of(bodies: DataFrame, year: str) -> DataFrame:
    rows = bodies.filter("valid").select("cn8", F.posexplode("rows").alias("pos", "r"))
    sample = F.col("r.samples")[year]
    return rows.select(
        "cn8", (F.col("pos") + 1).cast("int").alias("row_no"),
        F.col("r.country").alias("country"),
        sample["importValue"].alias("value_text"),
        sample["importQuantity"].alias("quantity_text"),
    ).withColumns({
        "import_value": repair_grouped_number("value_text"),
        "import_quantity": repair_grouped_number("quantity_text"),
    })


def trade_stats_rows(raw: DataFrame, year: str = "2021") -> DataFrame:
    """One row per reporting country of each stored response, for ``year``."""
    return _rows_of(parsed_bodies(raw), year)


def repaired_numbers(raw: DataFrame) -> DataFrame:
    """Every distinct value and quantity text of valid responses, repaired."""
    bodies = parsed_bodies(raw).filter("valid")
    samples = (bodies.select(F.explode("rows").alias("r"))
               .select(F.explode(F.map_values("r.samples")).alias("s")))
    texts = samples.select(F.explode(F.array("s.importValue", "s.importQuantity")).alias("value_text"))
    return (texts.filter(F.col("value_text").isNotNull()).distinct()
            .withColumn("repaired", repair_grouped_number("value_text")))


def benchmark_price(raw: DataFrame, year: str = "2021") -> DataFrame:
    """EU import value per kilogram per 8-digit code from stored statistics.

    Summed value over summed quantity across countries, rounded to cents; 0
    when the quantity is 0 or there are no rows.  Unresolved (NULL) when the
    response is not valid JSON, has no rows array, or a row lacks a readable
    value or quantity for the year.  Each response is parsed once; the sums
    are taken within the response, so no shuffle is needed.
    """
    bodies = parsed_bodies(raw)
    value = F.aggregate(
        F.col("rows"), F.struct(F.lit(0.0).alias("v"), F.lit(0.0).alias("q"), F.lit(False).alias("bad")),
        lambda acc, r: _accumulate(acc, r, year))
    totals = bodies.withColumn("t", F.when(F.col("valid"), value))
    resolved = F.col("valid") & F.col("rows").isNotNull() & ~F.coalesce(F.col("t.bad"), F.lit(False))
    price = (F.when(~resolved, F.lit(None).cast("double"))
             .when((F.size("rows") == 0) | (F.col("t.q") == 0), F.lit(0.0))
             .otherwise(round_half_even(F.col("t.v") / F.col("t.q"))))
    return totals.select("cn8", price.alias("benchmark_eur_kg"), resolved.alias("resolved"))


def _accumulate(acc: Column, r: Column, year: str) -> Column:
    sample = r["samples"][year]
    v = repair_grouped_number(sample["importValue"])
    q = repair_grouped_number(sample["importQuantity"])
    return F.struct(
        (acc["v"] + F.coalesce(v, F.lit(0.0))).alias("v"),
        (acc["q"] + F.coalesce(q, F.lit(0.0))).alias("q"),
        (acc["bad"] | v.isNull() | q.isNull()).alias("bad"))


def translate_descriptions(descriptions: DataFrame, translations: DataFrame) -> DataFrame:
    """Chinese text for each distinct description, by exact lookup (NULL if none)."""
    wanted = descriptions.select(F.col("description").alias("description_en")) \
        .filter(F.col("description_en").isNotNull()).distinct()
    return wanted.join(translations, "description_en", "left") \
        .select("description_en", "description_zh")


def missing_hs_codes(candidates: DataFrame, tariff: DataFrame) -> DataFrame:
    """Distinct non-NULL candidate codes that no tariff row carries."""
    used = candidates.select("hs_code").filter(F.col("hs_code").isNotNull()).distinct()
    known = tariff.select("hs_code").filter(F.col("hs_code").isNotNull()).distinct()
    return used.join(known, "hs_code", "left_anti").withColumn("cn8", cn8_of("hs_code"))


def buildable_tariff_rows(latest_pages: DataFrame, translations: DataFrame,
                          stats_raw: DataFrame, as_of) -> DataFrame:
    """Tariff rows built from the newest stored page of each wanted code.

    ``latest_pages`` holds those pages (see :func:`latest_tariff_pages`),
    already narrowed to the wanted codes.  A row exists only when the page has
    all its fields and a third-country duty, its description has a
    translation, and the code's 8-digit prefix has a resolved benchmark.
    Fields, duty and exposure come from one projection over the pages.
    """
    measures = page_measures("html")
    facts = latest_pages.select(
        "hs_code", *page_field_columns("html"),
        page_duty(measures).alias("duty"), page_anti_dumping(measures).alias("anti_dumping"))
    usable = facts.filter(_complete() & F.col("duty").isNotNull())
    zh = translations.filter(F.col("description_zh").isNotNull())
    # Only the responses of the wanted 8-digit prefixes are parsed.
    prefixes = latest_pages.select(cn8_of("hs_code").alias("cn8")).distinct()
    bench = benchmark_price(stats_raw.join(prefixes, "cn8", "left_semi")).filter("resolved")
    rows = (usable.join(zh, usable["description"] == zh["description_en"])
            .withColumn("cn8", cn8_of("hs_code"))
            .join(bench, "cn8"))
    return rows.select(
        "hs_code", "duty", "benchmark_eur_kg", "anti_dumping",
        F.col("description").alias("description_en"), "description_zh",
        F.lit(as_of).cast("date").alias("looked_up_on"), F.lit("").alias("link"))


def new_tariff_rows(missing: DataFrame, pages: DataFrame, translations: DataFrame,
                    stats_raw: DataFrame, as_of) -> DataFrame:
    """A built tariff row for every missing code whose sources are all there."""
    latest = latest_tariff_pages(pages, as_of).join(missing.select("hs_code"), "hs_code", "left_semi")
    return buildable_tariff_rows(latest, translations, stats_raw, as_of)


def unresolved_hs_codes(missing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Missing codes that could not be built, marked for manual checking."""
    return (missing.select("hs_code").join(new_rows.select("hs_code"), "hs_code", "left_anti")
            .withColumn("status", F.lit(UNRESOLVED_STATUS)))


def extend_tariff(tariff: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Loaded rows (``is_new`` false) followed by built rows (``is_new`` true)."""
    return (tariff.select(*schemas.TARIFF_COLUMNS).withColumn("is_new", F.lit(False))
            .unionByName(new_rows.withColumn("is_new", F.lit(True)), allowMissingColumns=True))


def refresh_tariff(tariff: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The loaded tariff, unchanged, followed by the newly built rows."""
    return extend_tariff(tariff, new_rows).drop("is_new")


CURRENT_TIE_BREAK = ["duty", "benchmark_eur_kg", "anti_dumping", "description_en",
                     "description_zh", "link"]


def tariff_current(extended: DataFrame) -> DataFrame:
    """One row per code: the one with the latest lookup date (NULL dates lose).

    Differing rows with the same latest date are ordered by their other
    columns, and the greatest is kept whole, so the choice is reproducible.
    """
    cols = schemas.TARIFF_COLUMNS
    latest = (extended.filter(F.col("hs_code").isNotNull())
              .groupBy("hs_code")
              .agg(F.max_by(F.struct(*cols), F.struct("looked_up_on", *CURRENT_TIE_BREAK)).alias("t")))
    return latest.select(*[F.col(f"t.{c}").alias(c) for c in cols])


def benchmark_refresh_diff(current: DataFrame, bench: DataFrame) -> DataFrame:
    """Stored benchmark of each known code next to the one from statistics."""
    resolved = bench.filter("resolved").select("cn8", F.col("benchmark_eur_kg").alias("computed"))
    known = current.select("hs_code", cn8_of("hs_code").alias("cn8"),
                           F.col("benchmark_eur_kg").alias("stored"), "looked_up_on")
    return known.join(resolved, "cn8").select(
        "hs_code", "cn8", "stored", "computed",
        (F.col("computed") - F.col("stored")).alias("diff"), "looked_up_on")


def renewable_codes(tariff: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """The newest pages of known codes that were fetched after every lookup of the code."""
    # A missing lookup date is the oldest.
    looked_up = F.coalesce("looked_up_on", F.lit("0001-01-01").cast("date"))
    known = tariff.where("hs_code is not null").groupBy("hs_code").agg(F.max(looked_up).alias("known_on"))
    return latest_pages.join(known, "hs_code").where("fetched_on > known_on").drop("known_on")


def renew_tariff(tariff: DataFrame, renewals: DataFrame) -> DataFrame:
    """The tariff with all rows of a renewed code replaced by its row in ``renewals``.

    ``renewals`` has at most one row per code, each of a code that the tariff has.
    ``old_duties`` and ``old_anti_dumping`` tell what the replaced rows said; they are
    NULL on rows that stay as they were.
    """
    replaced = tariff.join(renewals.select("hs_code"), "hs_code", "left_semi").groupBy("hs_code").agg(
        F.array_sort(F.collect_set("duty")).alias("old_duties"), F.max("anti_dumping").alias("old_anti_dumping"))
    kept = tariff.join(renewals.select("hs_code"), "hs_code", "left_anti").select(
        *schemas.TARIFF_COLUMNS, F.lit(False).alias("renewed"))
    new = renewals.join(replaced, "hs_code").select(
        *schemas.TARIFF_COLUMNS, F.lit(True).alias("renewed"), "old_duties", "old_anti_dumping")
    return kept.unionByName(new, allowMissingColumns=True)


def changed_rates(renewed: DataFrame) -> DataFrame:
    """The renewed codes whose duty or anti-dumping flag isn't what it was."""
    same = F.col("old_duties").eqNullSafe(F.array("duty")) & (F.col("old_anti_dumping") == F.col("anti_dumping"))
    return renewed.where(F.col("renewed") & ~same).select(
        "hs_code", "old_duties", "duty", "old_anti_dumping", "anti_dumping")
