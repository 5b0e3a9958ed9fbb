"""End-to-end jobs over a folder of input tables.

Every public function here takes ``(spark, folder)``: it reads the input
tables from ``folder`` (one Parquet dataset per table, see
:mod:`clearway.sources`), runs one job and returns its result as a DataFrame.
Jobs that depend on an audit date take it as ``as_of``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway.operators import (analytics, audit, classification, declarations, documents, importers,
                                manifest, tariff)
from clearway.plans.ingest import read_current_lines
from clearway.session import materialize, run_folder
from clearway.sources import read_table, scan_tariff
from clearway.sources.sinks import write_dataset, write_tariff_text

#: Manifest columns that the audit's distinct combinations come from.
AUDITED = ["carton_id", "waybill", "hs_code", "name_en", "name_zh", "unit_price", "quantity", "gross_kg"]

#: Manifest columns that values, weights and codes of a line come from.
MEASURED = ["carton_id", "hs_code", "unit_price", "quantity", "gross_kg"]


class Inputs:
    """Lazily built views of one folder of input tables, shared by a job.

    ``current_path`` names a table of line versions kept by
    the streaming jobs (see :func:`clearway.plans.ingest.append_lines`);
    when given, jobs start from it instead of merging the raw manifest again.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: str | None = None,
                 current_path: str | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.current_path = current_path

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw_manifest(self) -> DataFrame:
        return self.table("manifest")

    @cached_property
    def current_once(self) -> DataFrame:
        """Current manifest lines as a lazy view, for jobs that read them once."""
        if self.current_path:
            return read_current_lines(self.spark, self.current_path)
        return manifest.current_manifest(self.raw_manifest)

    def current_columns(self, *columns: str) -> DataFrame:
        """Distinct current values of a few manifest columns per line, as a lazy view."""
        if self.current_path:
            return self.current_once.select(*manifest.KEY, *columns)
        return manifest.current_manifest(self.raw_manifest, list(columns))

    def line_columns(self, *columns: str) -> DataFrame:
        """Prepared carton lines with a few manifest columns, one row per line version, lazy.

        Measures, values and the commodity code are always there; what depends on
        shipment totals is not.
        """
        wanted = [*MEASURED, *columns]
        if self.current_path:
            return manifest.valued_lines(self.current_once.select(*manifest.KEY, *wanted))
        return manifest.valued_lines(manifest.current_manifest(self.raw_manifest, wanted, every_line=True))

    def distinct_lines(self, *columns: str) -> DataFrame:
        """Distinct values of a few manifest columns per carton line, prepared, lazy."""
        return manifest.labelled_lines(self.current_columns("carton_id", *columns))

    def weighed_lines(self, *columns: str) -> DataFrame:
        """Like :meth:`line_columns` with net weights; the narrow lines are stored once."""
        wanted = [*MEASURED, *columns]
        current = (self.current_once.select(*manifest.KEY, *wanted) if self.current_path else
                   manifest.current_manifest(self.raw_manifest, wanted, every_line=True))
        return manifest.prepared(materialize(current, "narrow-lines"))

    @cached_property
    def audited(self) -> DataFrame:
        """The lines' columns that the audit compares, lazy and narrow."""
        return manifest.valued_lines(self.current_columns(*AUDITED))

    @cached_property
    def valued(self) -> DataFrame:
        """Prepared lines without what depends on shipment totals, lazy."""
        return manifest.valued_lines(self.current_once)

    @cached_property
    def current(self) -> DataFrame:
        """Current manifest lines, stored once: every later step scans them."""
        if self.current_path:
            return read_current_lines(self.spark, self.current_path)
        return materialize(self.current_once)

    @cached_property
    def lines(self) -> DataFrame:
        """Prepared lines, computed from the stored current lines.

        For jobs that read the lines once; jobs that read them in several
        branches use :attr:`shared_lines`.
        """
        return manifest.prepare_manifest(self.current)

    @cached_property
    def shared_lines(self) -> DataFrame:
        """Prepared lines stored once, for jobs that read them in several branches."""
        return materialize(self.lines, "lines")

    @cached_property
    def tariff(self) -> DataFrame:
        return self.table("tariff")

    @cached_property
    def senders(self) -> DataFrame:
        return self.table("senders")

    @cached_property
    def params(self) -> DataFrame:
        return self.table("shipment_params")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("tariff_pages")

    @cached_property
    def translations(self) -> DataFrame:
        return self.table("translations")

    @cached_property
    def stats_raw(self) -> DataFrame:
        return self.table("trade_stats_raw")

    @cached_property
    def candidates(self) -> DataFrame:
        return audit.audit_candidates(self.audited)

    @cached_property
    def missing(self) -> DataFrame:
        codes = manifest.valued_codes(self.current_columns("carton_id", "hs_code"))
        return tariff.missing_hs_codes(codes, self.tariff)

    @cached_property
    def catalog(self) -> DataFrame:
        """Tariff rows buildable from stored sources for every code the tariff lacks.

        It does not depend on the manifests: joined with the candidates it
        gives exactly the rows the refresh adds for them.
        """
        known = self.tariff.select("hs_code")
        unknown = tariff.latest_tariff_pages(self.pages, self.as_of).join(known, "hs_code", "left_anti")
        return tariff.buildable_tariff_rows(unknown, self.translations, self.stats_raw, self.as_of)

    @cached_property
    def new_rows(self) -> DataFrame:
        return self.catalog.join(self.missing.select("hs_code"), "hs_code", "left_semi")

    @cached_property
    def refreshed(self) -> DataFrame:
        return tariff.refresh_tariff(self.tariff, self.new_rows)

    @cached_property
    def lookup_tariff(self) -> DataFrame:
        """The refreshed tariff as far as any candidate can match it (a dimension, stored once)."""
        return materialize(tariff.refresh_tariff(self.tariff, self.catalog))

    @cached_property
    def detail(self) -> DataFrame:
        return audit.audit_invoice(self.audited, self.lookup_tariff)

    @cached_property
    def current_tariff(self) -> DataFrame:
        return tariff.tariff_current(self.lookup_tariff)

    @cached_property
    def positioned(self) -> DataFrame:
        return documents.document_positions(self.lines)

    @cached_property
    def placed(self) -> DataFrame:
        """Every line's house, carton, waybill and position, lazy and narrow."""
        wanted = ["carton_id", "vat_no", "waybill"]
        current = (self.current_once.select(*manifest.KEY, *wanted) if self.current_path else
                   manifest.current_manifest(self.raw_manifest, wanted, every_line=True))
        return documents.document_positions(manifest.labelled_lines(current))

    def house_facts(self, lines: DataFrame) -> DataFrame:
        """One row per house of ``lines`` with everything the documents need, stored.

        The document jobs read it in many branches; stored, the lines are
        aggregated once instead of once per branch.
        """
        return materialize(documents.house_facts(lines), "house-facts")


# ------------------------------------------------------------ manifest


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed manifest rows with their validation issues, repeats included."""
    return manifest.ingest_manifest(Inputs(spark, folder).raw_manifest)


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per shipment line."""
    return Inputs(spark, folder).current_once


def prepare_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared lines: cleaned, typed, with value, weights and value per kg."""
    return Inputs(spark, folder).lines


def drop_uncartoned(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines that have a carton id."""
    cur = Inputs(spark, folder).current_once
    return manifest.drop_uncartoned(cur).select("shipment_id", "line_no", "carton_id", "received_at")


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price, quantity and weight of every current line."""
    return manifest.coerce_measures(Inputs(spark, folder).current_once)


def normalize_hs_code(spark: SparkSession, folder: str) -> DataFrame:
    """Declared codes in 10-digit form with their 8-digit prefix."""
    return manifest.normalized_codes(Inputs(spark, folder).current_once)


def strip_decimal_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking numbers and postcodes without float tails."""
    return manifest.stripped_identifiers(Inputs(spark, folder).current_once)


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.with_measures(Inputs(spark, folder).current)


def line_value(spark: SparkSession, folder: str) -> DataFrame:
    """Declared value of every carton line, unrounded."""
    return Inputs(spark, folder).valued.select("shipment_id", "line_no", "line_value")


def gross_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each line's gross weight in its shipment's gross weight."""
    return _measured(spark, folder).select("shipment_id", "line_no", "gross_share")


def net_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Net weight per piece and per line after removing carton tare."""
    return _measured(spark, folder).select(
        "shipment_id", "line_no", "cartons_in_shipment", "unit_net_kg", "net_kg")


def value_per_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Declared value per gross kilogram, rounded to cents."""
    return Inputs(spark, folder).valued.select("shipment_id", "line_no", "value_per_kg")


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded value per kg with the rounding rule applied to cents and units."""
    from clearway.functions import round_half_even as rnd

    df = Inputs(spark, folder).valued
    return df.select("shipment_id", "line_no", F.col("value_per_kg_raw").alias("raw"),
                     rnd("value_per_kg_raw", 2).alias("r2"), rnd("value_per_kg_raw", 0).alias("r0"))


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Carton lines with missing text shown as ''."""
    from clearway.functions import strip_decimal_suffix as strip

    cur = manifest.drop_uncartoned(Inputs(spark, folder).current_once).withColumns({
        "tracking_no": strip("tracking_no"), "postcode": strip("postcode")})
    return manifest.fill_blanks(cur).select("shipment_id", "line_no", *manifest.BLANKED_TEXT)


def manifest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment: raw rows, repeats, superseded versions and issues."""
    return manifest.manifest_quality_report(Inputs(spark, folder).raw_manifest)


def manifest_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment lines that arrived in more than one version."""
    return manifest.manifest_amendments(Inputs(spark, folder).raw_manifest)


def importer_amendment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per importer: share of amended lines and the declared value they move."""
    return manifest.importer_amendment_rate(Inputs(spark, folder).raw_manifest)


# ------------------------------------------------------------ tariff


def load_tariff(spark: SparkSession, folder: str) -> DataFrame:
    """The tariff with normalized codes and a boolean anti-dumping flag."""
    return Inputs(spark, folder).tariff


def load_senders(spark: SparkSession, folder: str) -> DataFrame:
    """The exporter directory with repaired postcodes."""
    return documents.load_senders(Inputs(spark, folder).senders)


def latest_tariff_pages(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Newest stored page per code fetched on or before the audit date."""
    return tariff.latest_tariff_pages(Inputs(spark, folder).pages, as_of)


def tariff_page_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields extracted from every stored tariff page."""
    return tariff.tariff_page_fields(Inputs(spark, folder).pages)


def tariff_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of every stored tariff page."""
    return tariff.tariff_measures(Inputs(spark, folder).pages)


def tariff_facts(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Duty and anti-dumping exposure per code from its latest page."""
    return tariff.tariff_facts(tariff.latest_tariff_pages(Inputs(spark, folder).pages, as_of))


def trade_stats_rows(spark: SparkSession, folder: str, year: str = "2021") -> DataFrame:
    """Stored trade statistics flattened to one row per code and country."""
    return tariff.trade_stats_rows(Inputs(spark, folder).stats_raw, year)


def repair_grouped_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct statistics number text with its repaired value."""
    return tariff.repaired_numbers(Inputs(spark, folder).stats_raw)


def benchmark_price(spark: SparkSession, folder: str) -> DataFrame:
    """EU import value per kilogram per 8-digit code."""
    return tariff.benchmark_price(Inputs(spark, folder).stats_raw)


def translate_descriptions(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Chinese text of the descriptions on the latest stored pages."""
    t = Inputs(spark, folder, as_of)
    fields = tariff.tariff_page_fields(tariff.latest_tariff_pages(t.pages, as_of))
    return tariff.translate_descriptions(fields, t.translations)


def missing_hs_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Declared codes that the tariff does not know."""
    return Inputs(spark, folder).missing


def new_tariff_rows(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Tariff rows built from stored sources for the missing codes."""
    return Inputs(spark, folder, as_of).new_rows


def unresolved_hs_codes(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Missing codes that could not be built, for manual checking."""
    t = Inputs(spark, folder, as_of)
    return tariff.unresolved_hs_codes(t.missing, t.new_rows)


def extend_tariff(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Loaded tariff followed by the new rows, marked by ``is_new``."""
    t = Inputs(spark, folder, as_of)
    return tariff.extend_tariff(t.tariff, t.new_rows)


def refresh_tariff(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Loaded tariff followed by the new rows."""
    return Inputs(spark, folder, as_of).refreshed


def save_extended_tariff(spark: SparkSession, folder: str, as_of: str, out: str | None = None) -> DataFrame:
    """Save the refreshed tariff as the tariff file of the next run, and load it again.

    ``out`` is a new folder; without it the file lasts as long as the process.
    """
    t = Inputs(spark, folder, as_of)
    path = out or run_folder(spark, "tariff-text")
    write_tariff_text(tariff.extend_tariff(t.tariff, t.new_rows), path)
    return scan_tariff(spark, path)


def renew_tariff(spark: SparkSession, folder: str, as_of: str, out: str | None = None) -> DataFrame:
    """The refreshed tariff with outdated rows replaced by what newer stored pages say.

    Writes two folders below ``out``, a new folder: ``tariff``, the tariff file of the next
    run, and ``changes``, the codes whose duty or anti-dumping flag changed.  Without
    ``out`` they last as long as the process.
    """
    t = Inputs(spark, folder, as_of)
    refreshed = materialize(t.refreshed, "tariff")
    outdated = tariff.renewable_codes(refreshed, tariff.latest_tariff_pages(t.pages, as_of))
    rows = materialize(tariff.buildable_tariff_rows(outdated, t.translations, t.stats_raw, as_of), "renewals")
    renewed = tariff.renew_tariff(refreshed, rows)
    path = out or run_folder(spark, "renewed-tariff")
    write_tariff_text(renewed.withColumn("is_new", F.col("renewed")), f"{path}/tariff")
    write_dataset(tariff.changed_rates(renewed), f"{path}/changes")
    return renewed


def tariff_current(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """One current tariff row per code, newest lookup first."""
    return tariff.tariff_current(Inputs(spark, folder, as_of).refreshed)


def benchmark_refresh_diff(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Stored benchmark of each known code next to the one from statistics."""
    t = Inputs(spark, folder, as_of)
    return tariff.benchmark_refresh_diff(tariff.tariff_current(t.refreshed),
                                         tariff.benchmark_price(t.stats_raw))


# ------------------------------------------------------------ audit


def audit_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct combinations that the audit checks, per shipment."""
    return Inputs(spark, folder).candidates


def tariff_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with the facts of every loaded tariff row of their code."""
    t = Inputs(spark, folder)
    return audit.tariff_lookup(t.candidates, t.tariff)


def valuation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Gap to the loaded tariff's benchmark and the undervaluation flag."""
    t = Inputs(spark, folder)
    risk = audit.valuation_risk(audit.tariff_lookup(t.candidates, t.tariff))
    return risk.select(*audit.CANDIDATE_COLUMNS, "benchmark_eur_kg", "gap", "undervalued")


def audit_invoice(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Audit detail against the refreshed tariff."""
    return Inputs(spark, folder, as_of).detail


def anti_dumping_lines(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Audit detail rows whose code carries the anti-dumping flag."""
    return audit.anti_dumping_lines(Inputs(spark, folder, as_of).detail)


def undervalued_lines(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Audit detail rows at risk of undervaluation."""
    return audit.undervalued_lines(Inputs(spark, folder, as_of).detail)


def hs_value_profile(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Mean benchmark and value per kg by shipment, code and Chinese names."""
    return audit.hs_value_profile(Inputs(spark, folder, as_of).detail)


def undervaluation_summary(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Means of the undervalued rows by shipment, code and names."""
    t = Inputs(spark, folder, as_of)
    return audit.undervaluation_summary(audit.undervalued_lines(t.detail))


def masked_undervaluation(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Lines that pass the valuation audit only through an unusually low weight."""
    t = Inputs(spark, folder, as_of)
    lines = materialize(t.line_columns("vat_no", "name_en", "name_zh"), "lines")
    return audit.masked_undervaluation(lines, t.lookup_tariff)


def shipment_audit_summary(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Per shipment counts of candidates and of findings."""
    return audit.shipment_audit_summary(Inputs(spark, folder, as_of).detail)


def tariff_coverage(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Per shipment lines and value with a tariff row before and after the refresh."""
    t = Inputs(spark, folder, as_of)
    return audit.tariff_coverage(t.line_columns(), t.tariff, t.lookup_tariff)


# ------------------------------------------------------------ analytics


def importer_risk_profile(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Per importer: activity and findings against the current tariff."""
    t = Inputs(spark, folder, as_of)
    return analytics.importer_risk_profile(t.line_columns("vat_no"), t.current_tariff)


def hs_code_risk_profile(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Per code: activity, mean value per kg and benchmark."""
    t = Inputs(spark, folder, as_of)
    return analytics.hs_code_risk_profile(t.line_columns("vat_no"), t.current_tariff)


def monthly_undervaluation(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Monthly undervalued lines and value per importer country."""
    t = Inputs(spark, folder, as_of)
    return analytics.monthly_undervaluation(t.line_columns("country_code", "received_at"), t.current_tariff)


def value_per_kg_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of value per kg per code."""
    return analytics.value_per_kg_quantiles(Inputs(spark, folder).line_columns())


def below_internal_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Lines declared below the 10th percentile of their code's declared values."""
    return analytics.below_internal_benchmark(materialize(Inputs(spark, folder).line_columns("vat_no"), "lines"))


def approx_importers_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct importers and shipments per code."""
    return analytics.approx_importers_per_code(Inputs(spark, folder).line_columns("vat_no"))


def importer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known details and activity per VAT number."""
    return analytics.importer_directory(
        Inputs(spark, folder).line_columns("vat_no", "received_at", *analytics.DIRECTORY_COLUMNS))


def importer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """VAT numbers that belong to one importer, and what that importer declares."""
    return importers.importer_groups(Inputs(spark, folder).line_columns("vat_no", "eori"))


def shared_cartons(spark: SparkSession, folder: str) -> DataFrame:
    """Cartons holding lines of more than one house."""
    return documents.shared_cartons(Inputs(spark, folder).line_columns("vat_no", "waybill"))


# ------------------------------------------------------------ documents


def house_bill_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """House numbers per shipment in VAT-number order."""
    return documents.house_bill_numbers(Inputs(spark, folder).distinct_lines("vat_no"))


def document_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every line within its house."""
    return documents.document_order(Inputs(spark, folder).placed)


def carton_count_flag(spark: SparkSession, folder: str) -> DataFrame:
    """First-line-of-carton flags per house."""
    flagged = documents.carton_count_flag(Inputs(spark, folder).placed)
    return flagged.select("shipment_id", "line_no", "vat_no", "carton_id", "carton_count")


def waybill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal adjacent waybills per house."""
    return documents.waybill_runs(Inputs(spark, folder).placed)


def carton_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal adjacent carton ids per house."""
    return documents.carton_runs(Inputs(spark, folder).placed)


def declaration_item_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Declaration item numbers of each house's codes."""
    return documents.declaration_item_numbers(Inputs(spark, folder).distinct_lines("vat_no", "hs_code"))


def house_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per house totals."""
    return documents.house_totals(Inputs(spark, folder).weighed_lines("vat_no"))


def shipment_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment overview."""
    return documents.shipment_overview(Inputs(spark, folder).line_columns("vat_no", "master_bill"))


def allocate_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Freight fee shares per house."""
    t = Inputs(spark, folder)
    return documents.allocate_freight(t.line_columns("vat_no"), t.params)


def shipment_freight_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Freight by month and delivery country."""
    t = Inputs(spark, folder)
    return documents.shipment_freight_by_country(materialize(t.valued, "lines"), t.raw_manifest, t.params)


def freight_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment freight fee against its rounded shares."""
    t = Inputs(spark, folder)
    return documents.freight_reconciliation(documents.allocate_freight(t.line_columns("vat_no"), t.params))


def description_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Product name lists per house and per house and code."""
    return documents.description_lists(Inputs(spark, folder).distinct_lines("vat_no", "hs_code", "name_en"))


def hs_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity summary per house with total rows."""
    return documents.hs_summary(Inputs(spark, folder).weighed_lines("vat_no", "name_en"))


def consignee_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Importer details per house from its first line."""
    return documents.consignee_profile(Inputs(spark, folder).valued)


def map_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Declared regime per house."""
    return documents.map_regime(documents.consignee_profile(Inputs(spark, folder).valued))


def attach_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter details per shipment."""
    t = Inputs(spark, folder)
    return documents.attach_sender(t.params, t.senders)


def document_references(spark: SparkSession, folder: str) -> DataFrame:
    """Printed references per house."""
    return documents.document_references(Inputs(spark, folder).distinct_lines("vat_no", "master_bill"))


def address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Second address lines of sender and consignee per house."""
    t = Inputs(spark, folder)
    return documents.address_lines(documents.consignee_profile(t.valued),
                                   documents.attach_sender(t.params, t.senders))


def invoice_header(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Invoice header per house."""
    t = Inputs(spark, folder, as_of)
    return documents.invoice_header(t.lines, t.params, t.senders, as_of, t.house_facts(t.lines))


def clearance_documents(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Header, totals and freight per house."""
    t = Inputs(spark, folder, as_of)
    return documents.clearance_documents(t.lines, t.params, t.senders, as_of, t.house_facts(t.lines))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice body lines in document order."""
    lines = Inputs(spark, folder).weighed_lines("vat_no", "waybill", "name_en", "name_zh", "material", "product_url")
    return documents.invoice_lines(documents.document_positions(lines))


def packing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Packing-list lines in document order."""
    lines = Inputs(spark, folder).weighed_lines("vat_no", "waybill", "name_en", "name_zh")
    return documents.packing_list(documents.document_positions(lines))


def declaration_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Customs declaration rows per house and code."""
    t = Inputs(spark, folder)
    return documents.declaration_lines(t.lines, t.params, t.senders)


def house_bill_summary(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Shipment summary rows with totals."""
    t = Inputs(spark, folder, as_of)
    return documents.house_bill_summary(t.lines, t.params, t.senders, as_of, t.house_facts(t.lines))


def totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment consistency of line, code, house and carton totals."""
    t = Inputs(spark, folder)
    lines = materialize(t.weighed_lines("vat_no", "name_en"), "lines")
    return documents.totals_reconciliation(lines, t.placed)


# ------------------------------------------------------------ declarations


def declaration_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Declaration items whose figures changed through amended lines."""
    return declarations.declaration_corrections(Inputs(spark, folder).raw_manifest)


def suggest_hs_codes(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The usual code of each product that was declared without a usable one."""
    t = Inputs(spark, folder, as_of)
    return classification.suggest_hs_codes(t.line_columns("name_en", "name_zh"), t.lookup_tariff)


def classification_conflicts(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Products declared under several codes, and what each code costs in duty."""
    t = Inputs(spark, folder, as_of)
    return classification.classification_conflicts(t.weighed_lines("vat_no", "name_en"), t.lookup_tariff)


def duty_forecast(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Expected customs duty of every declaration item."""
    t = Inputs(spark, folder, as_of)
    return declarations.duty_forecast(t.weighed_lines("vat_no"), t.lookup_tariff)


def clearance_blockers(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Which houses can't be cleared as they are, and why."""
    t = Inputs(spark, folder, as_of)
    return declarations.clearance_blockers(t.line_columns("vat_no", *declarations.HOUSE_TERMS),
                                           t.lookup_tariff, t.params, t.senders)
