"""Jobs that write their outputs as datasets.

Each writer takes the output folder as an argument.  Intermediate results that
several outputs share (the audit detail, the prepared and positioned lines)
are written once inside the output folder and read back, which cuts the
lineage and keeps every later output from recomputing them.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway.operators import audit, documents, tariff
from clearway.plans.jobs import Inputs
from clearway.session import materialize, run_folder
from clearway.sources import read_dataset, write_dataset
from clearway.sources.sinks import replace_groups

AUDIT_OUTPUTS = ["detail", "hs_value_profile", "unresolved", "anti_dumping",
                 "undervalued_summary", "new_tariff_rows"]

log = logging.getLogger(__name__)

# Partition columns of the document folders.  They are copies of
# shipment_id and vat_no, so the data files keep the real columns and read
# back unchanged (a blank VAT number would otherwise come back as NULL).
SHIPMENT_DIR = "shipment"
IMPORTER_DIR = "importer"
BLANK_IMPORTER = "_blank_"


def _row_counts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    parts = [read_dataset(spark, os.path.join(path, name)).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("output"), "rows") for name in names]
    return reduce(DataFrame.unionByName, parts)


def write_audit_report(inputs: Inputs, path: str) -> DataFrame:
    """Write the six audit outputs under ``path``; return their row counts.

    The detail is written first and the other outputs are derived from the
    written copy.  Every output folder exists afterwards, empty ones with
    their schema, and a rerun replaces earlier results.
    """
    spark = inputs.spark
    write_dataset(inputs.detail, os.path.join(path, "detail"))
    detail = read_dataset(spark, os.path.join(path, "detail"))
    missing = tariff.missing_hs_codes(detail, inputs.tariff)
    new_rows = inputs.catalog.join(missing.select("hs_code"), "hs_code", "left_semi")
    write_dataset(new_rows, os.path.join(path, "new_tariff_rows"))
    new_rows = read_dataset(spark, os.path.join(path, "new_tariff_rows"))
    outputs = {
        "hs_value_profile": audit.hs_value_profile(detail),
        "unresolved": tariff.unresolved_hs_codes(missing, new_rows),
        "anti_dumping": audit.anti_dumping_lines(detail),
        "undervalued_summary": audit.undervaluation_summary(audit.undervalued_lines(detail)),
    }
    for name, df in outputs.items():
        write_dataset(df, os.path.join(path, name))
    return _row_counts(spark, path, AUDIT_OUTPUTS)


def _write_documents(df: DataFrame, path: str, per_house: bool, order: list[str], shipments: DataFrame) -> None:
    """Write one document output split by shipment (and importer), in place of the shipments' earlier one."""
    keyed = df.withColumn(SHIPMENT_DIR, F.col("shipment_id"))
    if per_house:
        importer = F.when(F.col("vat_no") != "", F.col("vat_no"))
        keyed = keyed.withColumn(IMPORTER_DIR, F.coalesce(importer, F.lit(BLANK_IMPORTER)))
    replace_groups(keyed, path, [SHIPMENT_DIR, IMPORTER_DIR] if per_house else [SHIPMENT_DIR], order,
                   shipments.select(F.col("shipment_id").alias(SHIPMENT_DIR)))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an output, without the columns that its folders are named after."""
    return read_dataset(spark, path).drop(SHIPMENT_DIR, IMPORTER_DIR)


def write_clearance_docs(inputs: Inputs, path: str) -> DataFrame:
    """Write every clearance output split by shipment and importer.

    Returns one row per output and shipment with its row count.  Invoice and
    packing-list files are sorted by position within each house.  A later run replaces
    all documents of its shipments, also those of importers that no longer occur.
    """
    positioned = materialize(documents.document_positions(inputs.lines), "document-lines")
    lines = positioned.drop("position", "prev_carton_id", "prev_waybill")
    params, senders, as_of = inputs.params, inputs.senders, inputs.as_of
    facts = materialize(documents.house_facts(lines), "house-facts")
    over = documents.shipment_overview(lines).filter("over_capacity").count()
    if over:
        log.warning("%d shipments hold %d lines or more, more than one printed invoice "
                    "holds; all their lines are written", over, documents.CAPACITY_LINES)
    outputs = {
        "invoice_header": (documents.invoice_header(lines, params, senders, as_of, facts), True, ["vat_no"]),
        "invoice_lines": (documents.invoice_lines(positioned), True, ["position"]),
        "packing_list": (documents.packing_list(positioned), True, ["position"]),
        "hs_summary": (documents.hs_summary(lines), True, ["is_total", "hs_code"]),
        "declaration_lines": (documents.declaration_lines(lines, params, senders), True, ["Track_Trace"]),
        "house_bill_summary": (documents.house_bill_summary(lines, params, senders, as_of, facts), False,
                               ["is_total", "house_bill"]),
    }
    shipments, counts = facts.select("shipment_id").distinct(), []
    for name, (df, per_house, order) in outputs.items():
        stored = materialize(df, name)
        _write_documents(stored, os.path.join(path, name), per_house, order, shipments)
        counts.append(stored.groupBy("shipment_id").agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("output"), "shipment_id", "rows"))
    return reduce(DataFrame.unionByName, counts)


def audit_report(spark: SparkSession, folder: str, as_of: str,
                 out: str | None = None) -> DataFrame:
    """Run the audit over ``folder`` and write its six outputs (default: a new run folder)."""
    return write_audit_report(Inputs(spark, folder, as_of), out or run_folder(spark, "audit-report"))


def clearance_docs(spark: SparkSession, folder: str, as_of: str,
                   out: str | None = None) -> DataFrame:
    """Produce every clearance document over ``folder`` (default: a new run folder)."""
    return write_clearance_docs(Inputs(spark, folder, as_of), out or run_folder(spark, "clearance-docs"))
