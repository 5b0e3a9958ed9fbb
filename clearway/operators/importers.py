"""Importers behind VAT numbers: which numbers belong together, and what they declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearway.operators.components import connected_components
from clearway.session import materialize


def plain_identifier(column: Column | str) -> Column:
    """An identifier in upper case without white space."""
    return F.upper(F.regexp_replace(column, r"[\s\p{Z}]+", ""))


def importer_groups(lines: DataFrame) -> DataFrame:
    """One row per importer: its VAT numbers, customs ids and what it declares.

    VAT numbers that occur with the same customs id (EORI) belong to one importer,
    also through a chain of any length.  A VAT number's final ``-1`` only splits
    documents and is ignored; an empty EORI links nothing, and lines without a VAT
    number are left out.  ``importer_id`` is the smallest VAT number.

    The lines are aggregated once by VAT number, EORI and house; names, links and
    totals follow from that.
    """
    vat = F.regexp_replace(plain_identifier("vat_no"), r"-[0-9]+\z", "")
    houses = materialize(
        lines.groupBy(vat.alias("vat"), plain_identifier("eori").alias("eori"), "shipment_id", "vat_no")
        .agg(F.count("*").alias("lines"), F.sum("line_value").cast("decimal(38,4)").alias("value"))
        .where("vat <> ''"), "importer-houses")
    pairs = houses.select("vat", "eori").distinct()
    # A prefix keeps VAT numbers and customs ids apart that read alike.
    roots = connected_components(pairs.where("eori <> ''").select(
        F.concat(F.lit("vat "), "vat").alias("a"), F.concat(F.lit("eori "), "eori").alias("b")))
    owners = materialize(
        pairs.select("vat").distinct().join(
            roots.where(F.startswith("node", F.lit("vat "))).select(F.substring("node", 5, 1 << 20).alias("vat"), "root"),
            "vat", "left").select("vat", F.coalesce("root", F.concat(F.lit("vat "), "vat")).alias("root")),
        "importers")
    owned = houses.join(owners, "vat")

    def listed(column: str) -> DataFrame:
        """Distinct values of every importer, ascending."""
        return (owned.where(F.col(column) != "").select("root", column).distinct()
                .groupBy("root").agg(F.array_sort(F.collect_list(column)).alias(f"{column}s")))

    # Lines of a house may name several customs ids; the house still counts once.
    totals = (owned.groupBy("root", "shipment_id", "vat_no").agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
              .groupBy("root", "shipment_id").agg(F.count("*").alias("houses"), F.sum("lines").alias("lines"),
                                                  F.sum("value").alias("value"))
              .groupBy("root").agg(F.count("*").alias("shipments"), F.sum("houses").alias("houses"),
                                   F.sum("lines").alias("lines"), F.sum("value").alias("value")))
    none = F.array().cast("array<string>")
    return totals.join(listed("vat"), "root").join(listed("eori"), "root", "left").select(
        F.col("vats")[0].alias("importer_id"), F.col("vats").alias("vat_nos"), F.coalesce("eoris", none).alias("eoris"),
        "shipments", "houses", "lines", F.coalesce("value", F.lit(0)).cast("decimal(38,4)").alias("value"))
