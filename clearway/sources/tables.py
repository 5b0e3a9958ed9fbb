"""Readers for the input tables, each with a declared schema.

Tables arrive either as Parquet (columns already named) or as delimited text
exported from spreadsheets, whose headers are mapped to column names here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearway import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``folder`` with its schema."""
    if name == "tariff":
        return scan_tariff(spark, table_path(folder, name), "parquet")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def list_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Paths of the data files below ``path`` whose names end in ``suffix``.

    The listing runs as a Spark job over file metadata only; file contents are
    not read, and only the paths reach the driver.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


#: How delimited text holds cells: quotes are doubled, and neither spaces nor line breaks are touched.
TEXT_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "multiLine": "true"}


def file_header(spark: SparkSession, path: str, fmt: str, sep: str = ",") -> list[str]:
    if fmt == "parquet":
        return spark.read.parquet(path).columns
    return spark.read.options(**TEXT_OPTIONS).option("header", True).option("sep", sep).csv(path).columns


def _typed(field: T.StructField) -> F.Column:
    """A column read as its declared type; unreadable text gives NULL, and ``7.0`` is a whole number."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.IntegralType):
        value = value.try_cast("decimal(38,6)")
    return value.try_cast(field.dataType)


def _typed_select(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(_typed(f).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


#: Manifest columns that follow from the file when it doesn't hold them.
DERIVED = ["shipment_id", "line_no", "received_at"]


def manifest_file_columns(columns: list[str]) -> list[str] | None:
    """Map a manifest file's header to column names, or None if it does not fit.

    A header fits when, after mapping spreadsheet headers to column names, it
    holds every manifest column and nothing else.  What a workbook export lacks
    may be absent (see :func:`scan_manifest`).
    """
    mapped = [schemas.MANIFEST_HEADERS.get(c, c) for c in columns]
    derived = [c for c in DERIVED if c not in mapped]
    return mapped if sorted(mapped + derived) == sorted(schemas.MANIFEST_COLUMNS) else None


def file_stem(path: F.Column) -> F.Column:
    """File name without its directory and last extension, nor the ``.gz`` of a compressed file."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(name, r"\.[^.]*(\.gz)?$", "")


def file_key() -> F.Column:
    """A short name of the file that a row is read from, which tells files apart by their full path."""
    return F.lower(F.hex(F.xxhash64("_metadata.file_path")))


def scan_manifest(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                  with_file: bool = False) -> DataFrame:
    """Load manifest files (Parquet or CSV) with the declared manifest schema.

    Spreadsheet headers are mapped to column names.  All files must share one
    header; :func:`clearway.plans.ingest.ingest_manifest_files` validates files
    one by one and sets aside those that do not fit.  A file without
    ``shipment_id`` is one shipment named after the file; without ``line_no``
    its lines are numbered in file order; without ``received_at`` they arrived
    when the file was last written.  ``with_file`` adds the column
    ``source_file``, a short name that tells files apart by their full path.
    """
    paths = [path] if isinstance(path, str) else list(path)
    first = file_header(spark, paths[0], fmt)
    mapped = manifest_file_columns(first)
    if mapped is None:
        raise ValueError(f"manifest columns do not match: {first}")
    if fmt == "parquet":
        raw = spark.read.parquet(*paths)
    else:
        raw = spark.read.schema(_text_schema(first)).options(**TEXT_OPTIONS).option("header", True).csv(paths)
    renamed = raw.toDF(*mapped)
    if "shipment_id" not in mapped:
        renamed = renamed.withColumn("shipment_id", file_stem(F.col("_metadata.file_name")))
    if "received_at" not in mapped:
        renamed = renamed.withColumn("received_at", F.col("_metadata.file_modification_time"))
    renamed = renamed.withColumn("source_file", file_key())
    if "line_no" not in mapped:
        # A file is one workbook's lines, so a window by file stays small.
        renamed = renamed.withColumns({"__block": F.col("_metadata.file_block_start"),
                                       "__row": F.monotonically_increasing_id()})
        in_file = Window.partitionBy("source_file").orderBy("__block", "__row")
        renamed = renamed.withColumn("line_no", F.row_number().over(in_file))
    schema = T.StructType(schemas.MANIFEST.fields + [T.StructField("source_file", T.StringType())])
    return _typed_select(renamed, schema if with_file else schemas.MANIFEST)


def anti_dumping_flag(col) -> "F.Column":
    """True when the stored marker, trimmed and case-insensitive, is ``anti-dumping``."""
    return F.coalesce(F.lower(F.trim(col)) == F.lit("anti-dumping"), F.lit(False))


def scan_tariff(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Load the tariff table with its declared schema.

    The tab-separated export names the anti-dumping column ``anti_dumping`` or
    ``anti-dumping``, or has both after rows were added; a marker in either counts.  Codes are
    normalized and the marker becomes a boolean.  Cells may hold tabs, quotes and
    line breaks; empty ones are NULL.  Rows are neither deduplicated nor dropped.
    """
    from clearway.functions import normalize_hs_code

    columns = file_header(spark, path, fmt, sep="\t")
    mapped = [schemas.TARIFF_HEADERS.get(c, c) for c in columns]
    both = mapped.count("anti_dumping") > 1
    if both:
        mapped[len(mapped) - 1 - mapped[::-1].index("anti_dumping")] = "__marker"
    if fmt == "parquet":
        raw = spark.read.parquet(path).toDF(*mapped)
    else:
        raw = (spark.read.schema(_text_schema(columns)).options(**TEXT_OPTIONS).option("header", True)
               .option("sep", "\t").csv(path).toDF(*mapped))
        raw = raw.select(*[F.nullif(c, F.lit("")).alias(c) for c in raw.columns])
    if both:
        filled = F.when(F.trim("anti_dumping") != "", F.col("anti_dumping"))
        raw = raw.withColumn("anti_dumping", F.coalesce(filled, "__marker"))
    typed = _typed_select(raw, schemas.TARIFF_RAW)
    return typed.select(
        normalize_hs_code("hs_code").alias("hs_code"),
        "duty",
        "benchmark_eur_kg",
        anti_dumping_flag(F.col("anti_dumping")).alias("anti_dumping"),
        "description_en",
        "description_zh",
        "looked_up_on",
        "link",
    )


def scan_senders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the exporter directory with its declared schema.

    Spreadsheet headers are mapped to column names.  Values are kept as given,
    repeated ids included; :func:`clearway.operators.documents.load_senders`
    repairs the postcode.
    """
    columns = file_header(spark, path, fmt)
    mapped = [schemas.SENDER_HEADERS.get(c, c) for c in columns]
    if fmt == "parquet":
        raw = spark.read.parquet(path).toDF(*mapped)
    else:
        raw = spark.read.schema(_text_schema(columns)).option("header", True).csv(path).toDF(*mapped)
    return _typed_select(raw, schemas.SENDERS)
