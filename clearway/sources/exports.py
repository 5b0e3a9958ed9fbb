"""Manifests as shipping offices export them: one delimited file per shipment.

An export has the spreadsheet headers in any order, perhaps further columns, and
cells with line breaks.  Such a file can't be split, so one task reads it from its
first row, which holds the headers, to its last; the position of a line in its file
is known without sorting or moving anything.  Many files are read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway import schemas
from clearway.sources.tables import TEXT_OPTIONS

#: Folders that name a shipment, as a partitioned write leaves them.
SHIPMENT_FOLDER = "shipment_id="
LINES = ", ".join(["shipment_id string", "line_no long", *[f"{c} string" for c in schemas.MANIFEST_TEXT_COLUMNS],
                   "received_at timestamp"])


def shipment_of(path: str) -> str:
    """The shipment that a file stands for: its ``shipment_id=`` folder, or else its name."""
    *folders, name = unquote(path).split("/")
    for folder in reversed(folders):
        if folder.startswith(SHIPMENT_FOLDER):
            return unquote(folder.removeprefix(SHIPMENT_FOLDER))
    return name.removesuffix(".gz").rsplit(".", 1)[0]


def raw_rows(spark: SparkSession, path: str, widest: int) -> DataFrame:
    """Every row of every file as cells, headers included, with the file's path and time."""
    names = [f"c{i}" for i in range(widest)]
    schema = ", ".join(f"{n} string" for n in names)
    files = (spark.read.schema(schema).options(**TEXT_OPTIONS, recursiveFileLookup="true",
                                               pathGlobFilter="*.{csv,csv.gz}").csv(path))
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("received_at"), *names)


def file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], pa.RecordBatch, int]]:
    """The files of a task in pieces, as (headers, rows, rows before); a file's first row is its headers."""
    path, header, before = None, [], 0
    for batch in batches:
        paths = batch["path"].dictionary_encode()
        codes = paths.indices.to_pylist()
        starts = [i for i, c in enumerate(codes) if i == 0 or c != codes[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(codes)]):
            if batch["path"][start].as_py() != path:
                path, before = batch["path"][start].as_py(), 0
                header = [batch[i][start].as_py() for i in range(2, batch.num_columns)]
                while header and header[-1] is None:
                    header.pop()
                yield header, batch.slice(start, 1), -1
                start += 1
            if start < end:
                yield header, batch.slice(start, end - start), before
                before += end - start


def file_headers(spark: SparkSession, path: str, widest: int = 100) -> list[tuple[str, list[str]]]:
    """Path and headers of every ``*.csv`` or ``*.csv.gz`` file below ``path``, read in tasks by one job."""
    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, rows, before in file_parts(batches):
            if before < 0:
                yield pa.RecordBatch.from_arrays([rows["path"], pa.array([header], pa.list_(pa.string()))],
                                                 ["path", "header"])

    found = raw_rows(spark, path, widest).mapInArrow(headers, "path string, header array<string>")
    return sorted((unquote(r.path), [name or "" for name in r.header]) for r in found.collect())


def column_positions(header: list[str | None]) -> dict[str, int]:
    """Where each manifest column stands in a file, by its spreadsheet header or its own name."""
    found: dict[str, int] = {}
    for i, name in enumerate(header):
        found.setdefault(schemas.MANIFEST_HEADERS.get((name or "").strip("\ufeff"), name), i)
    return {c: found[c] for c in schemas.MANIFEST_TEXT_COLUMNS if c in found}


def scan_exports(spark: SparkSession, path: str, widest: int = 100) -> DataFrame:
    """All lines of the exports below ``path`` (``*.csv``, ``*.csv.gz``) as manifest lines.

    The shipment is that of :func:`shipment_of`, ``line_no`` the position in the
    file from 1, and ``received_at`` the time the file was last written.  Cells are
    text as exported; empty ones are NULL.  Further columns are ignored.  Files that
    lack a header are left out; :func:`check_exports` lists them with the reason.
    Headers must stand in the first ``widest`` columns.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, rows, before in file_parts(batches):
            at = column_positions(header)
            if before < 0 or len(at) < len(schemas.MANIFEST_TEXT_COLUMNS):
                continue
            shipment = shipment_of(rows["path"][0].as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([shipment] * len(rows)), pa.array(range(before + 1, before + 1 + len(rows)), pa.int64()),
                 *[rows[at[c] + 2] for c in schemas.MANIFEST_TEXT_COLUMNS], rows["received_at"]],
                schemas.MANIFEST_COLUMNS)

    found = raw_rows(spark, path, widest).mapInArrow(lines, LINES)
    return found.select(*[F.nullif(c, F.lit("")).alias(c) if c in schemas.MANIFEST_TEXT_COLUMNS else F.col(c)
                          for c in schemas.MANIFEST_COLUMNS])


def check_exports(spark: SparkSession, path: str, widest: int = 100) -> DataFrame:
    """One row per export: its lines, the headers it lacks, and further ones.

    ``accepted`` is true for files that :func:`scan_exports` loads.  The files are
    read in tasks; none passes through the Spark driver.
    """
    headers = {column: name for name, column in schemas.MANIFEST_HEADERS.items()}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, rows, before in file_parts(batches):
            at = column_positions(header)
            missing = sorted(headers[c] for c in schemas.MANIFEST_TEXT_COLUMNS if c not in at)
            further = sorted(name or "" for i, name in enumerate(header) if i not in at.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows["path"][0].as_py()]), pa.array([shipment_of(rows["path"][0].as_py())]),
                 pa.array([0 if before < 0 else len(rows)], pa.int64()),
                 pa.array([missing], pa.list_(pa.string())), pa.array([further], pa.list_(pa.string()))],
                ["path", "shipment_id", "rows", "missing_headers", "further_headers"])

    kinds = "path string, shipment_id string, rows long, missing_headers array<string>, further_headers array<string>"
    return (raw_rows(spark, path, widest).mapInArrow(report, kinds)
            .groupBy("path", "shipment_id", "missing_headers", "further_headers").agg(F.sum("rows").alias("rows"))
            .select("path", "shipment_id", "rows", "missing_headers", "further_headers",
                    (F.size("missing_headers") == 0).alias("accepted")))


def write_exports(lines: DataFrame, path: str) -> None:
    """Write manifest lines as one export per shipment, in ``line_no`` order, under the spreadsheet headers.

    The files are compressed: as plain text they are several times larger than the manifest.
    """
    names = {column: name for name, column in schemas.MANIFEST_HEADERS.items()}
    kept = [F.col(c).alias(names.get(c, c)) for c in lines.columns if c not in ("line_no", "received_at")]
    (lines.repartition("shipment_id").sortWithinPartitions("shipment_id", "line_no").select(*kept)
     .write.partitionBy("shipment_id").options(**TEXT_OPTIONS, quoteAll="true", header="true", compression="gzip").csv(path))
