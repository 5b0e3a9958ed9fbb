"""Web archives with one gzip member per record and an offset index.

An archive that is one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, writes every record as a gzip member of its
own, and lists the members' offsets in a sidecar file, so that any record can be read alone.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearway.session import materialize

#: Bytes read at a time.
READ = 1 << 20
GZIP = 31
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, record_type string, record_id string, target_uri string"


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location that driver and executors share."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def header_value(text: str | None) -> str:
    """A value that fits on one header line."""
    return "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in text or "")


def record_bytes(fields: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    stream = zlib.decompressobj(GZIP)
    while data := source.read(READ):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(GZIP)


def records_of(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of every record of an archive's content, one at a time."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (head := held.find(b"\r\n\r\n")) >= 0:
            fields = parse_fields(bytes(held[:head]))
            size = head + 4 + int(fields["content-length"]) + 4
            if len(held) < size:
                break
            yield fields, bytes(held[:size])
            del held[:size]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def parse_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def mark_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Add payload, payload_digest and refers_to to pages (page_id, url, html).

    Of pages with equal payloads of at least ``least`` bytes the smallest page_id is stored and the
    others refer to it; shorter payloads are always stored.  A null html is an
    empty payload, and pages without an id are always stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("payload_digest", F.sha2(F.encode("payload", "utf-8"), 256))
    first = materialize(rows.where(F.octet_length("payload") >= least)
                        .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "equal-payloads")
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages from ``mark_revisits`` as archives, one gzip stream per partition.

    Returns the files written.  Each attempt of a task writes a file of its own and only
    files of finished tasks are returned, so a lost executor leaves no gap or repeat.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        store.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        stream, empty = zlib.compressobj(1, zlib.DEFLATED, GZIP), True
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, digest, first in zip(*batch.columns):
                    empty = False
                    body, revisit = payload.as_buffer().to_pybytes(), first.is_valid
                    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            f"Content-Length: {len(body)}\r\n\r\n").encode()
                    fields = {
                        "WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": f"<urn:page:{page.as_py() if page.is_valid else ''}>",
                        "WARC-Date": date, "WARC-Target-URI": header_value(url.as_py()),
                        "WARC-Payload-Digest": f"sha256:{digest}",
                        "WARC-Refers-To": f"<urn:page:{first}>" if revisit else "",
                        "WARC-Profile": SAME_PAYLOAD if revisit else "",
                        "Content-Type": "application/http; msgtype=response"}
                    out.write(stream.compress(record_bytes(fields, http if revisit else http + body)))
            out.write(stream.flush())
        if not empty:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["file"])

    columns = ["page_id", "url", "payload", "payload_digest", "refers_to"]
    return materialize(pages.select(*columns).mapInArrow(write, "file string"), "archives")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with one member per record, each with a sidecar index.

    ``files`` has the column ``file``.  Each file's stream is inflated once, from start to
    end, holding one record at a time.  The sidecar, named like the archive with
    '.index.jsonl' added, has a line of JSON per record.  Returns the same entries as rows.
    """
    names = INDEX.replace(",", "").split()[::2]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        store.create_dir(path)
        for source in (x.as_py() for batch in batches for x in batch.column(0)):
            name, offset, entries = f"{uuid.uuid4().hex}.warc.gz", 0, []
            there, at = store_of(source)
            with there.open_input_stream(at, compression=None) as data, \
                    store.open_output_stream(f"{path}/{name}", compression=None) as out:
                for fields, record in records_of(inflated(data)):
                    member = zlib.compress(record, 6, GZIP)
                    out.write(member)
                    entries.append((f"{folder}/{name}", offset, len(member), fields.get("warc-type"),
                                    fields.get("warc-record-id"), fields.get("warc-target-uri")))
                    offset += len(member)
            with store.open_output_stream(f"{path}/{name}.index.jsonl") as out:
                for entry in entries:
                    out.write(json.dumps(dict(zip(names[1:], entry[1:]))).encode() + b"\n")
            columns = zip(*entries) if entries else [[]] * len(names)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    # A given number, as adaptive execution would put the short rows of file names into one task.
    spread = files.select("file").repartition(max(files.count(), 1))
    return materialize(spread.mapInArrow(rewrite, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of an index, each by its own offset.

    Returns record_id, record_type, refers_to (a record id), target_uri,
    payload_bytes and payload_digest (SHA-256 in hexadecimal digits).  The digest of a response is
    computed from what the archive holds; that of a revisit is the one it states.
    """
    schema = ("record_id string, record_type string, refers_to string, target_uri string, "
              "payload_bytes long, payload_digest string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    store, path = store_of(file)
                    name, source = file, store.open_input_file(path)
                source.seek(offset)
                (fields, record), = records_of([zlib.decompress(source.read(length), GZIP)])
                block = record[record.index(b"\r\n\r\n") + 4:-4]
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if fields["warc-type"] == "revisit":
                    size = int(parse_fields(http)["content-length"])
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                             fields.get("warc-target-uri"), size, digest))
            kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             [x.split()[0] for x in schema.split(", ")])

    return index.select("file", "offset", "length").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages below ``folder`` and read every record back through the index."""
    written = write_archives(mark_revisits(pages), f"{folder}/streams")
    return read_records(normalise_archives(written, f"{folder}/records"))
