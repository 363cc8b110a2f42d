"""Web archives: write captures as WARC records, and assemble transactions from them.

A capture is up to three kinds of records: the request, the response (or a
revisit, when the payload is already archived) and metadata.  They name each
other in ``WARC-Concurrent-To``.  Each record is a gzip member of its own, as
archive tools expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoposts.llm.part_files import read_parts, write_parts
from geoposts.llm.words import slices
from geoposts.operators.ranking import materialize

# Records that hold or stand for what was fetched; the others describe them.
CAPTURED = ("response", "revisit", "resource", "conversion")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)
_CHUNK = 1 << 20
_HOST_AND_PATH = re.compile(r"https?://([^/?#]*)([^#]*)", re.DOTALL)


def record_id(kind: str, key: object) -> str:
    """The same id for the same capture on every run."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{kind} {key}'.encode()).digest())}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(kind: str, own_id: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", own_id), *headers, ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_captures(
    pages: DataFrame,
    folder: str,
    date: str = "2024-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
) -> list[dict]:
    """Write request, response or revisit, and metadata records of every page to ``folder``.

    Of pages whose payloads are equal and have ``least_bytes`` or more, that
    with the smallest id is the response and the others revisit it.  A null
    page has an empty payload, a null address becomes ``urn:capture:<id>``.
    Ids should be unique: of pages that share one, null included, reading
    gives a single capture.  An empty table gives an empty list of files.
    """
    held = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html"))
    firsts = (
        held.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Payloads are compressed before they move to their digests, since they are most of the data.
    id_type = held.schema["id"].dataType.simpleString()
    packed = held.mapInArrow(_pack_payloads, f"id {id_type}, url string, digest string, payload binary")
    placed = packed.join(firsts, "digest", "left").select(
        "id", "url", "payload", F.when(F.col("first_id") != F.col("id"), F.col("first_id")).alias("first_id")
    )

    def write(batches: Iterator[pa.RecordBatch], out: BinaryIO) -> dict[str, int]:
        records = 0
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number].as_py() for name in batch.schema.names}
                for record in _capture(row["id"], row["url"], zlib.decompress(row["payload"]), row["first_id"], date):
                    out.write(gzip.compress(record, 1, mtime=0))
                    records += 1
        return {"n_records": records}

    return write_parts(placed, folder, ".warc.gz", write)


def _pack_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(iter([batch]), "html"):
            payloads = [zlib.compress(html.as_py().encode(), 1) for html in part.column("html")]
            columns = [*(part.column(name) for name in ("id", "url", "digest")), pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "digest", "payload"])


def _capture(key: object, url: str | None, payload: bytes, first: object, date: str) -> Iterator[bytes]:
    url = "".join(f"%{ord(c):02X}" if c <= " " else c for c in url) if url else f"urn:capture:{key}"
    # Addresses come from crawled pages and may be malformed, so they are only cut, not checked.
    found = _HOST_AND_PATH.match(url)
    host, path = (found[1], found[2] if found[2].startswith("/") else f"/{found[2]}") if found else ("", url)
    shared = [("WARC-Target-URI", url), ("WARC-Date", date)]
    own = record_id("response", key)
    http = [("Content-Type", "application/http")]
    request = f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield format_record("request", record_id("request", key), [*shared, *http, ("WARC-Concurrent-To", own)], request)
    shown = [*shared, *http, ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if first is None:
        yield format_record("response", own, shown, head.encode() + payload)
    else:
        refers = [("WARC-Refers-To", record_id("response", first)), ("WARC-Profile", REVISIT_PROFILE)]
        yield format_record("revisit", own, [*shown, *refers], head.encode())
    about = [*shared, ("Content-Type", "application/warc-fields"), ("WARC-Concurrent-To", own)]
    fields = f"capture: {key}\r\n" + (f"revisited: {first}\r\n" if first is not None else "")
    yield format_record("metadata", record_id("metadata", key), about, fields.encode())


class _Unzipped:
    """Lines and runs of bytes of a gzip file of many members, or of a plain file."""

    def __init__(self, held: pa.NativeFile, zipped: bool):
        self._file, self._zipped, self._data, self._at = held, zipped, b"", 0
        self._member = zlib.decompressobj(31)

    def _more(self) -> bool:
        if not self._zipped:
            fresh = self._file.read(_CHUNK)
        else:
            fresh = b""
            while not fresh:
                raw = self._member.unused_data if self._member.eof else b""
                if self._member.eof:
                    self._member = zlib.decompressobj(31)
                raw = raw or self._file.read(_CHUNK)
                if not raw:
                    return False
                fresh = self._member.decompress(raw)
        self._data, self._at = self._data[self._at :] + fresh, 0
        return bool(fresh)

    def line(self) -> bytes:
        """The next line with its end; empty at the end of the file."""
        while (end := self._data.find(b"\n", self._at)) < 0:
            if not self._more():
                end = len(self._data) - 1
                break
        found, self._at = self._data[self._at : end + 1], end + 1
        return found

    def take(self, size: int) -> bytes:
        parts = []
        while size:
            if self._at == len(self._data) and not self._more():
                raise EOFError("the archive ends within a record")
            parts.append(self._data[self._at : self._at + size])
            self._at += len(parts[-1])
            size -= len(parts[-1])
        return b"".join(parts)


def parse_records(held: pa.NativeFile, zipped: bool = True) -> Iterator[dict]:
    """Records of one archive file, in ``RECORD_SCHEMA``."""
    source = _Unzipped(held, zipped)
    while line := source.line():
        if not line.startswith(b"WARC/"):
            continue
        headers: list[tuple[str, str]] = []
        while (line := source.line().strip()) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.append((name.strip().lower(), value.strip()))
        named = dict(headers)
        block = source.take(int(named["content-length"]))
        yield _record(headers, named, block)


def _record(headers: list[tuple[str, str]], named: dict[str, str], block: bytes) -> dict:
    kind, media, fields = named.get("warc-type"), named.get("content-type", ""), {}
    payload = block
    if media.startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        fields = _fields(head.partition(b"\r\n")[2])
    elif media.startswith("application/warc-fields"):
        fields = _fields(block)
    digest, size = named.get("warc-payload-digest"), len(payload)
    if kind == "revisit":
        payload, size = None, int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
    elif kind in CAPTURED:
        digest = payload_digest(payload)
    return {
        "record_id": named.get("warc-record-id"),
        "record_type": kind,
        "concurrent_to": [v for k, v in headers if k == "warc-concurrent-to"],
        "refers_to": named.get("warc-refers-to"),
        "target_uri": named.get("warc-target-uri"),
        "payload_digest": digest.rpartition(":")[2] if digest else None,
        "payload_bytes": size,
        "fields": list(fields.items()),
        "payload": payload,
    }


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines() if line)
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``; ``payloads=False`` leaves that column null.

    Size and digest of a response are taken from its payload, those of a
    revisit from its headers.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read(system: fs.FileSystem, path: str, _: dict) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        with system.open_input_stream(path, compression=None) as held:
            for row in parse_records(held):
                if not payloads:
                    row["payload"] = None
                rows.append(row)
                size += 1000 + len(row["payload"] or b"")
                if size > 8 * _CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return read_parts(spark, folder, read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, captured, request, metadata``.

    ``captured`` is the response, revisit or resource and ``request`` the
    request, each as a struct of the record's columns; ``metadata`` is a list,
    since a capture may have several such records.  The id in
    ``WARC-Concurrent-To`` may stand on either side, and a record may name the
    request instead of the response.  Records that lead to no response form
    captures of their own, with a null ``captured``.  Copies of a record count
    once.
    """
    ids = materialize(records.select("record_id", "record_type", "concurrent_to"))
    named = ids.select("record_id", F.explode("concurrent_to").alias("other")).distinct()
    links = named.unionByName(named.select(F.col("other").alias("record_id"), F.col("record_id").alias("other")))
    captured = ids.where(F.col("record_type").isin(*CAPTURED)).select("record_id").distinct()
    direct = (
        links.join(captured.withColumnRenamed("record_id", "other"), "other", "left_semi")
        .join(captured, "record_id", "left_anti")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    direct = materialize(direct)
    through = (
        links.join(captured, "record_id", "left_anti")
        .join(direct.select("record_id"), "record_id", "left_anti")
        .join(direct.withColumnRenamed("record_id", "other"), "other")
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    places = direct.unionByName(through)
    columns = F.struct(*[F.col(c) for c in records.columns])
    placed = records.join(places, "record_id", "left").select(
        F.coalesce("capture_id", "record_id").alias("capture_id"), "record_type", columns.alias("record")
    )
    return placed.groupBy("capture_id").agg(
        _first(F.col("record_type").isin(*CAPTURED)).alias("captured"),
        _first(F.col("record_type") == "request").alias("request"),
        F.collect_list(F.when(~F.col("record_type").isin(*CAPTURED, "request"), F.col("record"))).alias("metadata"),
    )


def _first(chosen: Column) -> Column:
    return F.first(F.when(chosen, F.col("record")), ignorenulls=True)
