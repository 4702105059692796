"""WARC archives as a Spark data source, and web pages written to them with each payload stored once.

``read_archives`` plans partitions of whole files. Spark hands down predicates on header columns; a
task parses a record's headers first and passes over its payload unless the record is wanted and the
payload is asked for. Compressed archives have one gzip member for each record; members written here
tell their length in the gzip header (extra field ``sl``), so that a reader can skip to the next one,
and those of other writers are inflated and thrown away.

Files are reached through pyarrow's file systems, so archives may lie in a local, shared or remote store.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from slipcast.session import fresh_dir

#: Columns that come from a record's headers, and the header that each of them holds.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "content_type": "content-type", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
#: Bytes of files in a partition, about, and of a read.
PARTITION_BYTES, CHUNK = 32 << 20, 1 << 20
_BREAK = b"\r\n\r\n"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI lies in, and the path there."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


class Window:
    """Bytes of a file from any place on, read in chunks."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def get(self, at: int, n: int) -> bytes:
        """``n`` bytes from ``at`` on, fewer at the end of the file."""
        if at < self.start or at + n > self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(n, CHUNK))
        return self.held[at - self.start : at - self.start + n]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class Record(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str] | None  # headers of an HTTP message in the block
    payload: bytes | None


class _Plain:
    """A record that is stored as it is."""

    def __init__(self, window: Window, at: int):
        self.window, self.at = window, at

    def first(self, n: int) -> bytes:
        return self.window.get(self.at, n)

    def next(self, length: int) -> int:
        return self.at + length


class _Member:
    """A record in a gzip member, inflated no further than it is asked for."""

    def __init__(self, window: Window, at: int):
        self.window, self.at, self.read, self.out, self.inflate = window, at, at, b"", zlib.decompressobj(31)
        head = window.get(at, 24)
        self.length = struct.unpack("<I", head[16:20])[0] if head[3:4] == b"\x04" and head[12:14] == b"sl" else None

    def first(self, n: int) -> bytes:
        while len(self.out) < n and not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self._more()
            self.out += self.inflate.decompress(data, n - len(self.out))
        return self.out[:n]

    def _more(self) -> bytes:
        if not (data := self.window.get(self.read, CHUNK // 16)):
            raise ValueError(f"the gzip member at byte {self.at} has no end")
        self.read += len(data)
        return data

    def next(self, length: int) -> int:
        if self.length:
            return self.at + self.length
        while not self.inflate.eof:
            self.inflate.decompress(self.inflate.unconsumed_tail or self._more(), CHUNK)
        return self.read - len(self.inflate.unused_data)


def _until_break(record: _Plain | _Member, start: int) -> int:
    """Place after the empty line that ends the headers from ``start`` on."""
    n = start + 1024
    while (end := (data := record.first(n)).find(_BREAK, start)) < 0:
        if len(data) < n:
            raise ValueError(f"the record at byte {record.at} has no end of its headers")
        n *= 2
    return end + len(_BREAK)


def parse_records(file: pa.NativeFile, wanted=lambda fields: True, with_payload: bool = True) -> Iterator[Record]:
    """The records of an archive whose headers are ``wanted``; the blocks of the others are passed over."""
    window, at = Window(file), 0
    while at < window.size:
        record = _Member(window, at) if window.get(at, 2) == b"\x1f\x8b" else _Plain(window, at)
        if not (start := record.first(8)).startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {at}: {start!r}")
        head = _until_break(record, 0)
        fields = _fields(record.first(head))
        length = int(fields["content-length"])
        if wanted(fields):
            http, body = None, head
            if fields.get("content-type", "").startswith("application/http"):
                body = _until_break(record, head)
                http = _fields(record.first(body)[head:])
            yield Record(fields, http, record.first(head + length)[body:] if with_payload else None)
        at = record.next(head + length + len(_BREAK))


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(None)
        self.paths = paths


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over predicates on columns that headers hold."""
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {EqualTo: lambda f: (f.value,), In: lambda f: f.value, StringStartsWith: lambda f: f.value}.get(type(f), lambda f: None)(f)
                self.tests.append((HEADERS[f.attribute[0]], type(f).__name__, values))
            else:
                yield f

    def wanted(self, fields: dict[str, str]) -> bool:
        for header, kind, values in self.tests:
            value = fields.get(header)
            if value is None or (kind in ("EqualTo", "In") and value not in values) or (kind == "StringStartsWith" and not value.startswith(values)):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together. Names that start with a dot or an underscore are left out."""
        store, path = file_system(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else [f for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file and f.base_name[0] not in "._"]
        parts, held = [[]], 0
        for file in sorted(files, key=lambda f: f.path):
            if parts[-1] and held + file.size > PARTITION_BYTES:
                parts.append([])
                held = 0
            parts[-1].append(file.path)
            held += file.size
        return [Files(paths) for paths in parts]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = self.schema.names
        rows: list[list] = []
        held = 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, columns, strict=True)], names)

        for path in partition.paths:
            with store.open_input_file(path) as file:
                for fields, http, payload in parse_records(file, self.wanted, "payload" in names):
                    size = int((fields if http is None else http).get("content-length", len(payload or b"")))
                    rows.append([payload if n == "payload" else size if n == "payload_bytes" else fields.get(HEADERS[n]) for n in names])
                    held += len(payload or b"") + 500
                    if held > 8 * CHUNK:
                        yield batch()
                        rows, held = [], 0
        yield batch()


@dataclass
class Written(WriterCommitMessage):
    hidden: str
    final: str


def _member(content: bytes) -> bytes:
    """A gzip member that tells its own length and that of its content."""
    deflate = zlib.compressobj(6, wbits=-15)
    body = deflate.compress(content) + deflate.flush()
    extra = struct.pack("<2sHII", b"sl", 8, 24 + len(body) + 8, len(content) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def record_bytes(row: dict, date: str) -> bytes:
    """A record with an HTTP message: its length, and the payload unless the record refers to one that has it."""
    payload = row.get("payload") or b""
    size = len(payload) if row.get("payload_bytes") is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row.get('content_type') or 'text/html; charset=utf-8'}\r\nContent-Length: {size}\r\n\r\n".encode()
    named = {
        "WARC-Type": row.get("record_type") or "response", "WARC-Record-ID": row["record_id"], "WARC-Date": row.get("date") or date,
        "WARC-Target-URI": row.get("target_uri"), "WARC-Payload-Digest": row.get("payload_digest"), "WARC-Refers-To": row.get("refers_to"),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row.get("refers_to") else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", http, payload, _BREAK])


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; only when all tasks are done do the names become visible."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = file_system(self.path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        written = Written(f"{folder}/.{name}", f"{folder}/{name}")
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(written.hidden, compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(_member(record_bytes(batch.slice(i, 1).to_pylist()[0], self.date)))
        return written

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = file_system(self.path)
        for written in filter(None, messages):
            store.move(written.hidden, written.final)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = file_system(self.path)
        for written in filter(None, messages):
            store.delete_file(written.hidden)


class WarcSource(DataSource):
    """``format("warc")``: reads the columns of ``SCHEMA`` or those of them that a schema names, and writes such rows."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added; choose a new folder")
        return ArchiveWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives under ``path``. Without ``payload`` among the columns, no payload is decoded."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    kinds = dict(column.split(" ") for column in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {kinds[c]}" for c in columns or kinds)).load(path)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in base32, as archives write it."""
    # Forty bits at a time: ten hexadecimal digits are eight of base 32.
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html) to new archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest page_id is a
    response; the others are revisits, which refer to it and hold no payload. A null html is an empty
    payload and a null url leaves its header out. Rows that repeat a page_id are all written; those that
    repeat a response's page_id and payload are responses too, and so are equal pages that all lack a
    page_id. White space and control characters in a url are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select("*", F.octet_length("payload").cast("long").alias("size"), sha1_base32(F.col("payload")).alias("digest"))
    counts = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    # From the written table's size Spark tells whether it can be sent to the pages or has to be joined by a shuffle.
    folder = fresh_dir(spark, "payloads")
    counts.where("copies > 1").drop("copies").write.parquet(folder)
    joined = rows.join(spark.read.parquet(folder), "digest", "left")
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    unsafe = [chr(c) for c in (*range(33), 127)]
    uri = reduce(lambda c, x: F.replace(c, F.lit(x), F.lit(f"%{ord(x):02X}")), unsafe, F.col("url"))
    records = joined.select(
        name(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(F.col("url").rlike(r"[\x00-\x20\x7f]"), uri).otherwise(F.col("url")).alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.when(again, name(F.col("original"))).alias("refers_to"),
        F.col("size").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"),
    )
    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_of(record_id: Column) -> Column:
    """The page_id in the name of a record that ``archive_pages`` wrote, as text; null if it had none."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit(""))
