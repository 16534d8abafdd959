"""Read and write web archives (WARC) as a Spark data source.

``spark.read.format("warc")`` plans a partition per file.  Conditions on record
types and headers are pushed down: the reader parses a record's headers first
and skips the payload of records that they rule out, and of all records if the
schema that it is given has no ``payload``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import urllib.parse
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from claimrecon.llm.staging import stage_path

COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
}
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 16_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """One compressed record.  A revisit holds only the HTTP header, which still tells the payload's length."""
    payload = row["payload"] or b""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["target_uri"]:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: urllib.parse.quote(m[0]), row["target_uri"])
    if row["refers_to"]:
        headers |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceWriter):
    """A file per task, which appears under its name only when the whole job has succeeded."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, rows: Iterator) -> _Written:
        first = next(rows, None)
        if first is None:
            return _Written(None)
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            out.write(_record(first.asDict(), self.date))
            for row in rows:
                out.write(_record(row.asDict(), self.date))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        for name in (m.name for m in messages if m and m.name):
            system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, folder = open_folder(self.path)
        for name in (m.name for m in messages if m and m.name):
            system.delete_file(f"{folder}/_{name}")


@dataclass
class _File(InputPartition):
    path: str


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    if isinstance(stream, gzip.GzipFile):
        while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
            size -= got
    else:
        stream.seek(size, io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((type(f).__name__, f.attribute[0], f.value))
            else:
                yield f

    def partitions(self) -> list[_File]:
        system, folder = open_folder(self.path)
        files = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        names = sorted(f.path for f in files if f.is_file and not f.base_name.startswith(("_", ".")))
        return [_File(n) for n in names] or [_File("")]

    def _wanted(self, row: dict) -> bool:
        def holds(kind: str, column: str, value) -> bool:
            own = row[column]
            if own is None:
                return False
            return own == value if kind == "EqualTo" else own in value if kind == "In" else own.startswith(value)

        return all(holds(*test) for test in self.tests)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _headers(stream)
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            for column in ("record_id", "refers_to"):
                row[column] = row[column] and row[column].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            left = int(headers.get("content-length", 0))
            if not self._wanted(row):
                _skip(stream, left)
                continue
            if headers.get("content-type", "").startswith("application/http"):
                before = stream.tell()
                stream.readline()
                row["payload_bytes"] = int(_headers(stream).get("content-length", 0))
                left -= stream.tell() - before
            else:
                row["payload_bytes"] = left
            if "payload" in self.columns and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
                if row["payload_digest"] and digest_of(row["payload"]) != row["payload_digest"]:
                    raise ValueError(f"the payload of {row['record_id']} differs from its digest")
            else:
                _skip(stream, left)
            yield row

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(c, kinds[COLUMNS[c]]) for c in self.columns])
        system, _ = open_folder(self.path)
        raw = io.BufferedReader(system.open_input_file(partition.path), 1 << 20)
        rows, held = [], 0
        with gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw as stream:
            for row in self._records(stream):
                rows.append({c: row.get(c) for c in self.columns})
                held += len(row.get("payload") or b"")
                if len(rows) >= ROWS_AT_ONCE or held >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class WarcDataSource(DataSource):
    """Archives in the folder ``path``; a written record's date comes from the option ``date``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in COLUMNS.items())

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write to a new folder or append")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let it push conditions down."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records ``record_id, target_uri, refers_to, payload`` of ``pages`` (``page_id, url, html``).

    Of pages with the same payload of at least ``least_bytes``, the one with
    the smallest ``page_id`` is a response and the others refer to it.  Null
    html is an empty payload.  Pages without ``page_id`` are left out; rows that
    repeat one are written as often as they come.
    """
    known = pages.where("page_id is not null").select(
        "page_id", F.col("url").alias("target_uri"), F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    digests = known.select("page_id", "digest", F.octet_length("payload").alias("size"))
    firsts = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    # Payloads only ever travel by page_id and digest, so a common payload makes no task larger.
    repeats = digests.join(firsts, "digest").where("first < page_id").select("page_id", "digest", "first").distinct()

    def name(column: str):
        return F.concat(F.lit("urn:page:"), F.col(column))

    return known.join(repeats, ["page_id", "digest"], "left").select(
        name("page_id").alias("record_id"), "target_uri", name("first").alias("refers_to"), "payload"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, then read the archives back."""
    register(spark)
    path = stage_path(spark, "archives")
    with_revisits(spark.read.parquet(f"{folder}/pages.parquet")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        F.octet_length("payload").alias("stored_bytes"),
    )
