"""WARC archives as a Spark data source, and archiving pages without repeating payloads.

Reading plans one partition per archive file.  The header of a record is parsed
first; conditions on its type and other header fields are pushed down, and the
payload of a record that fails them, or that the query doesn't ask for, is skipped
without being decoded.  Writing makes one file per task, each record compressed on its own, and
lists the files of the tasks that counted in a manifest, so what a lost executor
left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_bytes": "warc-payload-length"}
MANIFEST = "_archives.json"
BATCH_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; a path without a scheme is local or a shared mount."""
    store, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return store, inner.rstrip("/")


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.columns, self.schema, self.path = schema.names, schema, options["path"]
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and name != "payload_bytes" and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.tests.append((name, type(f).__name__, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, path = open_store(self.path)
        if store.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{path}/{MANIFEST}") as f:
                return [ArchiveFile(f"{path}/{name}") for name in json.loads(f.read())]
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path))
        return [ArchiveFile(x.path) for x in found if x.path.endswith((".warc", ".warc.gz"))]

    def wanted(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name].startswith(values[0]) if kind == "StringStartsWith" else row[name] in values)
                   for name, kind, values in self.tests)

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None or not getattr(partition, "path", None):
            return
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, rows, size = to_arrow_schema(self.schema), [], 0
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as raw:
            for row in read_records(raw, partition.path.endswith(".gz"), self.wanted, "payload" in self.columns):
                rows.append({c: row.get(c) for c in self.columns})
                size += 200 + len(row.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(raw: io.IOBase, compressed: bool, wanted: callable, payloads: bool) -> Iterator[dict]:
    """Header fields, and on demand the payload, of the records that pass ``wanted``."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) if compressed else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        header = _fields(stream)
        row = {name: header.get(key) for name, key in HEADERS.items()}
        length = int(header.get("content-length", 0))
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        if not wanted(row):
            _skip(stream, length, compressed)
            continue
        if header.get("content-type", "").startswith("application/http") and (payloads or row["payload_bytes"] is None):
            block = stream.read(length)
            length, body = 0, block.partition(b"\r\n\r\n")[2]
        elif payloads:
            length, body = 0, stream.read(length)
        else:
            body = None
            row["payload_bytes"] = length if row["payload_bytes"] is None else row["payload_bytes"]
        _skip(stream, length, compressed)
        if row["payload_bytes"] is None:
            row["payload_bytes"] = len(body)
        if payloads and row["record_type"] != "revisit":
            row["payload"] = body
        yield row


def _fields(stream: io.IOBase) -> dict[str, str]:
    out: dict[str, str] = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _skip(stream: io.IOBase, length: int, compressed: bool) -> None:
    if not compressed:
        stream.seek(length, io.SEEK_CUR)
        return
    while length > 0 and (got := len(stream.read(min(length, 1 << 16)))):
        length -= got


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of (record_id, record_type, target_uri, refers_to, payload)."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_store(self.path)
        store.create_dir(path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record_bytes(row, self.date))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{MANIFEST}") as f:
            f.write(json.dumps(sorted(m.name for m in messages if m and m.name)).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        for m in messages:
            if m and m.name:
                store.delete_file(f"{path}/{m.name}")


def record_bytes(row: dict, date: str) -> bytes:
    """One record, compressed on its own.  A revisit states its payload's size and digest but leaves it out."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": date,
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": row["refers_to"]}
    # A line break in a value would end the field.
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; writing takes the columns of ``archive_records``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of an archive folder or file; payloads are decoded only if ``columns`` has them."""
    register(spark)
    reader = spark.read.format("warc")
    if columns:
        kinds = dict(x.split() for x in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {kinds[c]}" for c in columns))
    return reader.load(path)


def archive_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                    least_bytes: int = 0, broadcast_rows: int = 200_000) -> DataFrame:
    """Rows for the archive writer: equal payloads are stored once, others point to them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    ``key`` is the response and the others revisit it.  A null page is an empty payload;
    pages with a null key are responses.  Only payloads that occur twice need a lookup; while they are
    few it is sent to all tasks and the pages themselves are never shuffled.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("string").alias("__id"), F.col(key).alias("__key"), F.col(url).cast("string").alias("target_uri"),
                        payload.alias("payload")).withColumn("__sha", F.sha2("payload", 256))
    shared = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("__sha")
              .agg(F.max("__key").alias("__keep"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    few = shared.limit(broadcast_rows + 1).count() <= broadcast_rows
    joined = rows.join(F.broadcast(shared) if few else shared, "__sha", "left")
    revisit = F.coalesce(F.col("__keep") != F.col("__key"), F.lit(False))

    def urn(column: str):
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    return joined.select(F.coalesce(urn("__id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
                         F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
                         F.when(revisit, urn("__keep")).alias("refers_to"), "payload")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the rows of ``archive_records`` to a new folder."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)
