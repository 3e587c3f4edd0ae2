"""Web archives (WARC) as a Spark data source, and an archive writer that
stores each distinct page once.

``spark.read.format("warc").load(folder)`` reads ``*.warc`` and ``*.warc.gz``
files, one partition per file.  Filters on ``record_type``, ``record_id``,
``target_uri`` and ``payload_digest`` are applied to a record's headers, before
its content is touched; the content of records that fail them, or of all
records if ``content`` is not asked for (option ``headersOnly``), is skipped
over without being kept or decoded.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In,
                                    InputPartition, WriterCommitMessage)

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes bigint, content binary")
# WARC header that holds each pushed-down column.
HEADERS = {"record_type": b"warc-type", "record_id": b"warc-record-id",
           "target_uri": b"warc-target-uri", "payload_digest": b"warc-payload-digest"}
FILE_BYTES = 64 << 20
SKIP_BYTES = 1 << 20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (
        fs.LocalFileSystem(), path)


def _headers(stream) -> dict[bytes, bytes]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def _text(headers: dict[bytes, bytes], name: bytes) -> str | None:
    value = headers.get(name)
    return None if value is None else value.decode("utf-8", "replace")


def records(stream, wanted: dict[str, set[str]], with_content: bool) -> Iterator[tuple]:
    """Records of one decompressed WARC stream whose headers have the wanted
    values, as rows of ``SCHEMA``."""
    while line := stream.readline():
        if not line.strip():
            continue  # the two empty lines that end a record
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = _headers(stream)
        length = int(headers[b"content-length"])
        passed = all(_text(headers, HEADERS[name]) in values for name, values in wanted.items())
        http: dict[bytes, bytes] = {}
        content = None
        if passed and headers.get(b"content-type", b"").startswith(b"application/http"):
            status = stream.readline()
            start = _Counter(stream, len(status))
            http = _headers(start)
            length -= start.read_bytes
        if passed and with_content:
            content = stream.read(length)
        else:
            while length > 0:
                length -= len(stream.read(min(length, SKIP_BYTES))) or length
        if passed:
            size = http.get(b"content-length")
            yield (*(_text(headers, name) for name in (
                b"warc-type", b"warc-record-id", b"warc-target-uri", b"warc-refers-to",
                b"warc-payload-digest")), None if size is None else int(size), content)


class _Counter:
    """Counts the bytes of the lines read through it."""

    def __init__(self, stream, read_bytes: int):
        self.stream, self.read_bytes = stream, read_bytes

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.read_bytes += len(line)
        return line


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_content = options.get("headersOnly", "false").lower() != "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        for condition in filters:
            name = condition.attribute[0] if hasattr(condition, "attribute") else None
            if name in HEADERS and isinstance(condition, (EqualTo, In)):
                values = {condition.value} if isinstance(condition, EqualTo) else {*condition.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        files, folder = _filesystem(self.path)
        return [ArchiveFile(f.path) for f in files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))
                and not f.base_name.startswith((".", "_"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # an archive without files
            return
        files, _ = _filesystem(self.path)
        with files.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.open(raw) if partition.path.endswith(".gz") else raw
            yield from records(_Buffered(stream), self.wanted, self.with_content)


class _Buffered:
    """Line and block reads over a stream that only has ``read``."""

    def __init__(self, stream):
        import io
        self.stream = stream if hasattr(stream, "peek") else io.BufferedReader(stream)

    def readline(self) -> bytes:
        return self.stream.readline()

    def read(self, size: int) -> bytes:
        return self.stream.read(size)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


def record_bytes(row) -> bytes:
    """One WARC record.  It carries the page's HTTP headers, so that a revisit,
    which stores no payload, still tells the payload's length."""
    payload = row.content or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row.payload_bytes}\r\n\r\n").encode()
    optional = {"WARC-Target-URI": row.target_uri, "WARC-Refers-To": row.refers_to,
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                if row.record_type == "revisit" else None}
    lines = [f"WARC-Type: {row.record_type}", f"WARC-Record-ID: {row.record_id}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: {row.payload_digest}",
             *[f"{name}: {' '.join(value.split())}" for name, value in optional.items() if value],
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http + payload + b"\r\n\r\n"


class WarcWriter(DataSourceWriter):
    """Writes rows of ``SCHEMA``, each record gzipped by itself.  Files get
    their final names when all tasks have succeeded, so a reader never sees the
    files of lost or repeated tasks."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator) -> WrittenFiles:
        files, folder = _filesystem(self.path)
        files.create_dir(folder, recursive=True)
        names: list[str] = []
        out, size = None, 0
        for row in iterator:
            if out is None or size >= FILE_BYTES:
                if out:
                    out.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out, size = files.open_output_stream(
                    posixpath.join(folder, "." + names[-1]), compression=None), 0
            record = gzip.compress(record_bytes(row), compresslevel=3, mtime=0)
            out.write(record)
            size += len(record)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages) -> None:
        files, folder = _filesystem(self.path)
        for name in [name for message in messages if message for name in message.names]:
            files.move(posixpath.join(folder, "." + name), posixpath.join(folder, name))

    def abort(self, messages) -> None:
        files, folder = _filesystem(self.path)
        for name in [name for message in messages if message for name in message.names]:
            files.delete_file(posixpath.join(folder, "." + name))


class WarcDataSource(DataSource):
    """The ``warc`` format for ``spark.read`` and ``DataFrame.write``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_rows(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Records (rows of ``SCHEMA``) for ``pages(page_id, url, html)``.

    Of pages with equal content of at least ``min_bytes`` bytes, the one with
    the largest page_id is stored and the others refer to it; smaller pages are
    all stored.  A null html is empty.  Pages without an id are always stored,
    under an id of their own."""
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("bigint").alias("page_id"),
                        pages["url"].alias("target_uri"), payload.alias("content"),
                        F.sha1(payload).alias("digest"),
                        F.length(payload).cast("bigint").alias("payload_bytes"))
    # Only contents that occur more than once are joined back.
    copies = (rows.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("first"))
              .where("kept != first").select("digest", "kept"))
    page_urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    refers = F.when(F.col("page_id") < F.col("kept"), F.col("kept"))
    return (rows.join(copies, "digest", "left").withColumn("refers", refers)
            .select(F.when(F.col("refers").isNull(), "response").otherwise("revisit")
                    .alias("record_type"),
                    F.coalesce(page_urn(F.col("page_id")),
                               F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))
                    .alias("record_id"),
                    "target_uri", page_urn(F.col("refers")).alias("refers_to"),
                    F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "payload_bytes",
                    F.when(F.col("refers").isNull(), F.col("content")).alias("content")))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write pages as gzipped WARC files into the folder ``path``."""
    register(pages.sparkSession)
    archive_rows(pages, min_bytes).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """What an archive says about each page: ``(page_id, payload_bytes,
    payload_digest, record_type, refers_to)``.  Length and digest of stored
    pages are worked out from their content, those of revisits are the ones
    their headers state."""
    register(spark)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    stored = F.col("record_type") == "response"
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("content").cast("bigint")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(stored, F.sha1("content")).otherwise(F.expr("substring(payload_digest, 6)"))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
