"""WARC archives as a Spark data source, read and written by the tasks.

Each file of an archive is a partition. The reader parses the headers of a record
first; conditions on the record type and on other header columns are pushed down
to it, and the content of records that they rule out is skipped: in a plain file
without reading it, in a compressed one after unpacking.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from riskframe.session import checkpoint_dir

# Columns of a record and the header fields that hold them.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Bytes"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
DATE = "2000-01-01T00:00:00Z"  # records of one input are equal at every run
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "_files-"  # begins the names of listings
BATCH_BYTES = 8 << 20
SMALL = 100


def record(row: dict) -> bytes:
    """One record of a row of ``SCHEMA``. A null payload is left out, as in a revisit."""
    block = b"" if row["payload"] is None else HTTP_HEAD + row["payload"]
    head = {HEADERS[c]: row[c] for c in HEADERS if row[c] is not None}
    head |= {"WARC-Date": DATE, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if row["record_type"] == "revisit":
        head["WARC-Profile"] = REVISIT_PROFILE
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """Rows of the records whose header columns have one of the ``wanted`` values; only their content is read."""
    fields = {v.lower(): k for k, v in HEADERS.items()}
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        row, size, http = dict.fromkeys(HEADERS), 0, False
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            if name in fields:
                row[fields[name]] = value
            elif name == "content-length":
                size = int(value)
            elif name == "content-type":
                http = value.startswith("application/http")
        if any(row[c] not in values for c, values in wanted.items()):
            stream.seek(size, 1)
            continue
        row["payload"] = None
        if payloads and size:
            block = stream.read(size)
            row["payload"] = block.partition(b"\r\n\r\n")[2] if http else block
        else:
            stream.seek(size, 1)
        yield row


@dataclass
class FilePart(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


def listings(store: fs.FileSystem, top: str) -> list[str]:
    """Names of the listings in a folder, one for each write."""
    return sorted(i.base_name for i in store.get_file_info(fs.FileSelector(top, allow_not_found=True)) if i.base_name.startswith(LISTING))


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads, self.wanted = folder, payloads, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equalities on header columns; Spark applies the rest."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values and f.attribute[0] in HEADERS:
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[FilePart]:
        """The files of a written archive by its listings, or else all WARC files of the folder."""
        store, top = fs.FileSystem.from_uri(self.folder)
        names = listings(store, top)
        if names:
            found, replaced = {}, set()
            for name in names:
                with store.open_input_stream(f"{top}/{name}") as f:
                    listing = json.loads(f.read())
                found[name] = listing["files"]
                replaced.update(listing["replaces"])
            files = [file for name in names if name not in replaced for file in found[name]]
        else:
            files = sorted(i.base_name for i in store.get_file_info(fs.FileSelector(top)) if i.base_name.endswith((".warc", ".warc.gz")))
        return [FilePart(name) for name in files] or [FilePart("")]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, top = fs.FileSystem.from_uri(self.folder)
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload", pa.binary())])
        with store.open_input_file(f"{top}/{partition.path}") as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
            rows, held = [], 0
            for row in records(stream, self.wanted, self.payloads):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file, with every record compressed by itself, under a name of its own.

    A listing of its files commits a write. One that overwrites an archive names the listings that no longer count; their files stay.
    """

    def __init__(self, folder: str, overwrite: bool):
        self.folder, self.overwrite = folder, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, top = fs.FileSystem.from_uri(self.folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in iterator:
                if batch.num_rows and out is None:
                    store.create_dir(top, recursive=True)
                    out = store.open_output_stream(f"{top}/{name}", compression=None)  # records are compressed one by one
                for row in batch.to_pylist():
                    out.write(gzip.compress(record(row), 1, mtime=0))
        finally:
            if out is not None:
                out.close()
        return Written(name if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, top = fs.FileSystem.from_uri(self.folder)
        store.create_dir(top, recursive=True)
        listing = {"files": [m.path for m in messages if m and m.path], "replaces": listings(store, top) if self.overwrite else []}
        with store.open_output_stream(f"{top}/{LISTING}{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps(listing).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, top = fs.FileSystem.from_uri(self.folder)
        for m in messages:
            if m and m.path:
                store.delete_file(f"{top}/{m.path}")


class WarcSource(DataSource):
    """Format ``warc``: a folder of WARC files. Option ``payloads`` false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let conditions reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame) -> DataFrame:
    """Rows of ``SCHEMA`` for pages with page_id, url and html.

    Of equal payloads of at least ``SMALL`` bytes that of the smallest page_id is a
    response and the others revisit it without a payload of their own; smaller ones
    are all responses. Null html is an empty payload; rows that repeat the smallest
    page_id are responses too.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    plain = pages.select(F.col("page_id").cast("long"), "url", body.alias("body"), F.sha2(body, 256).alias("digest"))
    first = (plain.where(F.octet_length("body") >= SMALL).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    return plain.join(first, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.coalesce(name("page_id"), F.lit("<urn:page:>")).alias("record_id"),
        F.col("url").alias("target_uri"), F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("body").cast("string").alias("payload_bytes"), F.when(~again, F.col("body")).alias("payload"))


def write_archive(pages: DataFrame, folder: str | None = None) -> str:
    """Write pages as an archive and return its folder; by default a new one in the checkpoint folder."""
    spark = pages.sparkSession
    register(spark)
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    archive_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of an archive with the columns of ``SCHEMA``."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)
