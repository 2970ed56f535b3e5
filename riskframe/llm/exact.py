"""Exact duplicates: a stream that remembers every text it has ever seen.

Texts are equal when they are identical without ASCII white space. New files of
a table are read as a stream, and a state store on disk keeps, for each digest
and for ever, the number of texts, the row that stays and where its content
lies (file and row). Copies are counted before they are shuffled, so no task
gets the rows of a much copied text. Every row whose digest is taken is then
compared byte for byte with the content of the row that stays.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text import runs
from riskframe.session import checkpoint_dir, stream_path

WHITE_SPACE = b" \t\n\v\f\r"
# Keeps the state on disk, without space set aside for each store, and with one bound on the memory of all stores of an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
BYTES_PER_BATCH = 64 << 30


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _digests(rows: DataFrame, doc_id: str, text: str, digest: Callable[[bytes], bytes], content: bool) -> DataFrame:
    """doc_id, file, row, n_chars, digest and, with ``content``, the text without white space."""
    rows = rows.select(F.col(doc_id).alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            texts = pc.fill_null(run.column("text"), "")
            plain = [t.as_buffer().to_pybytes().translate(None, WHITE_SPACE) for t in texts]
            columns = {c: run.column(c) for c in ("doc_id", "file", "row")}
            columns |= {"n_chars": pc.utf8_length(texts), "digest": pa.array([digest(t) for t in plain], pa.binary())}
            yield pa.RecordBatch.from_pydict(columns | ({"content": pa.array(plain, pa.binary())} if content else {}))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, file string, row long, n_chars int, digest binary" + ", content binary" * content)


def remember_texts(spark: SparkSession, path: str, state: str, doc_id: str = "doc_id", text: str = "text",
                   digest: Callable[[bytes], bytes] = sha256, bytes_per_batch: int = BYTES_PER_BATCH) -> None:
    """Take all files of the Parquet table ``path`` that ``state`` has not seen yet into the state.

    ``state`` is a folder in shared storage. After a stop, the next call goes on
    where the last complete batch ended.
    """
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(stream_path(path))
    # The longest text first, then the smallest id; rows without an id come last. Place decides between repeated rows.
    order = F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "row")
    seen = _digests(stream, doc_id, text, digest, False).groupBy("digest").agg(F.count("*"), F.min(order))
    with _settings(spark, STATE_SETTINGS):
        query = seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(availableNow=True).start()
        query.awaitTermination()


def remembered_texts(spark: SparkSession, state: str) -> DataFrame:
    """digest, group_size and the id and place of the row that stays, for each different digest in the state."""
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.count").alias("group_size"), F.col("value.min.doc_id").alias("keep_id"),
        F.col("value.min.file").alias("keep_file"), F.col("value.min.row").alias("keep_row"))


def exact_duplicates(spark: SparkSession, path: str, doc_id: str = "doc_id", text: str = "text", state: str | None = None,
                     digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept, digest for each row of the Parquet table ``path``.

    Of equal texts the longest original stays, then the one with the smallest
    id. Null texts count as empty, and empty texts are equal. Exactly one of
    repeated rows stays. Rows without an id take part and come last. An empty
    table gives no rows. Other columns are not read. Different texts with the
    same digest are told apart.
    """
    work = f"{checkpoint_dir(spark).rstrip('/')}/exact-{uuid.uuid4().hex}"
    state = state or f"{work}/state"
    remember_texts(spark, path, state, doc_id, text, digest)
    texts = _digests(spark.read.parquet(stream_path(path)), doc_id, text, digest, True)
    kept = (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    # Only texts of repeated digests have to be compared.
    texts.join(remembered_texts(spark, state), "digest").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "n_chars", "file", "row", "digest",
        F.when(F.col("group_size") > 1, F.col("content")).alias("content")).write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    copies = members.where("group_size > 1")
    stays = copies.where("kept").select("digest", F.col("content").alias("keep_content"))
    # Stored before the digests are made distinct: a join that ends a stage can have the rows of a frequent digest split.
    mixed = copies.where("not kept").join(stays, "digest").where("content != keep_content").select("digest").checkpoint().distinct()
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    if mixed.isEmpty():
        return members.select(*columns)
    return members.join(mixed, "digest", "left_anti").select(*columns).union(_by_content(members.join(mixed, "digest", "left_semi")).select(*columns))


def _by_content(members: DataFrame) -> DataFrame:
    """The same decisions for texts that share a digest without being equal, grouped by the texts themselves."""
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("file").alias("file"), F.col("row").alias("row"))
    groups = members.groupBy("content").agg(F.count("*").alias("group_size"), F.min(order).alias("keep"))
    return members.drop("keep_id", "group_size", "kept").join(groups, "content").withColumns({
        "keep_id": F.col("keep.doc_id"), "kept": (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))})
