"""Structured Streaming scoring of requests as they land in a folder.

Requests arrive as Parquet files, in any order.
The stream decodes and scores them with the same column expressions as the
batch job, so the scored table equals the batch result once all input is
processed. Two append queries share the source: valid requests go to the
scores sink, invalid ones to the reject sink. Each sink has its own
checkpoint, so a stop and restart resumes from the committed progress with
neither loss nor repeats (file sinks commit each micro-batch exactly once).

A request delivered again, at any later time, is told by its request_id and not
scored twice. The state therefore holds one id for each request ever scored and
has no watermark, so that no request is dropped for lateness. For long-running
streams, set the session's state store provider to RocksDB, which keeps the ids
on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.functions.calendar import utc_date
from riskframe.operators.scoring import Scorecard
from riskframe.sources.requests import REQUEST_SCHEMA, decode_requests

SCORE_COLUMNS = ["request_id", "customer_ref", "received_at", "model_version", "score", "probability",
                 "prediction"]
REJECT_COLUMNS = ["request_id", "received_at", "customer_ref", "reject_reason"]


LATE_SECONDS = 3600
FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    """Where a scoring stream reads, writes and keeps its progress. ``landing`` is a folder, or a file as ``stream_path`` gives it."""

    landing: str
    scores: str
    rejects: str
    checkpoint: str


def request_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct requests read from Parquet files in ``landing`` as they appear."""
    src = (spark.readStream.schema(REQUEST_SCHEMA)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(landing))
    return src.dropDuplicates(["request_id"])


def _started(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_scoring(spark: SparkSession, card: Scorecard, paths: StreamPaths, available_now: bool = True,
                  max_files_per_trigger: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start the scores and rejects queries; ``available_now`` stops them once the landed files are done."""
    decoded = decode_requests(request_stream(spark, paths.landing, max_files_per_trigger))
    valid = decoded.filter(F.col("is_valid"))
    scores = card.apply(valid, ["request_id", "customer_ref", "received_at"]).select(*SCORE_COLUMNS)
    rejects = decoded.filter(~F.col("is_valid")).select(*REJECT_COLUMNS)

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append")
        return _started(w, f"{paths.checkpoint.rstrip('/')}/{name}", available_now).start(path)

    return [sink(scores, paths.scores, "scores"), sink(rejects, paths.rejects, "rejects")]


def start_counting(spark: SparkSession, card: Scorecard, landing: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Count the scored requests of each day of receipt, and those that were an hour or more on their way.

    The counts live in the query's state, where a request corrects the count of
    its own day however late it lands; read them with ``counts_by_day``.
    """
    late = F.coalesce(F.unix_micros("received_at") - F.unix_micros("sent_at") >= LATE_SECONDS * 1_000_000, F.lit(False))
    requests = request_stream(spark, landing, max_files_per_trigger).withColumn("is_late", late)
    valid = decode_requests(requests, keep=["received_at", "is_late"]).filter(F.col("is_valid"))
    scored = card.apply(valid, ["received_at", "is_late"]).withColumn("received_day", utc_date(F.col("received_at")))
    counts = scored.groupBy("received_day").agg(F.count("*"), F.sum(F.col("is_late").cast("long")))
    return _started(counts.writeStream.format("noop").outputMode("complete"), checkpoint, available_now).start()


def counts_by_day(spark: SparkSession, checkpoint: str) -> DataFrame:
    """received_day, n_scored, n_late after the last complete batch of a counting query."""
    return spark.read.format("statestore").load(checkpoint).select(
        "key.received_day", F.col("value.count").alias("n_scored"), F.col("value.sum").alias("n_late"))


def run_until_done(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
