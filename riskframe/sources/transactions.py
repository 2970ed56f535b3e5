"""Raw payment transactions: declared schema, reading, and clean ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.calendar import parse_utc_time, time_reject_reason
from riskframe.functions.gathering import place_of, shuffled_by

# The 16 columns of a raw transaction, in export order, with their types.
RAW_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
])

RAW_COLUMNS = [f.name for f in RAW_TRANSACTION_SCHEMA.fields]
NUMERIC_RAW_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]

CLEAN_TRANSACTION_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampType() if f.name == "TransactionStartTime" else f.dataType)
    for f in RAW_TRANSACTION_SCHEMA.fields])


def read_raw_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw transactions with the declared schema (no inference)."""
    return spark.read.schema(RAW_TRANSACTION_SCHEMA).parquet(path)


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``_parsed_time`` (UTC instant or null) next to the raw text time."""
    return raw.withColumn("_parsed_time", parse_utc_time(F.col("TransactionStartTime")))


def clean_transactions(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS, together: str | None = None) -> DataFrame:
    """Usable transactions: parseable time, one row per TransactionId.

    Only TransactionId and ``columns`` are read, shuffled and returned. With
    ``together``, one of the columns, rows that are equal in it come out in the
    same partition, so that grouping by it can combine them before it shuffles;
    values with very many rows are spread over all partitions.

    Repeated deliveries are identical rows, so any copy serves; the usable
    filter runs before the only shuffle, which copies share whatever its key.
    """
    parsed = with_parsed_time(raw).filter(F.col("_parsed_time").isNotNull())
    clean = parsed.withColumn("TransactionStartTime", F.col("_parsed_time")).select(
        *dict.fromkeys(["TransactionId", *columns]))
    # Rows equal in TransactionId are identical copies, so DISTINCT over any of their columns collapses them.
    # Few rows have copies, so they are moved first and compared where they meet.
    if together is None:
        return shuffled_by(clean, raw.count(), "TransactionId").distinct()
    place, rows = place_of(raw, together, "TransactionId")
    return shuffled_by(clean.withColumn("_place", place), rows, "_place").distinct().drop("_place")


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Unusable raw rows with their raw values and a reason."""
    parsed = with_parsed_time(raw)
    reason = time_reject_reason(F.col("TransactionStartTime"), F.col("_parsed_time"))
    return (parsed.withColumn("reject_reason", reason)
            .filter(F.col("reject_reason").isNotNull())
            .drop("_parsed_time"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table so that a rerun replaces it, never appends twice."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
