"""Jobs over the raw transaction table: parsing, ingestion and customer features.

Each job takes a session and the folder holding the tables
(``<folder>/payment_txns.parquet``) and returns a DataFrame; jobs that hand a
table on also write it under the session's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.calendar import time_reject_reason
from riskframe.operators import customer as cust
from riskframe.session import materialized, table_path, workspace
from riskframe.sources.csv_records import parse_records, read_record_texts
from riskframe.sources.transactions import (
    RAW_COLUMNS, RAW_TRANSACTION_SCHEMA, clean_transactions, quarantined_transactions, read_raw_transactions, write_table,
    with_parsed_time)

TXN_TABLE = "payment_txns"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_transactions(spark, table_path(data_dir, TXN_TABLE))


def usable_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean transactions with TransactionId and the given columns, by default all; those of a customer lie together."""
    together = "CustomerId" if not columns or "CustomerId" in columns else None
    return clean_transactions(raw_transactions(spark, data_dir), columns or RAW_COLUMNS, together)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed start time per distinct transaction, with a validity flag."""
    raw = raw_transactions(spark, data_dir).select("TransactionId", "TransactionStartTime")
    return (with_parsed_time(raw.dropDuplicates(["TransactionId"]))
            .select("TransactionId", F.col("TransactionStartTime").alias("raw_time"),
                    F.col("_parsed_time").alias("parsed_time"),
                    F.col("_parsed_time").isNotNull().alias("is_valid")))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions with the declared schema, quarantine rows with an
    unusable time, collapse repeated deliveries, and write the clean table and
    the quarantine table (a rerun replaces both). Returns the clean table as
    written."""
    raw = raw_transactions(spark, data_dir)
    clean_path = workspace(spark, "clean_transactions")
    write_table(clean_transactions(raw), clean_path)
    write_table(quarantined_transactions(raw), workspace(spark, "quarantined_transactions"))
    return spark.read.parquet(clean_path)


def ingest_transaction_files(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Build the clean transaction table from a headered CSV export, a file or a folder of files.

    Writes it and the table ``quarantined_records`` (TransactionId, record,
    reject_reason) with the text of each record that is malformed or has no
    usable time; a rerun replaces both. The files are parsed once. Set
    ``multi_line`` to False for large files without line breaks inside fields,
    so that Spark can split them.
    """
    parsed = with_parsed_time(parse_records(read_record_texts(spark, path, multi_line), RAW_TRANSACTION_SCHEMA))
    reason = F.coalesce("reject_reason", time_reject_reason(F.col("TransactionStartTime"), F.col("_parsed_time")))
    staged = workspace(spark, "parsed_records")
    write_table(parsed.withColumn("reject_reason", reason).withColumn(
        "record", F.when(F.col("reject_reason").isNotNull(), F.col("record"))).drop("_parsed_time"), staged)
    records, clean_path = spark.read.parquet(staged), workspace(spark, "clean_transactions_from_files")
    write_table(records.where("reject_reason IS NOT NULL").select("TransactionId", "record", "reject_reason"),
                workspace(spark, "quarantined_records"))
    write_table(clean_transactions(records.where("reject_reason IS NULL")), clean_path)
    return spark.read.parquet(clean_path)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.time_features(usable_transactions(spark, data_dir, "TransactionStartTime"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_spend(usable_transactions(
        spark, data_dir, "CustomerId", "Amount", "Value"))


def customer_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_diversity(usable_transactions(
        spark, data_dir, "CustomerId", "ProductId", "ProductCategory", "ChannelId"))


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_preferences(usable_transactions(
        spark, data_dir, "CustomerId", "ProviderId", "ChannelId", "TransactionStartTime", "PricingStrategy"))


def customer_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_fraud_count(usable_transactions(
        spark, data_dir, "CustomerId", "FraudResult"))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_recency(usable_transactions(
        spark, data_dir, "CustomerId", "TransactionStartTime"))


def customer_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_weekday(usable_transactions(
        spark, data_dir, "CustomerId", "TransactionStartTime"))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table of the raw transactions, written once per input state and reused."""
    return materialized(spark, "customers", [table_path(data_dir, TXN_TABLE)],
                        lambda: cust.customer_features(usable_transactions(spark, data_dir, *cust.INPUTS)))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the customer table; returns it as written."""
    return customer_table(spark, data_dir)
