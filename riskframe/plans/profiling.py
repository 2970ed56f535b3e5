"""Exploratory profile of the raw transaction table, as stored.

Every job counts every stored row, repeated deliveries included, because the
profile describes the file as delivered. ``eda_report`` runs all parts, writes
each as a table and saves a cleaned copy of the transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.quantiles import long_values
from riskframe.operators import profile as pf
from riskframe.plans.transactions import raw_transactions
from riskframe.session import workspace
from riskframe.sources.transactions import NUMERIC_RAW_COLUMNS, clean_transactions, write_table

CATEGORY_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]
CORRELATION_COLUMNS = ["Amount", "Value", "PricingStrategy", "FraudResult"]
BOX_COLUMNS = ["Amount", "Value"]
# Value gets a fixed bin count; the other numeric columns get the automatic one.
FIXED_BINS = {"Value": 40}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.table_overview(raw_transactions(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.distinct_counts(raw_transactions(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_distinct_counts(raw_transactions(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_counts(raw_transactions(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.duplicate_count(raw_transactions(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.summary_stats(raw_transactions(spark, data_dir), NUMERIC_RAW_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    lv = long_values(raw_transactions(spark, data_dir), NUMERIC_RAW_COLUMNS)
    return pf.equal_width_histogram(lv, FIXED_BINS)


def signed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.signed_histogram(raw_transactions(spark, data_dir), "Amount", 100)


def _density_input(raw: DataFrame) -> DataFrame:
    lv = long_values(raw, NUMERIC_RAW_COLUMNS)
    amounts = lv.filter(F.col("column_name") == "Amount")
    signed = amounts.select(
        F.when(F.col("value") > 0, F.lit("Amount_positive"))
         .when(F.col("value") < 0, F.lit("Amount_negative")).alias("column_name"),
        "value").filter(F.col("column_name").isNotNull())
    return lv.unionByName(signed)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.density_curve(_density_input(raw_transactions(spark, data_dir)), 200)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.value_counts(raw_transactions(spark, data_dir), CATEGORY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.correlation_matrix(raw_transactions(spark, data_dir), CORRELATION_COLUMNS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.box_stats(long_values(raw_transactions(spark, data_dir), BOX_COLUMNS))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lv = long_values(raw_transactions(spark, data_dir), BOX_COLUMNS, keep=["TransactionId"])
    return pf.outlier_rows(lv, pf.box_stats(lv.drop("TransactionId")), "TransactionId")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_quartiles(long_values(raw_transactions(spark, data_dir), BOX_COLUMNS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.first_last_rows(raw_transactions(spark, data_dir), "TransactionId", 5)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every profile part, write each as a table under ``eda/``, save a
    cleaned copy of the transactions, and return (part, path, rows)."""
    parts = {
        "overview": table_overview, "distinct_counts": distinct_counts, "null_counts": null_counts,
        "duplicate_count": duplicate_count, "summary_stats": summary_stats, "histogram": histogram,
        "signed_histogram": signed_histogram, "density_curve": density_curve,
        "value_counts": value_counts, "correlation_matrix": correlation_matrix,
        "box_stats": box_stats, "outlier_rows": outlier_rows, "preview_rows": preview_rows,
    }
    written = []
    for name, job in parts.items():
        path = workspace(spark, "eda", name)
        write_table(job(spark, data_dir), path)
        written.append((name, path, spark.read.parquet(path).count()))
    clean_path = workspace(spark, "eda", "cleaned_transactions")
    write_table(clean_transactions(raw_transactions(spark, data_dir)), clean_path)
    written.append(("cleaned_transactions", clean_path, spark.read.parquet(clean_path).count()))
    return spark.createDataFrame(written, "part string, path string, rows bigint")
