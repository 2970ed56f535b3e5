"""The saved scoring model (terms and bins) and the log of hold-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import table_path

TERMS_TABLE = "risk_model_terms"
BINS_TABLE = "risk_model_bins"
HOLDOUT_TABLE = "holdout_scores"

# Hold-out rows repeat the same customer once per run; the run is the grouping key.
RUN_KEY = ["run_id", "model_name"]


def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, TERMS_TABLE)).dropDuplicates(["model_version", "position"])


def read_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, BINS_TABLE)).dropDuplicates(
        ["model_version", "feature", "bin_id"])


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, HOLDOUT_TABLE))


def current_version(terms: DataFrame) -> int:
    """The highest saved model version (one small aggregate)."""
    v = terms.agg(F.max("model_version")).first()[0]
    if v is None:
        raise ValueError("no saved model version")
    return int(v)


def current_terms(terms: DataFrame, version: int) -> DataFrame:
    return terms.filter(F.col("model_version") == F.lit(version))


def current_bins(bins: DataFrame, version: int) -> DataFrame:
    return bins.filter(F.col("model_version") == F.lit(version))
