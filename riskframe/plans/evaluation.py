"""Jobs over logged hold-out predictions and the saved logistic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import evaluate as ev
from riskframe.session import workspace
from riskframe.sources import model_tables as mt
from riskframe.sources.transactions import write_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per logged run."""
    h = mt.read_holdout(spark, data_dir)
    return ev.classification_metrics(h, mt.RUN_KEY).select(
        "run_id", "model_name", "n", "accuracy", "precision", "recall", "f1", "roc_auc")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(mt.read_holdout(spark, data_dir), ["run_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(mt.read_holdout(spark, data_dir), ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(mt.read_holdout(spark, data_dir), ["run_id"])


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and exp(coefficient) of each non-intercept term of the current model.

    The terms table has one row per model term, so ranking it in one window
    is bounded by the model's size, not by the data.
    """
    terms = mt.read_terms(spark, data_dir)
    cur = mt.current_terms(terms, mt.current_version(terms)).filter(F.col("kind") != "intercept")
    w = Window.orderBy(F.col("coefficient").desc(), F.col("position"))
    return cur.select("term", "coefficient", F.bround(F.exp("coefficient"), 4).alias("odds_ratio"),
                      F.row_number().over(w).cast("int").alias("rank"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of every run over the customers scored by all runs, ranked by ROC AUC.

    Writes the comparison table (one row per run) and returns it as written.
    """
    h = mt.read_holdout(spark, data_dir)
    n_runs = h.select("run_id").distinct().groupBy().count().withColumnRenamed("count", "_runs")
    shared = (h.groupBy("CustomerId").agg(F.count_distinct("run_id").alias("_k"))
              .join(F.broadcast(n_runs), F.col("_k") == F.col("_runs"), "inner").select("CustomerId"))
    common = h.join(shared, "CustomerId", "left_semi")
    m = ev.classification_metrics(common, mt.RUN_KEY)
    # One row per run: a global window over this small table is fine.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("run_id"))
    out = m.select("run_id", "model_name", "n", "accuracy", "precision", "recall", "f1", "roc_auc",
                   F.row_number().over(w).cast("int").alias("rank"))
    path = workspace(spark, "model_comparison")
    write_table(out, path)
    return spark.read.parquet(path)
