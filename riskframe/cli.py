"""Run one job over a data folder from the command line.

    python -m riskframe.cli JOB DATA_DIR [OUTPUT_DIR] [--master local[8]]

The job's result is written as Parquet to OUTPUT_DIR when given (which must not
exist yet; the runner never replaces a folder it did not make), otherwise the
first rows are shown. Jobs that hand tables on also write them under the
session's workspace (``riskframe.workspace``, or a folder inside the
checkpoint folder).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import evaluation, features, label, models, profiling, promotion, scoring, transactions
from riskframe.session import build_session, checkpoint_dir

Job = Callable[[SparkSession, str], DataFrame]

# Every job by name; each takes (session, data folder) and returns a DataFrame.
JOBS: dict[str, Job] = {
    "parse_timestamps": transactions.parse_timestamps,
    "ingest_transactions": transactions.ingest_transactions,
    "time_features": transactions.time_features,
    "customer_spend": transactions.customer_spend,
    "customer_diversity": transactions.customer_diversity,
    "customer_preferences": transactions.customer_preferences,
    "customer_fraud_count": transactions.customer_fraud_count,
    "customer_recency": transactions.customer_recency,
    "customer_weekday": transactions.customer_weekday,
    "customer_features": transactions.customer_features,
    "preview_rows": profiling.preview_rows,
    "table_overview": profiling.table_overview,
    "distinct_counts": profiling.distinct_counts,
    "approx_distinct_counts": profiling.approx_distinct_counts,
    "null_counts": profiling.null_counts,
    "duplicate_count": profiling.duplicate_count,
    "summary_stats": profiling.summary_stats,
    "histogram": profiling.histogram,
    "signed_histogram": profiling.signed_histogram,
    "density_curve": profiling.density_curve,
    "value_counts": profiling.value_counts,
    "correlation_matrix": profiling.correlation_matrix,
    "box_stats": profiling.box_stats,
    "outlier_rows": profiling.outlier_rows,
    "approx_quartiles": profiling.approx_quartiles,
    "eda_report": profiling.eda_report,
    "classification_metrics": evaluation.classification_metrics,
    "roc_auc": evaluation.roc_auc,
    "roc_curve": evaluation.roc_curve,
    "classification_report": evaluation.classification_report,
    "odds_ratios": evaluation.odds_ratios,
    "compare_models": evaluation.compare_models,
    "request_ingest": scoring.request_ingest,
    "score_batch": scoring.score_batch,
    "score_stream": scoring.score_stream,
    "score_requests_late": scoring.score_requests_late,
    "explain_scores": scoring.explain_scores,
    "feature_drift": scoring.feature_drift,
    "score_customers_from_transactions": scoring.score_customers_from_transactions,
    "woe_apply_categorical": scoring.woe_apply_categorical,
    "woe_apply_numeric": scoring.woe_apply_numeric,
    "rfm_scaled": label.rfm_scaled,
    "rfm_clusters": label.rfm_clusters,
    "rfm_centroids": label.rfm_centroids,
    "risky_cluster": label.risky_cluster,
    "proxy_label": label.proxy_label,
    "proxy_label_backtest": label.proxy_label_backtest,
    "high_risk_preview": label.high_risk_preview,
    "csv_export": label.csv_export,
    "quantile_bins": features.quantile_bins,
    "uniform_bins": features.uniform_bins,
    "woe_table_categorical": features.woe_table_categorical,
    "woe_table_numeric": features.woe_table_numeric,
    "monotonic_bins": features.monotonic_bins,
    "woe_table_monotonic": features.woe_table_monotonic,
    "information_value": features.information_value,
    "select_by_iv": features.select_by_iv,
    "woe_encode": features.woe_encode,
    "impute_median": features.impute_median,
    "impute_mode": features.impute_mode,
    "standardize": features.standardize,
    "one_hot": features.one_hot,
    "tree_matrix": features.tree_matrix,
    "logit_matrix": features.logit_matrix,
    "feature_names": features.feature_names,
    "bundle_transform": features.bundle_transform,
    "build_model_tables": features.build_model_tables,
    "train_test_split": models.train_test_split,
    "stratified_split": models.stratified_split,
    "train_logistic": models.train_logistic,
    "train_random_forest": models.train_random_forest,
    "train_gbm": models.train_gbm,
    "grid_search": models.grid_search,
    "random_search": models.random_search,
    "predict_class": models.predict_class,
    "predict_probability": models.predict_probability,
    "train_evaluate_register": models.train_evaluate_register,
    "retrain_and_score": models.retrain_and_score,
    "leakage_audit": models.leakage_audit,
    "promote_model": promotion.promote_model,
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run a riskframe job over a folder of Parquet tables.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("output_dir", nargs="?")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master)
    checkpoint_dir(spark)
    out = JOBS[args.job](spark, args.data_dir)
    if args.output_dir:
        out.write.mode("errorifexists").parquet(args.output_dir)
    else:
        out.show(20, truncate=False)


if __name__ == "__main__":
    main()
