"""Jobs that split labelled customers, train, tune, predict, evaluate and register models."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluate as ev
from riskframe.operators import prepare as pr
from riskframe.operators import train as tr
from riskframe.operators.binning import WoeFit
from riskframe.plans.features import logit_matrix, tree_matrix
from riskframe.plans.label import LABEL, proxy_label
from riskframe.plans.scoring import load_scorecard, read_scorecard, write_scores
from riskframe.session import workspace
from riskframe.sources import model_tables as mt
from riskframe.sources.model_registry import model_folder, publish
from riskframe.sources.transactions import write_table

SEED = 42
TEST_SHARE = 0.2
# The features from which the proxy label is derived.
LABEL_INPUTS = ("Recency", "TxnCount", "GrossVolume")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stratified_split(proxy_label(spark, data_dir), TEST_SHARE, SEED, strata=None).select(
        "CustomerId", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stratified_split(proxy_label(spark, data_dir), TEST_SHARE, SEED).select(
        "CustomerId", LABEL, "split")


def _split_matrix(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = tr.stratified_split(matrix, TEST_SHARE, SEED).persist()
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")

TOLERANCE = 1e-12  # leaves coefficients within 1e-4 of the optimum


def _save(model, spark: SparkSession, name: str) -> str:
    path = workspace(spark, "models", name)
    model.write().overwrite().save(path)
    return path


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on every logit-matrix row; coefficients by term."""
    m = logit_matrix(spark, data_dir)
    names = pr.LOGIT_SCALED + [f"{f}_woe" for f in pr.WOE_FEATURES]
    model = tr.fit(tr.logistic(1.0, 0.0, m.count(), tol=TOLERANCE), m)
    _save(model, spark, "logistic_regression")
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(i + 1, n, float(c)) for i, (n, c) in enumerate(zip(names, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def _tree_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = _split_matrix(tree_matrix(spark, data_dir))
    model = tr.fit(tr.make_classifier(name, seed=SEED), train)
    _save(model, spark, name)
    return tr.predict(model, test, ["CustomerId", LABEL], threshold_inclusive=False)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_model(spark, data_dir, "random_forest")


def train_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_model(spark, data_dir, "gbm")


def _logit_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split_matrix(logit_matrix(spark, data_dir))
    model = tr.fit(tr.logistic(1.0, 0.0, train.count(), tol=TOLERANCE), train)
    return tr.predict(model, test, ["CustomerId"])


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logit_test_predictions(spark, data_dir).select("CustomerId", "prediction")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logit_test_predictions(spark, data_dir).select("CustomerId", "probability")


def _logit_prep(rows: DataFrame) -> pr.FeaturePrep:
    return pr.FeaturePrepEstimator(kind="logit", labelCol=LABEL).fit(rows)


def _search_table(spark: SparkSession, settings: list[dict], aucs: list[float]) -> DataFrame:
    best = tr.best_index(aucs)
    rows = [(json.dumps(s, sort_keys=True), float(a), i == best) for i, (s, a) in enumerate(zip(settings, aucs))]
    return spark.createDataFrame(rows, "candidate string, mean_auc double, is_best boolean")


def _grid_search(train_rows: DataFrame) -> tuple[list[dict], list[float], PipelineModel]:
    grid = tr.logistic_grid()
    aucs = tr.cross_validate_logistic(train_rows, grid, _logit_prep)
    best = grid[tr.best_index(aucs)]
    prep = _logit_prep(train_rows)
    prepared = prep.transform(train_rows)
    model = tr.fit(tr.logistic_from_setting(best, prepared.count()), prepared)
    return grid, aucs, PipelineModel(stages=[prep, model])


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression tuned by two-fold stratified CV (each fold fits its own encoding)."""
    split = tr.stratified_split(proxy_label(spark, data_dir), TEST_SHARE, SEED).persist()
    grid, aucs, model = _grid_search(split.filter(F.col("split") == "train"))
    _save(model, spark, "logistic_regression_tuned")
    return _search_table(spark, grid, aucs)


def _random_search(train_rows: DataFrame):
    settings = tr.forest_settings(10, SEED)
    aucs = tr.cross_validate(train_rows, settings, tr.forest_from_setting, None)
    best = settings[tr.best_index(aucs)]
    model = tr.fit(tr.forest_from_setting(best, 0, SEED), train_rows)
    return settings, aucs, model


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest tuned over ten seeded settings by two-fold stratified CV."""
    train, _ = _split_matrix(tree_matrix(spark, data_dir))
    settings, aucs, model = _random_search(train.select("CustomerId", LABEL, "features"))
    _save(model, spark, "random_forest_tuned")
    return _search_table(spark, settings, aucs)


def scorecard_tables(spark: SparkSession, prep: pr.FeaturePrep, coefficients, intercept: float,
                     version: int) -> tuple[DataFrame, DataFrame]:
    """A fitted logit preparation and logistic model in the saved-model table layout."""
    st = prep.fitted
    terms = [(version, 0, "intercept", None, "intercept", None, None, None, float(intercept))]
    coefs = list(coefficients)
    for i, p in enumerate(st["scaled"]):
        terms.append((version, i + 1, p["name"], p["name"], "scaled", p["median"], p["mean"], p["std"],
                      float(coefs[i])))
    fit = WoeFit.from_json(st["woe"], prep.levels)
    base = len(st["scaled"])
    for j, f in enumerate(fit.features):
        terms.append((version, base + j + 1, f"{f}_woe", f, "woe", None, None, None, float(coefs[base + j])))
    terms_df = spark.createDataFrame(
        terms, "model_version bigint, position int, term string, feature string, kind string, "
               "impute_value double, mean double, std double, coefficient double")
    bins_df = fit.bins_table(spark).select(F.lit(version).cast("long").alias("model_version"), "*")
    return terms_df, bins_df


def fit_scorecard(spark: SparkSession, labelled: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """Terms and bins of the logistic model (C = 1) fitted on all ``labelled`` customers."""
    prep = _logit_prep(labelled)
    model = tr.fit(tr.logistic(1.0, 0.0, labelled.count(), tol=TOLERANCE), prep.transform(labelled))
    return scorecard_tables(spark, prep, model.coefficients.toArray(), model.intercept, version)


def register_tables(spark: SparkSession, data_dir: str, terms: DataFrame, bins: DataFrame) -> str:
    """Publish a new version beside those of the current model tables; returns the folder of all."""
    folder = model_folder(spark, data_dir)
    return publish(spark, mt.read_terms(spark, folder).unionByName(terms), mt.read_bins(spark, folder).unionByName(bins))


def train_evaluate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 split; tuned logistic regression and random forest, each with its
    preparation fitted on training rows only; test metrics, run log, saved models, and the
    logistic model exported as the next scoring-model version."""
    labelled = tr.stratified_split(proxy_label(spark, data_dir), TEST_SHARE, SEED).persist()
    train = labelled.filter(F.col("split") == "train")
    test = labelled.filter(F.col("split") == "test")

    grid, grid_aucs, logit = _grid_search(train)
    tree_prep = pr.FeaturePrepEstimator(kind="tree", labelCol=LABEL).fit(train)
    settings, rf_aucs, forest = _random_search(tree_prep.transform(train).select("CustomerId", LABEL, "features"))

    preds = [
        tr.predict(logit.stages[1], logit.stages[0].transform(test), ["CustomerId", LABEL])
          .withColumn("model_name", F.lit("logistic_regression")),
        tr.predict(forest, tree_prep.transform(test), ["CustomerId", LABEL], threshold_inclusive=False)
          .withColumn("model_name", F.lit("random_forest")),
    ]
    scored = preds[0].unionByName(preds[1])
    metrics = ev.classification_metrics(scored, ["model_name"]).collect()
    best = {"logistic_regression": grid[tr.best_index(grid_aucs)],
            "random_forest": settings[tr.best_index(rf_aucs)]}
    run_id = uuid.uuid4().hex[:8]
    rows = [(m["model_name"], m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"],
             json.dumps(best[m["model_name"]], sort_keys=True)) for m in metrics]
    runs = spark.createDataFrame(
        rows, "model_name string, accuracy double, precision double, recall double, f1 double, "
              "roc_auc double, best_params string")
    write_table(runs.withColumn("run_id", F.lit(run_id)), workspace(spark, "model_runs", run_id))
    write_table(scored.withColumn("run_id", F.concat(F.lit(run_id + "_"), F.col("model_name"))),
                workspace(spark, "holdout_predictions", run_id))
    _save(logit, spark, "registered/logistic_regression")
    _save(PipelineModel(stages=[tree_prep, forest]), spark, "registered/random_forest")
    prep, model = logit.stages
    version = load_scorecard(spark, data_dir).version + 1
    register_tables(spark, data_dir, *scorecard_tables(spark, prep, model.coefficients.toArray(), model.intercept, version))
    return runs


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic model on all labelled customers, save it as the next version and score all requests with it."""
    new = fit_scorecard(spark, proxy_label(spark, data_dir), load_scorecard(spark, data_dir).version + 1)
    saved = read_scorecard(spark, register_tables(spark, data_dir, *new))
    return write_scores(spark, data_dir, saved, "retrained").select("request_id", "model_version", "probability", "prediction")


def leakage_audit(spark: SparkSession, data_dir: str, exclude: Sequence[str] = LABEL_INPUTS) -> DataFrame:
    """Test metrics of the logistic model with all inputs and without ``exclude``, by default those that define the label."""
    split = tr.stratified_split(proxy_label(spark, data_dir), TEST_SHARE, SEED)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    n_train, n_test = train.count(), test.count()
    sizes, scored = [], []
    for name, left_out in (("all", ()), ("without_label_inputs", exclude)):
        prep = pr.FeaturePrepEstimator(kind="logit", labelCol=LABEL, exclude=left_out).fit(train)
        model = tr.fit(tr.logistic(1.0, 0.0, n_train, tol=TOLERANCE), prep.transform(train))
        sizes.append((name, prep.width(), n_test))
        scored.append(tr.predict(model, prep.transform(test), ["CustomerId", LABEL]).withColumn("feature_set", F.lit(name)))
    metrics = ev.classification_metrics(scored[0].unionByName(scored[1]), ["feature_set"])
    path = workspace(spark, "leakage_audit")
    write_table(spark.createDataFrame(sizes, "feature_set string, n_features int, n_test bigint").join(metrics, "feature_set")
                .select("feature_set", "n_features", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc"), path)
    return spark.read.parquet(path)
