"""Jobs that bin, encode, select and prepare the labelled customer features for modelling."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import binning as bn
from riskframe.operators import prepare as pr
from riskframe.operators.customer import NUMERIC_FEATURES, TEXT_FEATURES
from riskframe.plans.label import LABEL, proxy_label
from riskframe.plans.scoring import request_ingest
from riskframe.plans.transactions import customer_features
from riskframe.session import workspace
from riskframe.sources.transactions import write_table

IV_THRESHOLD = 0.02
QUANTILE_BINS = 5
UNIFORM_BINS = 5
KEPT_BY_WOE = ["StdTxnValue", "NumUniqueProducts", "NumUniqueCategories", "NumUniqueChannels", "FraudCount",
               "PreferredHour", "PreferredDayOfWeek"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return proxy_label(spark, data_dir)


# Binning and WoE -------------------------------------------------------------------------

def _bin_rows(long_df: DataFrame, bins: dict[str, bn.NumericBins]) -> DataFrame:
    counts = bn.bin_counts(long_df, bins, LABEL)
    return counts.select("feature", "bin_id", "lower", "upper", F.col("count").alias("n_rows"))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    long_df = bn.numeric_long(_labelled(spark, data_dir), NUMERIC_FEATURES, LABEL)
    return _bin_rows(long_df, bn.quantile_bins(long_df, QUANTILE_BINS))


def uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    long_df = bn.numeric_long(_labelled(spark, data_dir), NUMERIC_FEATURES, LABEL)
    return _bin_rows(long_df, bn.uniform_bins(long_df, UNIFORM_BINS))


def woe_table_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return bn.woe_table_categorical(_labelled(spark, data_dir), TEXT_FEATURES, LABEL)


def woe_table_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return bn.woe_table_numeric(_labelled(spark, data_dir), NUMERIC_FEATURES, LABEL, QUANTILE_BINS)


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    long_df = bn.numeric_long(_labelled(spark, data_dir), NUMERIC_FEATURES, LABEL)
    return bn.monotonic_bin_table(long_df, bn.monotonic_bins(long_df, LABEL), LABEL)


def woe_table_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = _labelled(spark, data_dir)
    G, B = bn.target_totals(lab, LABEL)
    long_df = bn.numeric_long(lab, NUMERIC_FEATURES, LABEL)
    return bn.woe_table_monotonic(long_df, bn.monotonic_bins(long_df, LABEL), LABEL, G, B)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return bn.information_value(_labelled(spark, data_dir), NUMERIC_FEATURES, TEXT_FEATURES, LABEL)


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with IV >= 0.02; writes the customer table narrowed to them."""
    lab = _labelled(spark, data_dir)
    iv = bn.information_value(lab, NUMERIC_FEATURES, TEXT_FEATURES, LABEL).filter(F.col("iv") >= IV_THRESHOLD)
    path = workspace(spark, "iv_selection")
    write_table(iv, path)
    kept = spark.read.parquet(path)
    names = {r["feature"] for r in kept.select("feature").collect()}
    order = [c for c in lab.columns if c in names]
    write_table(lab.select("CustomerId", *order, LABEL), workspace(spark, "selected_customers"))
    return kept


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit WoE on the eight selected features, save the fit as a bins table, and encode."""
    lab = _labelled(spark, data_dir)
    fit = bn.fit_woe(lab, pr.WOE_FEATURES, pr.TEXT_CATEGORICAL, LABEL)
    write_table(fit.bins_table(spark), workspace(spark, "woe_fit_bins"))
    return fit.encode(lab).select("CustomerId", *KEPT_BY_WOE, LABEL, *[f"{f}_woe" for f in pr.WOE_FEATURES])


# Imputation, scaling, one-hot ------------------------------------------------------------

def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customer_features(spark, data_dir)
    return c.select("CustomerId", *pr.impute_median(c, pr.fit_medians(c, pr.NUMERIC_PREP)))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customer_features(spark, data_dir)
    return c.select("CustomerId", *pr.impute_mode(c, pr.fit_modes(c, pr.CATEGORICAL_PREP)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customer_features(spark, data_dir)
    med = pr.fit_medians(c, pr.NUMERIC_PREP)
    sc = pr.fit_scaling(c, med)
    return c.select("CustomerId", *[pr.standardize(F.col(f), med[f], *sc[f]).alias(f) for f in pr.NUMERIC_PREP])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customer_features(spark, data_dir)
    imputed = c.select("CustomerId", *pr.impute_mode(c, pr.fit_modes(c, pr.CATEGORICAL_PREP)))
    levels = pr.fit_levels(imputed, pr.CATEGORICAL_PREP)
    held = imputed.select("CustomerId", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("held")) for f in pr.CATEGORICAL_PREP])))
    return held.join(levels, "feature").select(
        "CustomerId", "feature", pr.indicator_name(F.col("feature"), F.col("level")).alias("indicator"),
        F.coalesce((F.col("held") == F.col("level")).cast("double"), F.lit(0.0)).alias("value"))


# Design matrices -------------------------------------------------------------------------

def _matrix(spark: SparkSession, data_dir: str, kind: str, name: str) -> tuple[DataFrame, pr.FeaturePrep]:
    lab = _labelled(spark, data_dir)
    prep = pr.FeaturePrepEstimator(kind=kind, labelCol=LABEL).fit(lab)
    prep.write().overwrite().save(workspace(spark, "models", f"{name}_prep"))
    out = prep.transform(lab).select("CustomerId", LABEL, "features")
    path = workspace(spark, f"{name}_matrix")
    write_table(out, path)
    return spark.read.parquet(path), prep


def tree_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matrix(spark, data_dir, "tree", "tree")[0]


def logit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matrix(spark, data_dir, "logit", "logit")[0]


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of both matrices' columns. Those of the logit matrix follow from its features alone."""
    names = [*pr.LOGIT_SCALED, *[f"{f}_woe" for f in pr.WOE_FEATURES]]
    logit = spark.createDataFrame([("logit", i, n) for i, n in enumerate(names)], "matrix string, position int, name string")
    tree = pr.fit_tree(_labelled(spark, data_dir), pr.NUMERIC_PREP, pr.CATEGORICAL_PREP)
    return logit.union(tree.names(spark).select(F.lit("tree"), "position", "name"))


def bundle_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logit preparation, save it as a pipeline, reload it and apply it to valid requests."""
    lab = _labelled(spark, data_dir)
    prep = pr.FeaturePrepEstimator(kind="logit", labelCol=LABEL).fit(lab)
    path = workspace(spark, "models", "logit_bundle")
    PipelineModel(stages=[prep]).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    valid = request_ingest(spark, data_dir).filter(F.col("is_valid"))
    return loaded.transform(valid).select("request_id", "features")


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table, proxy label, IV screening, WoE fit, both matrices and their preparations,
    all written; returns (table, path, rows) for each."""
    out = []
    lab, labelled_path = _labelled(spark, data_dir), workspace(spark, "labelled_customers")
    write_table(lab, labelled_path)
    out.append(("labelled_customers", labelled_path, lab.count()))
    sel = select_by_iv(spark, data_dir)
    out.append(("iv_selection", workspace(spark, "iv_selection"), sel.count()))
    woe = woe_encode(spark, data_dir)
    wpath = workspace(spark, "woe_encoded_customers")
    write_table(woe, wpath)
    out.append(("woe_encoded_customers", wpath, spark.read.parquet(wpath).count()))
    for kind in ("logit", "tree"):
        m, prep = _matrix(spark, data_dir, kind, kind)
        out.append((f"{kind}_matrix", workspace(spark, f"{kind}_matrix"), m.count()))
        out.append((f"{kind}_prep", workspace(spark, "models", f"{kind}_prep"), prep.width()))
    return spark.createDataFrame(out, "table string, path string, rows bigint")
