"""Feature preparation for the two model families, as a saveable MLlib stage.

* Tree matrix: the nine numeric features median-imputed and standardised,
  then one indicator per level of the four mode-imputed categorical features.
* Logit matrix: five numeric features median-imputed and standardised, then
  the eight weight-of-evidence columns.

Fitting computes a few numbers per feature with distributed aggregates
(exact medians, means, population deviations, modes, WoE bins), which are held
as JSON in an MLlib ``Param`` of ``FeaturePrep``, and a table of the levels of
categorical features with their positions or WoE, which never passes through the
driver. ``FeaturePrep`` is a ``Model`` that saves and loads both with the
standard ML writers, alone or inside a ``PipelineModel``; its ``transform`` is a
projection with one lookup join for each categorical feature.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.lookup import look_up
from riskframe.functions.ordering import prefix_totals
from riskframe.functions.quantiles import exact_quantiles, long_values
from riskframe.operators.binning import WoeFit, fit_woe

# The nine numeric features of the tree matrix and the median imputer.
NUMERIC_PREP = ["NetSpend", "GrossVolume", "TxnCount", "AvgTxnValue", "StdTxnValue",
                "NumUniqueProducts", "NumUniqueCategories", "NumUniqueChannels", "Recency"]
# The categorical features of the tree matrix and the mode imputer, in matrix order.
CATEGORICAL_PREP = ["PreferredProvider", "MostCommonPricingStrategy", "PreferredChannel", "PreferredDayOfWeek"]
TEXT_CATEGORICAL = ["PreferredProvider", "PreferredChannel"]
# The logit matrix: five scaled features, then eight WoE-encoded features.
LOGIT_SCALED = ["StdTxnValue", "NumUniqueProducts", "NumUniqueCategories", "NumUniqueChannels",
                "PreferredDayOfWeek"]
WOE_FEATURES = ["NetSpend", "GrossVolume", "TxnCount", "AvgTxnValue", "Recency", "PreferredProvider",
                "MostCommonPricingStrategy", "PreferredChannel"]


# Fitted statistics -----------------------------------------------------------------------

def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of the non-null values of each column (mean of the middle two for even n)."""
    q = exact_quantiles(long_values(df, columns), [0.5]).collect()
    got = {r["column_name"]: r["quantile"] for r in q}
    return {c: got.get(c) for c in columns}


def impute_median(df: DataFrame, medians: dict[str, float | None]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")).alias(c) for c, m in medians.items()]


def fit_scaling(df: DataFrame, medians: dict[str, float | None]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (0 or undefined read as 1) of each median-imputed column."""
    imputed = df.select(*impute_median(df, medians))
    cols = list(medians)
    r = imputed.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"] if r[f"s_{c}"] else 1.0) for c in cols}


def standardize(x: Column, median: float | None, mean: float | None, std: float) -> Column:
    filled = F.coalesce(x.cast("double"), F.lit(median).cast("double"))
    return (filled - F.lit(mean).cast("double")) / F.lit(float(std))


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column, ties to the smallest."""
    r = df.agg(*[F.mode(c, True).alias(c) for c in columns]).first()
    return {c: r[c] for c in columns}


def impute_mode(df: DataFrame, modes: dict) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)).alias(c) for c, v in modes.items()]


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, level, position): the distinct non-null values of each column as text, numbered from 0.

    Text goes in text order, numbers in numeric order. The table is stored, so that a fit stays as it is.
    """
    number = {c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)}
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"),
                             (F.col(c) if c in number else F.lit(None)).cast("double").alias("_number")) for c in columns])
    levels = df.select(F.inline(arr)).filter(F.col("level").isNotNull()).distinct()
    ordered = prefix_totals(levels, [F.col("_number"), F.col("level")], group_cols=["feature"], index_col="position")
    return ordered.select("feature", "level", F.col("position").cast("int")).checkpoint()


def indicator_name(feature: Column, level: Column) -> Column:
    return F.concat_ws("_", feature, level)


# The saveable stage ----------------------------------------------------------------------

LEVELS_FOLDER = "levels"


class _PrepWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.levels is not None:
            self.instance.levels.write.parquet(f"{path.rstrip('/')}/{LEVELS_FOLDER}")


class _PrepReader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePrep:
        prep = super().load(path)
        if prep.fitted.get("has_levels"):
            prep.levels = self.sparkSession.read.parquet(f"{path.rstrip('/')}/{LEVELS_FOLDER}")
        return prep


class FeaturePrep(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preparation: turns raw feature columns into a ``features`` array of doubles.

    ``levels`` has a row for each level of a categorical feature: (feature, level, position) in a
    preparation with indicators, (feature, level, woe) in one with weights of evidence.
    """

    state = Param(Params._dummy(), "state", "fitted preparation as JSON", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output array column", typeConverter=TypeConverters.toString)

    def __init__(self, state: str = "{}", outputCol: str = "features", levels: DataFrame | None = None):
        super().__init__()
        self._setDefault(state="{}", outputCol="features")
        self._set(state=state, outputCol=outputCol)
        self.levels = levels

    def write(self) -> _PrepWriter:
        return _PrepWriter(self)

    @classmethod
    def read(cls) -> _PrepReader:
        return _PrepReader(cls)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def input_names(self) -> list[str]:
        return list(self.fitted["inputs"])

    def width(self) -> int:
        """Length of the ``features`` array."""
        s = self.fitted
        return len(s["outputs"]) + sum(o["levels"] for o in s.get("onehot", []))

    def names(self, spark: SparkSession) -> DataFrame:
        """(position, name) of every entry of the ``features`` array."""
        s = self.fitted
        names = spark.createDataFrame(list(enumerate(s["outputs"])), "position int, name string")
        before = len(s["outputs"])
        for o in s.get("onehot", []):
            names = names.union(self.levels.where(F.col("feature") == o["feature"]).select(
                F.col("position") + before, indicator_name(F.col("feature"), F.col("level"))))
            before += o["levels"]
        return names

    def output_names(self) -> list[str]:
        """All names in order, on the driver; use ``names`` where features may have very many levels."""
        spark = self.levels.sparkSession if self.levels is not None else SparkSession.active()
        return [r["name"] for r in self.names(spark).orderBy("position").collect()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.fitted
        out, parts, extra = dataset, [F.array(*[standardize(F.col(p["name"]), p["median"], p["mean"], p["std"]) for p in s.get("scaled", [])])], []
        for o in s.get("onehot", []):
            # Values are compared as the type that was fitted, so 4.0 finds the level 4.
            value = F.coalesce(F.col(o["feature"]).cast(o["type"]).cast("string"), F.lit(o["mode"]))
            name = f"_at_{o['feature']}"
            out = look_up(out, value, self.levels, o["feature"], "position", name)
            extra.append(name)
            zeros = lambda n: F.array_repeat(F.lit(0.0), n)
            parts.append(F.when(F.col(name).isNull(), zeros(F.lit(o["levels"]))).otherwise(
                F.concat(zeros(F.col(name)), F.array(F.lit(1.0)), zeros(F.lit(o["levels"] - 1) - F.col(name)))))
        if s.get("woe"):
            fit = WoeFit.from_json(s["woe"], self.levels)
            kept = [c for c in out.columns if c not in {f"{f}_woe" for f in fit.features}]
            encoded = fit.encode(out.select(*kept))
            parts.append(F.array(*[F.col(f"{f}_woe") for f in fit.features]))
            return encoded.withColumn(self.getOrDefault(self.outputCol), F.concat(*parts)).drop(*[f"{f}_woe" for f in fit.features])
        return out.withColumn(self.getOrDefault(self.outputCol), F.concat(*parts)).drop(*extra)


def features_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """The numeric and the text columns of ``df`` in its order, without those in ``exclude``."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    return ([f.name for f in fields if isinstance(f.dataType, T.NumericType)],
            [f.name for f in fields if isinstance(f.dataType, T.StringType)])


class FeaturePrepEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the ``logit`` or ``tree`` preparation on labelled customers.

    ``scaled`` features are imputed and standardised; ``categorical`` ones become indicators (tree)
    or weights of evidence (logit), where numeric ones are binned by ``strategy`` into ``bins`` bins.
    Left empty, both lists are those of the customer table; ``features_by_type`` makes lists for any other.
    """

    kind = Param(Params._dummy(), "kind", "logit or tree", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 target", typeConverter=TypeConverters.toString)
    exclude = Param(Params._dummy(), "exclude", "features to leave out", typeConverter=TypeConverters.toListString)
    scaled = Param(Params._dummy(), "scaled", "features to standardise", typeConverter=TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "features to encode", typeConverter=TypeConverters.toListString)
    strategy = Param(Params._dummy(), "strategy", "binning of encoded numeric features", typeConverter=TypeConverters.toString)
    bins = Param(Params._dummy(), "bins", "number of quantile or uniform bins", typeConverter=TypeConverters.toInt)

    def __init__(self, kind: str = "logit", labelCol: str = "is_high_risk", exclude: Sequence[str] = (), scaled: Sequence[str] = (),
                 categorical: Sequence[str] = (), strategy: str = "monotonic", bins: int = 10):
        super().__init__()
        given = dict(kind=kind, labelCol=labelCol, exclude=list(exclude), scaled=list(scaled), categorical=list(categorical),
                     strategy=strategy, bins=bins)
        self._setDefault(kind="logit", labelCol="is_high_risk", exclude=[], scaled=[], categorical=[], strategy="monotonic", bins=10)
        self._set(**given)

    def _fit(self, dataset: DataFrame) -> FeaturePrep:
        kind = self.getOrDefault(self.kind)
        if kind not in DEFAULT_FEATURES:
            raise ValueError(f"unknown preparation kind {kind!r}; use 'logit' or 'tree'")
        left_out, given = self.getOrDefault(self.exclude), (self.getOrDefault(self.scaled), self.getOrDefault(self.categorical))
        scaled, categorical = ([c for c in names if c not in left_out] for names in (given if any(given) else DEFAULT_FEATURES[kind]))
        if kind == "tree":
            return fit_tree(dataset, scaled, categorical)
        return fit_logit(dataset, scaled, categorical, self.getOrDefault(self.labelCol), self.getOrDefault(self.strategy), self.getOrDefault(self.bins))


DEFAULT_FEATURES = {"tree": (NUMERIC_PREP, CATEGORICAL_PREP), "logit": (LOGIT_SCALED, WOE_FEATURES)}


def _scaled_state(df: DataFrame, columns: Sequence[str]) -> list[dict]:
    if not columns:
        return []
    med = fit_medians(df, columns)
    sc = fit_scaling(df, med)
    return [{"name": c, "median": med[c], "mean": sc[c][0], "std": sc[c][1]} for c in columns]


def fit_tree(df: DataFrame, scaled: Sequence[str], categorical: Sequence[str]) -> FeaturePrep:
    """Standardised ``scaled`` features, then an indicator for each level of each ``categorical`` one."""
    levels, sizes, modes = None, {}, {}
    if categorical:
        modes = fit_modes(df, categorical)
        levels = fit_levels(df.select(*impute_mode(df, modes)), categorical)
        sizes = {r["feature"]: r["count"] for r in levels.groupBy("feature").count().collect()}
    onehot = [{"feature": c, "type": df.schema[c].dataType.simpleString(), "mode": None if modes[c] is None else str(modes[c]),
               "levels": sizes.get(c, 0)} for c in categorical]
    state = {"kind": "tree", "inputs": [*scaled, *categorical], "scaled": _scaled_state(df, scaled), "onehot": onehot,
             "outputs": list(scaled), "has_levels": levels is not None}
    return FeaturePrep(json.dumps(state), levels=levels)


def fit_logit(df: DataFrame, scaled: Sequence[str], encoded: Sequence[str], label: str, strategy: str = "monotonic",
              bins: int = 10) -> FeaturePrep:
    """Standardised ``scaled`` features, then the weight of evidence of each ``encoded`` one; text is not binned."""
    woe = fit_woe(df, encoded, [c for c in encoded if isinstance(df.schema[c].dataType, T.StringType)], label, strategy, bins)
    state = {"kind": "logit", "inputs": [*scaled, *encoded], "scaled": _scaled_state(df, scaled), "woe": woe.to_json(),
             "outputs": [*scaled, *[f"{f}_woe" for f in encoded]], "has_levels": woe.categories is not None}
    return FeaturePrep(json.dumps(state), levels=woe.categories)
