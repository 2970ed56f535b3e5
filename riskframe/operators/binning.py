"""Binning, weight of evidence (WoE) and information value (IV) against a 0/1 target.

Customers are unpivoted once into a long form (customer, feature, value,
target) and every feature is handled by the same grouped aggregates. Bin edges
are fitted statistics: a handful of numbers per feature, computed with exact
distributed quantiles and then applied as literal CASE expressions, so
assigning bins is a projection. Supervised monotonic binning first collapses
the rows to one row per (feature, distinct value) with counts, then scores all
candidate bin counts in one grouped pass.

WoE, with K bins, G goods (target 0) and B bads (target 1) over all
customers, null values included::

    dist_good = (good + 0.7) / (G + 0.7 K)
    dist_bad  = (bad  + 0.7) / (B + 0.7 K)
    woe       = ln((dist_good + c) / (dist_bad + c))      c = 0.5, or 0 for monotonic bins
    iv        = (dist_good - dist_bad) * woe
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.lookup import look_up
from riskframe.functions.ordering import prefix_totals
from riskframe.functions.quantiles import exact_quantiles
from riskframe.session import checkpoint_dir

COUNT_SMOOTHING = 0.7
DIST_OFFSET = 0.5
MONOTONIC_MAX_Q = 20
MONOTONIC_PER_VALUE_LIMIT = 5


# Long form -------------------------------------------------------------------------------

def numeric_long(df: DataFrame, features: Sequence[str], target: str, key: str = "CustomerId") -> DataFrame:
    """(key, feature, value double, target) for non-null values."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                    for f in features])
    return (df.select(key, F.col(target).alias("_y"), F.inline(arr))
            .filter(F.col("value").isNotNull())
            .select(key, "feature", "value", F.col("_y").alias(target)))


def text_long(df: DataFrame, features: Sequence[str], target: str, key: str = "CustomerId") -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                    for f in features])
    return (df.select(key, F.col(target).alias("_y"), F.inline(arr))
            .filter(F.col("value").isNotNull())
            .select(key, "feature", "value", F.col("_y").alias(target)))


def target_totals(df: DataFrame, target: str) -> tuple[int, int]:
    """(G, B): customers with target 0 and 1, whatever their feature values."""
    r = df.agg(F.count_if(F.col(target) == 0).alias("g"), F.count_if(F.col(target) == 1).alias("b")).first()
    return int(r["g"]), int(r["b"])


# Fitted bins -----------------------------------------------------------------------------

@dataclass
class NumericBins:
    """Right-closed bins (lower, upper] of one feature; None bounds are open."""

    lower: list[float | None]
    upper: list[float | None]
    first_closed: bool = True   # the first bin also holds its lower edge (the minimum)
    q: int | None = None

    def bin_expr(self, x: Column) -> Column:
        """0-based bin holding x, null when none does."""
        out = F.lit(None).cast("int")
        for j in reversed(range(len(self.lower))):
            lo, hi = self.lower[j], self.upper[j]
            cond = x.isNotNull()
            if lo is not None:
                above = x > F.lit(float(lo))
                if j == 0 and self.first_closed:
                    above = x >= F.lit(float(lo))
                cond = cond & above
            if hi is not None:
                cond = cond & (x <= F.lit(float(hi)))
            out = F.when(cond, F.lit(j)).otherwise(out)
        return out

    def to_json(self) -> dict:
        return {"lower": self.lower, "upper": self.upper, "first_closed": self.first_closed, "q": self.q}

    @classmethod
    def from_json(cls, d: dict) -> "NumericBins":
        return cls(d["lower"], d["upper"], d.get("first_closed", True), d.get("q"))


def bins_from_edges(edges: list[float], q: int | None = None) -> NumericBins:
    """Collapse equal edges; bin j = (e_j, e_j+1], the first also holding e_0."""
    e = sorted(set(edges))
    if len(e) == 1:
        return NumericBins([e[0]], [e[0]], True, q)
    return NumericBins(e[:-1], e[1:], True, q)


def quantile_probs(q: int) -> list[float]:
    return [i / q for i in range(q + 1)]


def quantile_edges(long_df: DataFrame, qs: Sequence[int]) -> dict[str, dict[int, list[float]]]:
    """Exact interpolated quantile edges per feature for every bin count in ``qs``.

    All probabilities of all ``qs`` are computed in one distributed job; equal
    fractions (such as 1/2 and 2/4) are computed once.
    """
    fracs = sorted({Fraction(i, q) for q in qs for i in range(q + 1)})
    probs = [float(f) for f in fracs]
    rows = exact_quantiles(long_df.select(F.col("feature").alias("column_name"), "value"), probs).collect()
    by_feature: dict[str, dict[Fraction, float]] = {}
    for r in rows:
        by_feature.setdefault(r["column_name"], {})[fracs[r["_pi"]]] = r["quantile"]
    return {f: {q: [vals[Fraction(i, q)] for i in range(q + 1)] for q in qs} for f, vals in by_feature.items()}


def quantile_bins(long_df: DataFrame, q: int) -> dict[str, NumericBins]:
    return {f: bins_from_edges(e[q], q) for f, e in quantile_edges(long_df, [q]).items()}


def uniform_bins(long_df: DataFrame, k: int) -> dict[str, NumericBins]:
    """Equal-width right-closed bins; the first edge lowered by 0.1% of the range.

    A constant feature is first widened by 0.1% of its magnitude each way (0.001 at zero).
    """
    rows = long_df.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
    out = {}
    for r in rows:
        mn, mx = float(r["mn"]), float(r["mx"])
        if mn == mx:
            mn -= 0.001 * abs(mn) if mn != 0 else 0.001
            mx += 0.001 * abs(mx) if mx != 0 else 0.001
            edges = _linspace(mn, mx, k)
        else:
            edges = _linspace(mn, mx, k)
            edges[0] -= (mx - mn) * 0.001
        out[r["feature"]] = NumericBins(edges[:-1], edges[1:], False, None)
    return out


def _linspace(a: float, b: float, k: int) -> list[float]:
    step = (b - a) / k
    e = [a + i * step for i in range(k + 1)]
    e[-1] = b
    return e


def assign_bins(long_df: DataFrame, bins: dict[str, NumericBins]) -> DataFrame:
    """Add ``bin_id`` to a long frame: one CASE chain per feature, chosen by feature name."""
    expr = F.lit(None).cast("int")
    for f, b in bins.items():
        expr = F.when(F.col("feature") == F.lit(f), b.bin_expr(F.col("value"))).otherwise(expr)
    return long_df.withColumn("bin_id", expr)


def bins_frame(spark: SparkSession, bins: dict[str, NumericBins]) -> DataFrame:
    rows = [(f, j, b.lower[j], b.upper[j]) for f, b in sorted(bins.items()) for j in range(len(b.lower))]
    return spark.createDataFrame(rows, "feature string, bin_id int, lower double, upper double")


def bin_counts(long_df: DataFrame, bins: dict[str, NumericBins], target: str) -> DataFrame:
    """(feature, bin_id, lower, upper, count, good, bad) for every bin, empty ones included."""
    y = F.col(target)
    counted = assign_bins(long_df, bins).filter(F.col("bin_id").isNotNull()).groupBy("feature", "bin_id").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(y == 0).alias("good"), F.count_if(y == 1).alias("bad"))
    allb = bins_frame(long_df.sparkSession, bins)
    return (allb.join(counted, ["feature", "bin_id"], "left")
            .select("feature", "bin_id", "lower", "upper",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("count", "good", "bad")]))


# WoE tables ------------------------------------------------------------------------------

def woe_columns(G: int, B: int, offset: float = DIST_OFFSET, smoothing: float = COUNT_SMOOTHING) -> list[Column]:
    """dist_good, dist_bad, woe, iv from per-bin good/bad and the feature's bin count ``_k``."""
    k = F.col("_k").cast("double")
    dg = (F.col("good") + smoothing) / (F.lit(float(G)) + smoothing * k)
    db = (F.col("bad") + smoothing) / (F.lit(float(B)) + smoothing * k)
    woe = F.log((dg + offset) / (db + offset))
    return [dg.alias("dist_good"), db.alias("dist_bad"), woe.alias("woe"), ((dg - db) * woe).alias("iv")]


def with_woe(counts: DataFrame, G: int, B: int, offset: float = DIST_OFFSET) -> DataFrame:
    """Add the WoE columns to per-bin counts; K is each feature's number of bins."""
    k = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    return counts.join(F.broadcast(k), "feature").select(*counts.columns, *woe_columns(G, B, offset))


def categorical_counts(long_text: DataFrame, target: str) -> DataFrame:
    y = F.col(target)
    return long_text.groupBy("feature", F.col("value").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.count_if(y == 0).cast("long").alias("good"),
        F.count_if(y == 1).cast("long").alias("bad"))


def woe_table_categorical(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    G, B = target_totals(df, target)
    counts = categorical_counts(text_long(df, features, target), target)
    return with_woe(counts, G, B).select("feature", "bin", "count", "good", "bad",
                                         "dist_good", "dist_bad", "woe", "iv")


def woe_table_numeric(df: DataFrame, features: Sequence[str], target: str, q: int = 5) -> DataFrame:
    G, B = target_totals(df, target)
    long_df = numeric_long(df, features, target)
    counts = bin_counts(long_df, quantile_bins(long_df, q), target)
    return with_woe(counts, G, B).select("feature", "bin_id", "lower", "upper", "count", "good", "bad",
                                         "dist_good", "dist_bad", "woe", "iv")


# Monotonic bins --------------------------------------------------------------------------

def _is_monotone(rates: list[float]) -> bool:
    up = all(a <= b for a, b in zip(rates, rates[1:]))
    down = all(a >= b for a, b in zip(rates, rates[1:]))
    return up or down


def monotonic_bins(long_df: DataFrame, target: str, max_q: int = MONOTONIC_MAX_Q,
                   per_value_limit: int = MONOTONIC_PER_VALUE_LIMIT) -> dict[str, NumericBins]:
    """Per feature, bins whose bad rate only rises or only falls; outer bins open.

    At most ``per_value_limit`` distinct values: one bin per value. Otherwise
    the first q from ``max_q`` down to 2 whose quantile bins have a monotone
    bad rate over non-empty bins (two bins always pass).
    """
    y = F.col(target)
    per_value = long_df.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"),
                                                        F.count_if(y == 1).alias("_bad")).persist()
    try:
        small = {r["feature"]: r["_d"] for r in per_value.groupBy("feature").agg(
            F.count(F.lit(1)).alias("_d")).collect()}
        few = [f for f, d in small.items() if d <= per_value_limit]
        out: dict[str, NumericBins] = {}
        if few:
            rows = per_value.filter(F.col("feature").isin(few)).select("feature", "value").collect()
            vals: dict[str, list[float]] = {}
            for r in rows:
                vals.setdefault(r["feature"], []).append(r["value"])
            for f, vs in vals.items():
                vs = sorted(vs)
                out[f] = NumericBins([None, *vs[:-1]], [*vs[:-1], None], False, None)
        many = [f for f in small if f not in out]
        if not many:
            return out
        qs = list(range(max_q, 1, -1))
        # Quantile edges weigh each customer once, so they come from the customer rows.
        edges = quantile_edges(long_df.filter(F.col("feature").isin(many)), qs)
        cands = {(f, q): bins_from_edges(edges[f][q], q) for f in many for q in qs}
        # Every (feature, distinct value) row meets each candidate q of its feature once; its
        # bin is the number of inner edges below it (bins are (e_j, e_j+1], the first closed).
        spark = long_df.sparkSession
        cand_df = spark.createDataFrame(
            [(f, q, [float(e) for e in b.lower[1:]]) for (f, q), b in cands.items()],
            "feature string, _q int, _inner array<double>")
        stats = (per_value.filter(F.col("feature").isin(many))
                 .join(F.broadcast(cand_df), "feature")
                 .withColumn("bin_id", F.size(F.filter("_inner", lambda e: e < F.col("value"))))
                 .groupBy("feature", "_q", "bin_id").agg(F.sum("_n").alias("n"), F.sum("_bad").alias("bad"))
                 .collect())
        rates: dict[tuple[str, int], dict[int, float]] = {}
        for r in stats:
            if r["n"]:
                rates.setdefault((r["feature"], r["_q"]), {})[r["bin_id"]] = r["bad"] / r["n"]
        for f in many:
            for q in qs:
                b = cands[(f, q)]
                seq = [v for _, v in sorted(rates.get((f, q), {}).items())]
                if q == 2 or _is_monotone(seq):
                    lower = [None, *b.lower[1:]]
                    upper = [*b.upper[:-1], None]
                    out[f] = NumericBins(lower, upper, False, q)
                    break
        return out
    finally:
        per_value.unpersist()


def monotonic_bin_table(long_df: DataFrame, bins: dict[str, NumericBins], target: str) -> DataFrame:
    """(feature, bin_id, lower, upper, n_rows, bad_rate, q)."""
    spark = long_df.sparkSession
    counts = bin_counts(long_df, bins, target)
    qs = spark.createDataFrame([(f, b.q) for f, b in bins.items()], "feature string, q int")
    return counts.join(F.broadcast(qs), "feature").select(
        "feature", "bin_id", "lower", "upper", F.col("count").alias("n_rows"),
        F.when(F.col("count") > 0, F.col("bad") / F.col("count")).alias("bad_rate"), "q")


def woe_table_monotonic(long_df: DataFrame, bins: dict[str, NumericBins], target: str,
                        G: int, B: int) -> DataFrame:
    counts = bin_counts(long_df, bins, target)
    return with_woe(counts, G, B, offset=0.0).select(
        "feature", "bin_id", "lower", "upper", "count", "good", "bad", "dist_good", "dist_bad", "woe", "iv")


# Fitted encoder state --------------------------------------------------------------------

@dataclass
class WoeFit:
    """Fitted WoE encoding: numeric bins with their woe, and a table of text categories with theirs.

    ``categories`` (feature, level, woe) is None when there are no text features.
    """

    features: list[str]
    numeric: dict[str, NumericBins] = field(default_factory=dict)
    numeric_woe: dict[str, list[float]] = field(default_factory=dict)
    categories: DataFrame | None = None

    def _numeric(self, feature: str) -> Column:
        b = self.numeric[feature]
        w = self.numeric_woe[feature]
        out = F.lit(0.0)
        bin_id = b.bin_expr(F.col(feature).cast("double"))
        for j in reversed(range(len(w))):
            out = F.when(bin_id == F.lit(j), F.lit(float(w[j]))).otherwise(out)
        return out

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_woe`` for each feature: the WoE of the bin holding its value, 0.0 for a null or unseen value."""
        for f in self.features:
            if f in self.numeric:
                df = df.withColumn(f"{f}_woe", self._numeric(f))
            else:
                df = look_up(df, F.col(f).cast("string"), self.categories, f, "woe", f"{f}_woe").fillna(0.0, [f"{f}_woe"])
        return df

    def to_json(self) -> str:
        """The fit without its categories, which are saved as a table."""
        return json.dumps({"features": self.features, "numeric": {f: b.to_json() for f, b in self.numeric.items()},
                           "numeric_woe": self.numeric_woe})

    @classmethod
    def from_json(cls, s: str, categories: DataFrame | None = None) -> "WoeFit":
        d = json.loads(s)
        return cls(d["features"], {f: NumericBins.from_json(b) for f, b in d["numeric"].items()}, d["numeric_woe"], categories)

    def bins_table(self, spark: SparkSession) -> DataFrame:
        """The fit in the saved-model bins layout: feature, bin_id, lower, upper, category, woe."""
        rows = [(f, j, b.lower[j], b.upper[j], None, float(w))
                for f, b in self.numeric.items() for j, w in enumerate(self.numeric_woe[f])]
        bins = spark.createDataFrame(
            rows, "feature string, bin_id int, lower double, upper double, category string, woe double")
        if self.categories is None:
            return bins
        numbered = prefix_totals(self.categories, [F.col("level")], group_cols=["feature"], index_col="bin_id")
        nothing = F.lit(None).cast("double")
        return bins.unionByName(numbered.select("feature", F.col("bin_id").cast("int"), nothing.alias("lower"), nothing.alias("upper"),
                                                F.col("level").alias("category"), "woe"))


WOE_STRATEGIES = ("monotonic", "quantile", "uniform")


def fit_woe(df: DataFrame, features: Sequence[str], text_features: Sequence[str], target: str,
            strategy: str = "monotonic", bins: int = 10) -> WoeFit:
    """Fit WoE encodings: per-category WoE for text features, and for numeric features

    * ``monotonic`` (default): supervised monotonic bins with offset-free WoE;
    * ``quantile`` / ``uniform``: ``bins`` equal-frequency or equal-width bins with the
      offset-smoothed WoE of the categorical table.
    """
    if strategy not in WOE_STRATEGIES:
        raise ValueError(f"unknown binning strategy {strategy!r}; use one of {', '.join(WOE_STRATEGIES)}")
    G, B = target_totals(df, target)
    fit = WoeFit(list(features))
    num = [f for f in features if f not in text_features]
    txt = [f for f in features if f in text_features]
    if num:
        long_df = numeric_long(df, num, target)
        if strategy == "monotonic":
            fitted = monotonic_bins(long_df, target)
        elif strategy == "quantile":
            fitted = quantile_bins(long_df, bins)
        else:
            fitted = uniform_bins(long_df, bins)
        for f in num:
            # A feature with no non-null value has no bins; every row encodes to 0.0.
            fitted.setdefault(f, NumericBins([], [], False, None))
        fit.numeric = fitted
        live = {f: b for f, b in fitted.items() if b.lower}
        if strategy == "monotonic":
            table = woe_table_monotonic(long_df, live, target, G, B).collect()
        else:
            table = with_woe(bin_counts(long_df, live, target), G, B).collect()
        for f in num:
            fit.numeric_woe[f] = [0.0] * len(fitted[f].lower)
        for r in table:
            fit.numeric_woe[r["feature"]][r["bin_id"]] = r["woe"]
    if txt:
        # Stored once, so that every use of the fit reads the same values without fitting again.
        checkpoint_dir(df.sparkSession)
        fit.categories = woe_table_categorical(df, txt, target).select("feature", F.col("bin").alias("level"), "woe").checkpoint()
    return fit


def information_value(df: DataFrame, numeric: Sequence[str], text: Sequence[str], target: str) -> DataFrame:
    """(feature, kind, iv): monotonic-bin IV for numeric features, category IV for text."""
    G, B = target_totals(df, target)
    long_df = numeric_long(df, numeric, target)
    bins = monotonic_bins(long_df, target)
    num = (woe_table_monotonic(long_df, bins, target, G, B).groupBy("feature")
           .agg(F.sum("iv").alias("iv")).withColumn("kind", F.lit("numeric")))
    txt = (woe_table_categorical(df, text, target).groupBy("feature")
           .agg(F.sum("iv").alias("iv")).withColumn("kind", F.lit("text")))
    return num.unionByName(txt).select("feature", "kind", "iv")
