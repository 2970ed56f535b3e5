"""Exact quantiles with linear interpolation, computed without one big buffer.

The built-in ``percentile`` aggregate keeps every value of a group in one
buffer. Here values are first counted per distinct value (combined map-side),
then positioned with ``prefix_totals``, and the order statistics at positions
floor((n - 1) p) and ceil((n - 1) p) are picked with an equi-join on the group
plus a range condition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ordering import prefix_totals


MAX_DENOMINATOR = 10_000


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (name, value double) rows, dropping nulls."""
    arr = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
                    for c in columns])
    return (df.select(*keep, F.explode(arr).alias("_kv"))
            .select(*keep, F.col(f"_kv.{name_col}"), F.col(f"_kv.{value_col}"))
            .filter(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col))))


def value_counts(long_df: DataFrame, group_col: str = "column_name", value_col: str = "value") -> DataFrame:
    return long_df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group_col: str = "column_name",
                    value_col: str = "value", counts: DataFrame | None = None) -> DataFrame:
    """(group, p, quantile, n) for each group of ``long_df`` and each p in ``probs``.

    Quantiles interpolate linearly between the order statistics at position
    (n - 1) p of the group's n non-null values. The position is found in whole
    numbers, with p as a fraction, so that it never lands just beside a value.
    """
    spark = long_df.sparkSession
    vc = counts if counts is not None else value_counts(long_df, group_col, value_col)
    ranked = prefix_totals(vc, [F.col(value_col)], sum_cols=["_c"], group_cols=[group_col])
    ranked = ranked.select(group_col, value_col, F.col("_before__c").alias("_start"),
                           (F.col("_before__c") + F.col("_c")).alias("_end"))
    n_by_group = vc.groupBy(group_col).agg(F.sum("_c").alias("n"))
    parts = [Fraction(p).limit_denominator(MAX_DENOMINATOR) for p in probs]
    prob_df = spark.createDataFrame([(i, float(p), f.numerator, f.denominator) for i, (p, f) in enumerate(zip(probs, parts))],
                                    "_pi int, p double, _up long, _down long")
    targets = (n_by_group.crossJoin(F.broadcast(prob_df))
               .withColumn("_lo", F.expr("(n - 1) * _up div _down"))
               .withColumn("_frac", F.expr("(n - 1) * _up % _down / _down"))
               .withColumn("_hi", F.col("_lo") + F.when(F.col("_frac") > 0, 1).otherwise(0)))
    tl = targets.select(group_col, "_pi", F.col("_lo").alias("_k"), F.lit("lo").alias("_side"))
    th = targets.select(group_col, "_pi", F.col("_hi").alias("_k"), F.lit("hi").alias("_side"))
    t = tl.unionByName(th).withColumnRenamed(group_col, "_g")
    # The positions are two for each group and p, so they go to the values; the range condition picks the value holding position k.
    hit = (ranked.join(F.broadcast(t), (F.col(group_col) == F.col("_g")) & (F.col("_k") >= F.col("_start"))
                       & (F.col("_k") < F.col("_end")), "inner")
           .select(group_col, "_pi", "_side", value_col))
    picked = hit.groupBy(group_col, "_pi").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value_col))).alias("_vhi"))
    return (targets.join(picked, [group_col, "_pi"], "inner")
            .select(group_col, "_pi", "p", "n",
                    (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("quantile")))


def quantile_table(long_df: DataFrame, probs: Sequence[float], names: Sequence[str],
                   group_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Wide form of ``exact_quantiles``: one row per group, one column per name."""
    q = exact_quantiles(long_df, probs, group_col, value_col)
    return q.groupBy(group_col).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("quantile"))).alias(nm) for i, nm in enumerate(names)])


def collect_quantiles(long_df: DataFrame, probs: Sequence[float], group_col: str = "column_name",
                      value_col: str = "value") -> dict[str, list[float]]:
    """Quantiles of each group as a driver-side dict (the fitted state of a binning)."""
    rows = exact_quantiles(long_df, probs, group_col, value_col).collect()
    out: dict[str, list[float]] = {}
    for r in rows:
        out.setdefault(r[group_col], [math.nan] * len(probs))[r["_pi"]] = r["quantile"]
    return out
