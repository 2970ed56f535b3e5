"""Column profiling of a table: the numbers behind an exploratory report.

Every statistic is a distributed aggregate. Per-column statistics over many
columns are computed in one ``agg`` (one scan) or over an unpivoted long form
``(column_name, value)``; quantiles use the exact, range-partitioned
``exact_quantiles``; small per-column results (bounds, whiskers, bin edges)
are joined back as broadcast tables of one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.gathering import shuffled_by
from riskframe.functions.ordering import prefix_totals
from riskframe.functions.quantiles import exact_quantiles, long_values
from riskframe.session import checkpoint_dir

# Simple type names as Spark prints them.
_TYPE_NAMES = {T.StringType: "string", T.IntegerType: "int", T.LongType: "bigint",
               T.DoubleType: "double", T.FloatType: "float", T.ShortType: "smallint",
               T.ByteType: "tinyint", T.BooleanType: "boolean", T.TimestampType: "timestamp",
               T.DateType: "date"}


def _type_name(dt: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dt), dt.simpleString())


def _unpivot_row(one_row: DataFrame, columns: Sequence[str], value_name: str,
                 prefix: str = "") -> DataFrame:
    """Turn a one-row frame of per-column results ``<prefix><column>`` into rows."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{prefix}{c}`").alias(value_name))
                    for c in columns])
    return one_row.select(F.inline(arr))


def table_overview(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, non_null, rows) for every column."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"nn_{c}") for c in cols])
    meta = df.sparkSession.createDataFrame(
        [(c, i, _type_name(f.dataType)) for i, (c, f) in enumerate(zip(cols, df.schema.fields))],
        "column_name string, position int, data_type string")
    nn = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`nn_{c}`").alias("non_null")) for c in cols])))
    return (meta.join(F.broadcast(nn), "column_name", "inner")
            .select("column_name", "position", "data_type", F.col("non_null").cast("long"),
                    F.col("_rows").cast("long").alias("rows")))


def null_counts(df: DataFrame) -> DataFrame:
    cols = df.columns
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return _unpivot_row(one, cols, "n_null").select("column_name", F.col("n_null").cast("long"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column (text compared as stored)."""
    # Each column is read and counted on its own: in one aggregate every row would be held once for each column.
    counts = [df.select(F.col(f"`{c}`").alias("v")).distinct().agg(F.lit(c).alias("column_name"), F.count("v").alias("n_distinct"))
              for c in df.columns]
    return reduce(DataFrame.union, counts)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column.

    Columns whose estimate is below ``exact_below`` are recounted exactly in a
    second pass; their distinct values are few, so partial aggregation keeps
    that pass cheap. Large columns keep the sketch estimate.
    """
    cols = df.columns
    est = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in cols]).first()
    small = [c for c in cols if est[c] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(exact.get(c, est[c]))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, estimate bigint")


def duplicate_count(df: DataFrame) -> DataFrame:
    """(rows, distinct_rows, duplicates); nulls compare equal."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Few rows have copies, so rows are moved first and compared where they meet.
    met = shuffled_by(df.select(*cols, F.xxhash64(*cols).alias("_place")), df.count(), "_place")
    per_row = met.groupBy("_place", *cols).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(F.sum("_c").cast("long").alias("rows"),
                       F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicates"))


def weighted_values(long_df: DataFrame) -> DataFrame:
    """(column_name, value, _c): the long values counted per distinct value, checkpointed.

    Every numeric statistic here (moments, quantiles, histograms, whiskers)
    can be read from this much smaller table, so the raw rows are scanned and
    shuffled once however many statistics follow.
    """
    checkpoint_dir(long_df.sparkSession)
    return (long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
            .checkpoint(eager=True))


def _moments(w: DataFrame) -> DataFrame:
    """count, mean, sample std, min, max per column of a weighted table (two-pass deviation)."""
    v, c = F.col("value"), F.col("_c")
    first = w.groupBy("column_name").agg(
        F.sum(c).alias("count"), (F.sum(v * c) / F.sum(c)).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    dev = (w.join(F.broadcast(first.select("column_name", F.col("mean").alias("_m"))), "column_name")
           .groupBy("column_name").agg(F.sum(c * (v - F.col("_m")) * (v - F.col("_m"))).alias("_ss")))
    return first.join(dev, "column_name").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"), "min", "max")


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column."""
    spark = df.sparkSession
    w = weighted_values(long_values(df, columns))
    mom = _moments(w)
    q = exact_quantiles(w, [0.25, 0.5, 0.75], counts=w).groupBy("column_name").agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("quantile"))).alias(n)
          for i, n in enumerate(["p25", "p50", "p75"])])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (names.join(mom, "column_name", "left").join(q, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    "mean", "std", F.col("min").cast("double"), "p25", "p50", "p75",
                    F.col("max").cast("double")))


def _bin_stats(w: DataFrame, bins: dict[str, int] | None) -> DataFrame:
    """Per column: n, min, max and the bin count (fixed, or automatic).

    Automatic: width = min(range / (log2 n + 1), 2 IQR n^(-1/3)), Sturges alone
    when IQR is 0; k = ceil(range / width), at least 1.
    """
    mom = _moments(w)
    q = exact_quantiles(w, [0.25, 0.75], counts=w).groupBy("column_name").agg(
        (F.max(F.when(F.col("_pi") == 1, F.col("quantile")))
         - F.max(F.when(F.col("_pi") == 0, F.col("quantile")))).alias("_iqr"))
    st = mom.join(q, "column_name", "left")
    rng = F.col("max") - F.col("min")
    sturges = rng / (F.log2(F.col("count")) + 1)
    fd = 2 * F.col("_iqr") * F.pow(F.col("count"), F.lit(-1.0 / 3))
    width = F.when(F.col("_iqr") > 0, F.least(sturges, fd)).otherwise(sturges)
    auto_k = F.greatest(F.lit(1), F.ceil(rng / width)).cast("int")
    fixed = F.lit(None).cast("int")
    for c, k in (bins or {}).items():
        fixed = F.when(F.col("column_name") == c, F.lit(k)).otherwise(fixed)
    k = F.when(rng == 0, F.lit(1)).otherwise(F.coalesce(fixed, auto_k))
    return st.select("column_name", "count", F.col("min").cast("double").alias("min"),
                     F.col("max").cast("double").alias("max"), k.alias("k"))


def equal_width_histogram(long_df: DataFrame, bins: dict[str, int] | None = None,
                          group_col: str = "column_name") -> DataFrame:
    """(group, bin_id, lower, upper, count); left-closed bins, the last holding the maximum.

    Edges are min + i (max - min) / k with the last edge exactly max; a
    constant group spans [v - 0.5, v + 0.5]. ``bins`` fixes k per group,
    other groups get the automatic count. Empty bins are kept.
    """
    lv = long_df.withColumnRenamed(group_col, "column_name") if group_col != "column_name" else long_df
    w = weighted_values(lv)
    st = _bin_stats(w, bins)
    return _histogram_from_stats(w, st).withColumnRenamed("column_name", group_col)


def _histogram_from_stats(w: DataFrame, st: DataFrame) -> DataFrame:
    """Bin counts of a weighted table ``w`` (column_name, value, _c) against per-column edges."""
    const = F.col("min") == F.col("max")
    lo = F.when(const, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(const, F.col("max") + 0.5).otherwise(F.col("max"))
    edges = st.select("column_name", "k", lo.alias("_lo"), hi.alias("_hi"),
                      ((hi - lo) / F.col("k")).alias("_step"))
    idx0 = F.floor((F.col("value") - F.col("_lo")) / F.col("_step")).cast("int")
    idx = F.least(F.greatest(idx0, F.lit(0)), F.col("k") - 1)

    def lower_of(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_step")

    def upper_of(i: Column) -> Column:
        return F.when(i == F.col("k") - 1, F.col("_hi")).otherwise(F.col("_lo") + (i + 1) * F.col("_step"))

    # Nudge the arithmetic index onto the bin whose computed edges hold the value.
    idx1 = F.when((F.col("_i0") > 0) & (F.col("value") < lower_of(F.col("_i0"))), F.col("_i0") - 1).otherwise(F.col("_i0"))
    idx2 = F.when((F.col("_i1") < F.col("k") - 1) & (F.col("value") >= upper_of(F.col("_i1"))), F.col("_i1") + 1).otherwise(F.col("_i1"))
    counted = (w.join(F.broadcast(edges), "column_name", "inner")
               .withColumn("_i0", idx).withColumn("_i1", idx1).withColumn("bin_id", idx2)
               .groupBy("column_name", "bin_id").agg(F.sum("_c").alias("count")))
    all_bins = edges.select("column_name", "_lo", "_hi", "_step", "k",
                            F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin_id"))
    return (all_bins.join(counted, ["column_name", "bin_id"], "left")
            .select("column_name", F.col("bin_id").cast("int"),
                    lower_of(F.col("bin_id")).alias("lower"), upper_of(F.col("bin_id")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def signed_histogram(df: DataFrame, column: str = "Amount", bins: int = 100) -> DataFrame:
    """(sign, bin_id, lower, upper, count): separate histograms of positive and negative values."""
    v = F.col(column).cast("double")
    lv = df.select(F.when(v > 0, F.lit("positive")).when(v < 0, F.lit("negative")).alias("column_name"),
                   v.alias("value")).filter(F.col("column_name").isNotNull())
    w = weighted_values(lv)
    st = _moments(w).select("column_name", "count", F.col("min").cast("double").alias("min"),
                             F.col("max").cast("double").alias("max"), F.lit(bins).alias("k"))
    return _histogram_from_stats(w, st).withColumnRenamed("column_name", "sign")


# exp(-z^2 / 2) is exactly 0.0 in double precision once |z| exceeds about 38.6.
_KERNEL_REACH = 39.0


def density_curve(long_df: DataFrame, points: int = 200, group_col: str = "column_name") -> DataFrame:
    """(series, point, x, density): Gaussian kernel density with bandwidth s n^(-1/5).

    Equal values are counted once with a weight. Each value contributes only
    to the grid points within the kernel's reach (beyond it the kernel is
    exactly zero in double precision), so the work is linear in the values
    rather than values times grid points.
    """
    lv = long_df.withColumnRenamed(group_col, "column_name") if group_col != "column_name" else long_df
    w = weighted_values(lv)
    st = _moments(w).select(F.col("column_name").alias("series"), F.col("count").alias("n"),
                            F.col("std").alias("s"), F.col("min").alias("mn"), F.col("max").alias("mx"))
    st = st.filter((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "series", "n", "mn", "mx", (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"),
        ((F.col("mx") - F.col("mn")) / F.lit(points - 1)).alias("dx"))
    weighted = w.select(F.col("column_name").alias("series"), "value", F.col("_c").alias("w"))
    reach = F.lit(_KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("mn")) / F.col("dx")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("value") + reach - F.col("mn")) / F.col("dx")).cast("int"))
    touched = (weighted.join(F.broadcast(st), "series", "inner")
               .withColumn("_a", first).withColumn("_b", last).filter(F.col("_a") <= F.col("_b"))
               .select("series", "value", "w", "n", "h", "mn", "dx",
                       F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias("point")))
    x = F.when(F.col("point") == points - 1, F.col("mx")).otherwise(F.col("mn") + F.col("point") * F.col("dx"))
    contrib = touched.join(F.broadcast(st.select("series", "mx")), "series").withColumn("x", x)
    z = (F.col("x") - F.col("value")) / F.col("h")
    sums = contrib.groupBy("series", "point").agg(F.sum(F.col("w") * F.exp(-z * z / 2)).alias("_k"))
    grid = st.select("series", "n", "h", "mn", "mx", "dx",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return (grid.join(sums, ["series", "point"], "left")
            .select("series", F.col("point").cast("int"), x.alias("x"),
                    (F.coalesce(F.col("_k"), F.lit(0.0))
                     / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value text, count, rank); rank 1 = most frequent, ties by text."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns])
    long = df.select(F.inline(arr)).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = prefix_totals(counts, [F.col("count").desc(), F.col("value")], group_cols=["column_name"],
                           index_col="_r")
    return ranked.select("column_name", "value", F.col("count").cast("long"),
                         (F.col("_r") + 1).cast("int").alias("rank"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, corr): Pearson over rows where both are non-null.

    Null, never an error, for fewer than two such rows or a constant column.
    """
    aggs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(y, x).alias(f"n|{a}|{b}"), F.regr_sxy(y, x).alias(f"sxy|{a}|{b}"),
                     F.regr_sxx(y, x).alias(f"sxx|{a}|{b}"), F.regr_syy(y, x).alias(f"syy|{a}|{b}")]
    one = df.agg(*aggs)
    rows = []
    for a in columns:
        for b in columns:
            n, sxy, sxx, syy = (F.col(f"`{k}|{a}|{b}`") for k in ("n", "sxy", "sxx", "syy"))
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            # least/greatest skip nulls, so the clamp applies only to defined values.
            r = (F.when(r.isNull(), F.lit(None).cast("double"))
                 .when(F.lit(a == b), F.lit(1.0))
                 .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
    return one.select(F.inline(F.array(*rows)))


def box_stats(long_df: DataFrame) -> DataFrame:
    """(column_name, q1, median, q3, iqr, whisker_low, whisker_high, n_low, n_high)."""
    w = weighted_values(long_df)
    q = exact_quantiles(w, [0.25, 0.5, 0.75], counts=w).groupBy("column_name").agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("quantile"))).alias(n)
          for i, n in enumerate(["q1", "median", "q3"])])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col("value")
    fences = w.join(F.broadcast(q), "column_name").groupBy("column_name").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * F.col("iqr"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("q3") + 1.5 * F.col("iqr"), v)).alias("whisker_high"))
    qf = q.join(fences, "column_name")
    counts = w.join(F.broadcast(qf.select("column_name", "whisker_low", "whisker_high")),
                    "column_name").groupBy("column_name").agg(
        F.sum(F.when(v < F.col("whisker_low"), F.col("_c")).otherwise(0)).alias("n_low"),
        F.sum(F.when(v > F.col("whisker_high"), F.col("_c")).otherwise(0)).alias("n_high"))
    return qf.join(counts, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.col("n_low").cast("long"), F.col("n_high").cast("long"))


def outlier_rows(long_df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """(key, column_name, value, side) for values beyond the whiskers of ``stats``."""
    v = F.col("value")
    side = F.when(v < F.col("whisker_low"), F.lit("low")).when(v > F.col("whisker_high"), F.lit("high"))
    return (long_df.join(F.broadcast(stats.select("column_name", "whisker_low", "whisker_high")), "column_name")
            .withColumn("side", side).filter(F.col("side").isNotNull())
            .select(key, "column_name", "value", "side"))


def approx_quartiles(long_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(column_name, p25, p50, p75) by Greenwald-Khanna; rank error at most n / accuracy."""
    return long_df.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        "column_name", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def first_last_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` distinct rows by ``order_col`` with side and rank.

    Each side is a distributed top-k (every task keeps only its own best
    rows). Repeated rows are identical copies, so the top-k is widened until it
    holds ``n`` distinct rows or the whole table; no full de-duplication
    shuffle is needed.
    """
    def side(name: str, order: Column) -> DataFrame:
        k = 4 * n
        while True:
            top = df.orderBy(order).limit(k)
            d = top.distinct()
            if d.count() >= n or top.count() < k:
                break
            k *= 4
        # At most k rows: a single ordered window is fine here.
        return (d.withColumn("rank", F.row_number().over(Window.orderBy(order)).cast("int")).filter(F.col("rank") <= n)
                .select(F.lit(name).alias("side"), "rank", *df.columns))

    return side("head", F.col(order_col).asc()).unionByName(side("tail", F.col(order_col).desc()))
