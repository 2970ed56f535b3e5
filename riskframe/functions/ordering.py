"""Running totals and ranks over a global order without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
``prefix_totals`` instead range-partitions the rows on the order, numbers and
sums inside each range with an ordinary partitioned window, and adds the
totals of all earlier ranges, which form a table of at most
``groups x buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_totals(df: DataFrame, order_by: Sequence[Column], sum_cols: Sequence[str] = (),
                  group_cols: Sequence[str] = (), buckets: int | None = None,
                  index_col: str = "_idx", before_prefix: str = "_before_") -> DataFrame:
    """Add each row's 0-based position in ``order_by`` within its group, and
    for every column in ``sum_cols`` the sum over the rows before it.

    ``order_by`` must be a total order within a group (add a unique key as the
    last term) so that positions are reproducible.
    """
    nb = buckets or _default_buckets(df)
    gcols = [F.col(g) for g in group_cols]
    # Range bounds come from a sample whose rows depend on the arrival order of the
    # input, so the bucketed rows are checkpointed once: the per-bucket rows and the
    # bucket totals below must see the very same bucketing.
    checkpoint_dir(df.sparkSession)
    keyed = (df.repartitionByRange(nb, *gcols, *order_by)
             .withColumn("_bucket", F.spark_partition_id())
             .checkpoint(eager=True))
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_by)
    w_prev = w_in.rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select(
        "*",
        (F.row_number().over(w_in) - 1).alias("_in_idx"),
        *[F.coalesce(F.sum(c).over(w_prev), F.lit(0)).alias(f"_in_{c}") for c in sum_cols])
    sizes = keyed.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_tot_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    out = local.join(offsets, [*group_cols, "_bucket"], "inner")
    out = out.withColumn(index_col, F.col("_off_n") + F.col("_in_idx"))
    for c in sum_cols:
        out = out.withColumn(f"{before_prefix}{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    drop = ["_bucket", "_in_idx", "_off_n", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols]]
    return out.drop(*drop)
