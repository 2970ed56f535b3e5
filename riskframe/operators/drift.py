"""Population stability index: how far binned values have moved from a base population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.binning import COUNT_SMOOTHING


def stability_index(base: DataFrame, current: DataFrame, sizes: DataFrame, period: str = "month") -> DataFrame:
    """(period, feature, n, psi) for each feature and period of ``current``.

    ``base`` has a row (feature, bin) for each member and feature, ``current``
    the same with its period; a null bin is a group of its own. ``sizes`` has the
    number of bins ``k`` of each feature. With K = k + 1 groups, shares are
    (count + 0.7) / (total + 0.7 K), and empty groups count as well.
    """
    expected = base.groupBy("feature", "bin").agg(F.count("*").alias("e"))
    actual = current.groupBy(period, "feature", "bin").agg(F.count("*").alias("a"))
    members = actual.groupBy(period, "feature").agg(F.sum("a").alias("n"))
    base_members = expected.groupBy("feature").agg(F.sum("e").alias("base_n"))
    groups = (actual.withColumn("e", F.lit(0))
              .unionByName(members.select(period, "feature").join(expected, "feature").withColumn("a", F.lit(0)))
              .groupBy(period, "feature", "bin").agg(F.sum("a").alias("a"), F.sum("e").alias("e")))
    totals = (members.join(sizes.select("feature", (F.col("k") + 1).alias("groups")), "feature")
              .join(base_members, "feature", "left").fillna(0, ["base_n"]))

    def part(a, e):
        share_a = (a + COUNT_SMOOTHING) / (F.col("n") + COUNT_SMOOTHING * F.col("groups"))
        share_e = (e + COUNT_SMOOTHING) / (F.col("base_n") + COUNT_SMOOTHING * F.col("groups"))
        return (share_a - share_e) * F.log(share_a / share_e)

    return (groups.join(totals, [period, "feature"])
            .groupBy(period, "feature", "n", "base_n", "groups")
            .agg(F.sum(part(F.col("a"), F.col("e"))).alias("seen"), F.count("*").alias("n_seen"))
            .select(period, "feature", "n",
                    (F.col("seen") + (F.col("groups") - F.col("n_seen")) * part(F.lit(0), F.lit(0))).alias("psi")))
