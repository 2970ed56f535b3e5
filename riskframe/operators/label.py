"""Stand-in risk label: k-means on recency, frequency and monetary z-scores.

The data has no default flag, so customers are clustered on Recency,
TxnCount and GrossVolume, and the least engaged cluster (highest mean
recency, then lowest frequency and spend) is labelled high risk.

Lloyd's algorithm runs as DataFrame aggregates: each pass is one
``groupBy(cluster).avg`` over the persisted z-score table, with the three
centres passed in as literals. Only the centres (k x 3 numbers) reach the
driver. The start is deterministic (means of consecutive thirds of the sorted
distinct triples) and centres are rounded after each pass, so the result does
not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ordering import prefix_totals

RFM_COLUMNS = ["Recency", "TxnCount", "GrossVolume"]
Z_COLUMNS = [f"{c}_z" for c in RFM_COLUMNS]
K = 3
MAX_PASSES = 300
CENTRE_DECIMALS = 9


def zscore_params(customers: DataFrame, columns: list[str] = RFM_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation (0 replaced by 1) per column."""
    row = customers.agg(*[e for c in columns for e in (F.avg(c).alias(f"m_{c}"),
                                                       F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not sd else sd)
    return out


def zscores(df: DataFrame, params: dict[str, tuple[float, float]]) -> list[Column]:
    return [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"{c}_z") for c, (m, s) in params.items()]


def rfm_scaled(customers: DataFrame) -> DataFrame:
    """(CustomerId, Recency_z, TxnCount_z, GrossVolume_z)."""
    return customers.select("CustomerId", *zscores(customers, zscore_params(customers)))


def initial_centres(customers: DataFrame, params: dict[str, tuple[float, float]], k: int = K) -> list[list[float]]:
    """Means of the z-scores of k consecutive groups of the sorted distinct triples.

    Triples sort by Recency descending, then TxnCount and GrossVolume
    ascending; group sizes differ by at most one, earlier groups larger.
    """
    triples = customers.select(*RFM_COLUMNS).distinct()
    n = triples.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} distinct (Recency, TxnCount, GrossVolume) triples, got {n}")
    ordered = prefix_totals(triples, [F.col("Recency").desc(), F.col("TxnCount").asc(), F.col("GrossVolume").asc()],
                            index_col="_i")
    base, extra = divmod(n, k)
    i = F.col("_i")
    group = F.when(i < F.lit((base + 1) * extra), F.floor(i / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((i - F.lit((base + 1) * extra)) / F.lit(base)))
    rows = (ordered.select(group.cast("int").alias("g"), *zscores(ordered, params))
            .groupBy("g").agg(*[F.avg(z).alias(z) for z in Z_COLUMNS]).collect())
    by_g = {r["g"]: [r[z] for z in Z_COLUMNS] for r in rows}
    return [by_g[g] for g in range(k)]


def nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance, ties to the lowest index."""
    def dist(c: list[float]) -> Column:
        return sum(((F.col(z) - F.lit(v)) ** 2 for z, v in zip(Z_COLUMNS, c)), F.lit(0.0))

    ds = [dist(c) for c in centres]
    best_i, best_d = F.lit(0), ds[0]
    for j in range(1, len(ds)):
        closer = ds[j] < best_d
        best_i = F.when(closer, F.lit(j)).otherwise(best_i)
        best_d = F.when(closer, ds[j]).otherwise(best_d)
    return best_i.cast("int")


@dataclass
class KMeansFit:
    centres: list[list[float]]
    passes: int
    params: dict[str, tuple[float, float]]

    def assign(self, customers: DataFrame) -> DataFrame:
        """(CustomerId, rfm_cluster) by the nearest final centre."""
        z = customers.select("CustomerId", *zscores(customers, self.params))
        return z.select("CustomerId", nearest(self.centres).alias("rfm_cluster"))


def fit_kmeans(customers: DataFrame, k: int = K, max_passes: int = MAX_PASSES) -> KMeansFit:
    params = zscore_params(customers)
    centres = initial_centres(customers, params, k)
    z = customers.select(*zscores(customers, params)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        passes = 0
        while passes < max_passes:
            passes += 1
            rows = (z.select(nearest(centres).alias("_k"), *Z_COLUMNS).groupBy("_k")
                    .agg(*[F.round(F.avg(c), CENTRE_DECIMALS).alias(c) for c in Z_COLUMNS]).collect())
            moved = [list(c) for c in centres]
            for r in rows:
                moved[r["_k"]] = [r[c] for c in Z_COLUMNS]
            if moved == centres:
                break
            centres = moved
    finally:
        z.unpersist()
    return KMeansFit(centres=centres, passes=passes, params=params)


def cluster_profile(customers: DataFrame, assigned: DataFrame, k: int = K) -> DataFrame:
    """(rfm_cluster, n_customers, Recency, TxnCount, GrossVolume) for clusters 0..k-1, empty ones included."""
    spark = customers.sparkSession
    stats = (customers.select("CustomerId", *RFM_COLUMNS).join(assigned, "CustomerId")
             .groupBy("rfm_cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                         *[F.avg(F.col(c).cast("double")).alias(c) for c in RFM_COLUMNS]))
    ids = spark.range(k).select(F.col("id").cast("int").alias("rfm_cluster"))
    return (ids.join(F.broadcast(stats), "rfm_cluster", "left")
            .select("rfm_cluster", F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
                    *RFM_COLUMNS))


def pick_risky(profile_rows: list) -> dict:
    """The non-empty cluster with the highest mean Recency, then lowest TxnCount, GrossVolume, number."""
    live = [r for r in profile_rows if r["n_customers"] > 0]
    return min(live, key=lambda r: (-r["Recency"], r["TxnCount"], r["GrossVolume"], r["rfm_cluster"])).asDict()
