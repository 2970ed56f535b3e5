"""Customers as they stood at the start of each month, clustered for all months together.

Transactions are summed once for each customer and month. Running totals over
these sums give every customer's state at every later month, so neither the
length of the history nor the number of months makes transactions be read
again. The k-means fits of all months then advance in the same passes, each
with its own centres; these are three for each calendar month, so they can be
sent to the tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.calendar import epoch_seconds, utc_date
from riskframe.functions.ordering import prefix_totals
from riskframe.operators.customer import recency_days
from riskframe.operators.label import CENTRE_DECIMALS, K, MAX_PASSES, RFM_COLUMNS, Z_COLUMNS, nearest, pick_risky, zscores


def monthly_activity(txns: DataFrame) -> DataFrame:
    """CustomerId, month (its first day), n_values, volume, last_s of clean transactions; rows without a customer are one group."""
    start = F.col("TransactionStartTime")
    return txns.groupBy("CustomerId", F.trunc(utc_date(start), "month").alias("month")).agg(
        F.count("Value").alias("n_values"), F.coalesce(F.sum("Value"), F.lit(0)).alias("volume"), F.max(epoch_seconds(start)).alias("last_s"))


def month_starts(activity: DataFrame) -> list[tuple[date, int]]:
    """Each month with activity and the latest transaction up to its end, in order."""
    rows = activity.groupBy("month").agg(F.max("last_s").alias("last_s")).orderBy("month").collect()
    return [(r["month"], r["last_s"]) for r in rows]


def states_by_month(activity: DataFrame, months: list[tuple[date, int]]) -> DataFrame:
    """month, CustomerId, Recency, TxnCount, GrossVolume, returned: each customer seen before a month, as that month began.

    Only earlier months count, but for ``returned``, which tells whether the
    customer has a transaction in the month itself.
    """
    first_days = F.array(*[F.lit(m) for m, _ in months])
    latest = F.array(*[F.lit(s) for _, s in months])
    so_far = Window.partitionBy("CustomerId").orderBy("place")
    total = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = (activity.where(F.col("CustomerId").isNotNull())
              .withColumn("place", F.array_position(first_days, F.col("month")).cast("int") - 1)
              .select("CustomerId", "place", F.lead("place").over(so_far).alias("next_place"), F.sum("n_values").over(total).alias("TxnCount"),
                      F.sum("volume").over(total).alias("GrossVolume"), F.max("last_s").over(total).alias("last_s")))
    # A state holds until the month in which the customer returns, that one included.
    until = F.coalesce("next_place", F.lit(len(months) - 1))
    held = rolled.where(F.col("place") < until).withColumn("at", F.explode(F.sequence(F.col("place") + 1, until)))
    return held.select(F.get(first_days, F.col("at")).alias("month"), "CustomerId",
                       recency_days(F.col("last_s"), F.get(latest, F.col("at") - 1)).alias("Recency"), "TxnCount", "GrossVolume",
                       F.coalesce(F.col("at") == F.col("next_place"), F.lit(False)).alias("returned"))


def _with_zscores(states: DataFrame) -> DataFrame:
    """The states with z-scores taken within each month."""
    facts = states.groupBy("month").agg(*[e for c in RFM_COLUMNS for e in (F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    spread = lambda c: F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(1.0)
    joined = states.join(F.broadcast(facts), "month")
    return joined.select(*states.columns, *zscores(joined, {c: (F.col(f"_m_{c}"), spread(c)) for c in RFM_COLUMNS}))


def _first_centres(scored: DataFrame, k: int) -> dict[date, list[list[float]]]:
    """For each month, the means of ``k`` consecutive groups of its sorted distinct triples; months with fewer triples are left out."""
    triples = scored.select("month", *RFM_COLUMNS, *Z_COLUMNS).dropDuplicates(["month", *RFM_COLUMNS])
    ordered = prefix_totals(triples, [F.col("Recency").desc(), F.col("TxnCount").asc(), F.col("GrossVolume").asc()], group_cols=["month"], index_col="_i")
    sizes = ordered.groupBy("month").agg(F.count("*").alias("_n")).where(F.col("_n") >= k)
    base, extra, i = F.expr(f"_n div {k}"), F.col("_n") % k, F.col("_i")
    group = F.when(i < (base + 1) * extra, F.floor(i / (base + 1))).otherwise(extra + F.floor((i - (base + 1) * extra) / base))
    rows = (ordered.join(F.broadcast(sizes), "month").groupBy("month", group.cast("int").alias("g"))
            .agg(*[F.avg(z).alias(z) for z in Z_COLUMNS]).orderBy("month", "g").collect())
    centres: dict[date, list[list[float]]] = {}
    for r in rows:
        centres.setdefault(r["month"], []).append([r[z] for z in Z_COLUMNS])
    return centres


def _clusters(scored: DataFrame, centres: dict[date, list[list[float]]]) -> DataFrame:
    """The states of the months in ``centres`` with the number of the nearest one of the month."""
    table = scored.sparkSession.createDataFrame(list(centres.items()), "month date, _centres array<array<double>>")
    k = len(next(iter(centres.values())))
    at: list[list[Column]] = [[F.col("_centres")[j][d] for d in range(len(Z_COLUMNS))] for j in range(k)]
    return scored.join(F.broadcast(table), "month").withColumn("rfm_cluster", nearest(at)).drop("_centres")


def returns_by_label(states: DataFrame, k: int = K, max_passes: int = MAX_PASSES) -> list[tuple[date, int, int, int]]:
    """(month, is_high_risk, customers, returned) for both labels of each month with ``k`` distinct triples or more."""
    scored = _with_zscores(states).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = moving = _first_centres(scored, k)
        for _ in range(max_passes):
            if not moving:
                break
            means = (_clusters(scored, moving).groupBy("month", "rfm_cluster")
                     .agg(*[F.round(F.avg(c), CENTRE_DECIMALS).alias(c) for c in Z_COLUMNS]).collect())
            moved = {m: [list(c) for c in cs] for m, cs in moving.items()}
            for r in means:
                moved[r["month"]][r["rfm_cluster"]] = [r[c] for c in Z_COLUMNS]
            # A month whose centres rest is done and leaves the passes.
            moving = {m: cs for m, cs in moved.items() if cs != centres[m]}
            centres = centres | moved
        if not centres:
            return []
        found: dict[date, list] = {}
        for r in (_clusters(scored, centres).groupBy("month", "rfm_cluster")
                  .agg(F.count("*").alias("n_customers"), F.count_if("returned").alias("n_returned"), *[F.avg(c).alias(c) for c in RFM_COLUMNS]).collect()):
            found.setdefault(r["month"], []).append(r)
    finally:
        scored.unpersist()
    result = []
    for month, clusters in sorted(found.items()):
        risky = pick_risky(clusters)["rfm_cluster"]
        for label in (0, 1):
            held = [r for r in clusters if (r["rfm_cluster"] == risky) == bool(label)]
            result.append((month, label, sum(r["n_customers"] for r in held), sum(r["n_returned"] for r in held)))
    return result
