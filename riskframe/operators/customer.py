"""Per-customer behavioural features from clean transactions.

All fifteen features come out of one ``groupBy(CustomerId).agg``: sums,
counts and moments combine map-side, and the modes and distinct counts are
built-in aggregates with partial aggregation, so a customer holding a large
share of all rows never reaches one task as raw rows. The snapshot time is the
maximum over the same grouped table, so the transactions are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.calendar import SECONDS_PER_DAY, epoch_seconds, utc_day, utc_hour, utc_month, utc_weekday, utc_year
from riskframe.session import checkpoint_dir

# Output columns of the customer table, in order.
CUSTOMER_FEATURES = [
    "NetSpend", "GrossVolume", "TxnCount", "AvgTxnValue", "StdTxnValue",
    "NumUniqueProducts", "NumUniqueCategories", "NumUniqueChannels",
    "PreferredProvider", "FraudCount", "PreferredHour", "MostCommonPricingStrategy",
    "PreferredChannel", "Recency", "PreferredDayOfWeek",
]
TEXT_FEATURES = ["PreferredProvider", "PreferredChannel"]
NUMERIC_FEATURES = [c for c in CUSTOMER_FEATURES if c not in TEXT_FEATURES]
UNKNOWN = "Unknown"
# The columns of a transaction that the features are made of.
INPUTS = ["CustomerId", "Amount", "Value", "ProductId", "ProductCategory", "ChannelId", "ProviderId", "TransactionStartTime",
          "PricingStrategy", "FraudResult"]


def time_features(txns: DataFrame) -> DataFrame:
    """Add TransactionHour, TransactionDay, TransactionMonth and TransactionYear (UTC)."""
    ts = F.col("TransactionStartTime")
    return txns.withColumns({
        "TransactionHour": utc_hour(ts),
        "TransactionDay": utc_day(ts),
        "TransactionMonth": utc_month(ts),
        "TransactionYear": utc_year(ts),
    })


def _hour(txns: DataFrame) -> Column:
    if "TransactionHour" in txns.columns:
        return F.col("TransactionHour").cast("int")
    return utc_hour(F.col("TransactionStartTime"))


def spend_aggs() -> list[Column]:
    v = F.col("Value")
    return [
        F.coalesce(F.sum("Amount"), F.lit(0.0)).cast("double").alias("NetSpend"),
        F.coalesce(F.sum(v), F.lit(0)).cast("long").alias("GrossVolume"),
        F.count(v).alias("TxnCount"),
        F.avg(v).alias("AvgTxnValue"),
        F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("StdTxnValue"),
    ]


def diversity_aggs() -> list[Column]:
    # Products, categories and channels are catalogue dimensions, so a customer's sets stay
    # small; collecting them keeps partial aggregation and avoids the row-multiplying Expand
    # that several DISTINCT aggregates in one grouping would plan.
    return [
        F.size(F.collect_set("ProductId")).cast("long").alias("NumUniqueProducts"),
        F.size(F.collect_set("ProductCategory")).cast("long").alias("NumUniqueCategories"),
        F.size(F.collect_set("ChannelId")).cast("long").alias("NumUniqueChannels"),
    ]


def preference_aggs(hour: Column) -> list[Column]:
    return [
        F.coalesce(F.mode("ProviderId", True), F.lit(UNKNOWN)).alias("PreferredProvider"),
        F.coalesce(F.mode("ChannelId", True), F.lit(UNKNOWN)).alias("PreferredChannel"),
        F.coalesce(F.mode(hour, True), F.lit(-1)).cast("int").alias("PreferredHour"),
        F.coalesce(F.mode("PricingStrategy", True), F.lit(-1)).cast("int").alias("MostCommonPricingStrategy"),
    ]


def fraud_aggs() -> list[Column]:
    return [F.coalesce(F.sum("FraudResult"), F.lit(0)).cast("long").alias("FraudCount")]


def weekday_aggs() -> list[Column]:
    wd = utc_weekday(F.col("TransactionStartTime"))
    return [F.coalesce(F.mode(wd, True), F.lit(-1)).cast("int").alias("PreferredDayOfWeek")]


def _customers(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("CustomerId").isNotNull())


def customer_spend(txns: DataFrame) -> DataFrame:
    return _customers(txns).groupBy("CustomerId").agg(*spend_aggs())


def customer_diversity(txns: DataFrame) -> DataFrame:
    return _customers(txns).groupBy("CustomerId").agg(*diversity_aggs())


def customer_preferences(txns: DataFrame) -> DataFrame:
    return _customers(txns).groupBy("CustomerId").agg(*preference_aggs(_hour(txns))).select(
        "CustomerId", "PreferredProvider", "PreferredChannel", "PreferredHour", "MostCommonPricingStrategy")


def customer_fraud_count(txns: DataFrame) -> DataFrame:
    return _customers(txns).groupBy("CustomerId").agg(*fraud_aggs())


def customer_weekday(txns: DataFrame) -> DataFrame:
    return _customers(txns).groupBy("CustomerId").agg(*weekday_aggs())


def _snapshot(txns: DataFrame) -> DataFrame:
    """One row: the latest start time over all usable rows (null customers included)."""
    return txns.agg(F.max(epoch_seconds(F.col("TransactionStartTime"))).alias("_latest_s"))


def recency_days(last_s: Column, latest_s: Column) -> Column:
    # Whole 24-hour periods from the last transaction to latest + 24 h.
    return (F.floor((latest_s + F.lit(SECONDS_PER_DAY) - last_s) / F.lit(SECONDS_PER_DAY))).cast("long")


def customer_recency(txns: DataFrame) -> DataFrame:
    last = _customers(txns).groupBy("CustomerId").agg(
        F.max("TransactionStartTime").alias("LastTxnTime"))
    snap = F.broadcast(_snapshot(txns))
    return (last.crossJoin(snap)
            .select("CustomerId", "LastTxnTime",
                    recency_days(epoch_seconds(F.col("LastTxnTime")), F.col("_latest_s")).alias("Recency")))


def customer_features(txns: DataFrame) -> DataFrame:
    """The customer table: one row per non-null CustomerId with all 15 features.

    Expects clean transactions (timestamp ``TransactionStartTime``). A supplied
    ``TransactionHour`` column is used for the preferred hour; otherwise the
    UTC hour of the start time.

    One grouped aggregate also keeps the group of rows without a customer, so
    the snapshot (the latest time over all rows) is the maximum over the
    groups. The grouped table is checkpointed, which cuts its lineage and lets
    the snapshot and the output read it without a second scan of the
    transactions.
    """
    hour = _hour(txns)
    checkpoint_dir(txns.sparkSession)
    agg = txns.groupBy("CustomerId").agg(
        *spend_aggs(), *diversity_aggs(), *preference_aggs(hour), *fraud_aggs(), *weekday_aggs(),
        F.max(epoch_seconds(F.col("TransactionStartTime"))).alias("_last_s")).checkpoint(eager=True)
    latest = agg.agg(F.max("_last_s")).first()[0]
    out = (agg.filter(F.col("CustomerId").isNotNull())
           .withColumn("Recency", recency_days(F.col("_last_s"), F.lit(latest).cast("long"))))
    return out.select("CustomerId", *CUSTOMER_FEATURES)
