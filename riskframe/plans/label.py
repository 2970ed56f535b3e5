"""Jobs that derive the proxy risk label from the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import backtest as bt
from riskframe.operators import label as lb
from riskframe.operators.customer import CUSTOMER_FEATURES
from riskframe.plans.transactions import TXN_TABLE, customer_features, usable_transactions
from riskframe.session import materialized, table_path, workspace
from riskframe.sources.transactions import write_table

LABEL = "is_high_risk"


def _fit(spark: SparkSession, data_dir: str):
    """Customer table and its final k-means assignment (written once per input state)."""
    customers = customer_features(spark, data_dir)

    def build() -> DataFrame:
        return lb.fit_kmeans(customers).assign(customers)

    assigned = materialized(spark, "rfm_assignment", [table_path(data_dir, TXN_TABLE)], build)
    return customers, assigned


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.rfm_scaled(customer_features(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, assigned = _fit(spark, data_dir)
    return assigned


def rfm_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, assigned = _fit(spark, data_dir)
    return lb.cluster_profile(customers, assigned)


def risky_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, assigned = _fit(spark, data_dir)
    profile = lb.cluster_profile(customers, assigned)
    r = lb.pick_risky(profile.collect())
    return spark.createDataFrame([r], profile.schema)


def labelled_customers(customers: DataFrame, assigned: DataFrame, risky: int) -> DataFrame:
    return (customers.join(assigned, "CustomerId")
            .withColumn(LABEL, (F.col("rfm_cluster") == F.lit(risky)).cast("int"))
            .select("CustomerId", *CUSTOMER_FEATURES, LABEL))


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the least engaged cluster high risk; write and return the labelled customer table."""
    def build() -> DataFrame:
        customers, assigned = _fit(spark, data_dir)
        profile = lb.cluster_profile(customers, assigned)
        risky = lb.pick_risky(profile.collect())["rfm_cluster"]
        return labelled_customers(customers, assigned, risky)

    return materialized(spark, "labelled_customers", [table_path(data_dir, TXN_TABLE)], build)


def high_risk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten high-risk customers by CustomerId (a distributed top-k)."""
    top = proxy_label(spark, data_dir).filter(F.col(LABEL) == 1).orderBy("CustomerId").limit(10)
    return top.select(F.row_number().over(Window.orderBy("CustomerId")).cast("int").alias("rank"),
                      "CustomerId", *CUSTOMER_FEATURES)


LABELLED_SCHEMA = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("NetSpend", T.DoubleType()),
    T.StructField("GrossVolume", T.LongType()),
    T.StructField("TxnCount", T.LongType()),
    T.StructField("AvgTxnValue", T.DoubleType()),
    T.StructField("StdTxnValue", T.DoubleType()),
    T.StructField("NumUniqueProducts", T.LongType()),
    T.StructField("NumUniqueCategories", T.LongType()),
    T.StructField("NumUniqueChannels", T.LongType()),
    T.StructField("PreferredProvider", T.StringType()),
    T.StructField("FraudCount", T.LongType()),
    T.StructField("PreferredHour", T.IntegerType()),
    T.StructField("MostCommonPricingStrategy", T.IntegerType()),
    T.StructField("PreferredChannel", T.StringType()),
    T.StructField("Recency", T.LongType()),
    T.StructField("PreferredDayOfWeek", T.IntegerType()),
    T.StructField(LABEL, T.IntegerType()),
])


# Read-side stand-in for a quoted empty field, so that it stays apart from an empty (null) field.
_QUOTED_EMPTY = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV folder; text with commas, quotes or line breaks quoted; null as an empty field.

    Empty strings are written as a quoted empty field so that they read back
    as empty text, not null; blanks around text are kept; doubles are written
    in their shortest round-trip form.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", '""').option("quoteAll", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with the declared types."""
    df = (spark.read.schema(schema).option("header", True).option("nullValue", "")
          .option("emptyValue", _QUOTED_EMPTY).option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST").csv(path))
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)) for c in text})


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled customers as a headered CSV folder and read it back with the declared types."""
    path = workspace(spark, "labelled_customers_csv")
    write_csv(proxy_label(spark, data_dir), path)
    return read_csv(spark, path, LABELLED_SCHEMA)


def proxy_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month: customers by the label they had as it began, and how many of them returned during it; written."""
    activity_path, states_path, path = (workspace(spark, n) for n in ("monthly_activity", "monthly_states", "label_backtest"))
    write_table(bt.monthly_activity(usable_transactions(spark, data_dir, "CustomerId", "Value", "TransactionStartTime")), activity_path)
    activity = spark.read.parquet(activity_path)
    months = bt.month_starts(activity)
    rows = []
    if months:
        write_table(bt.states_by_month(activity, months), states_path)
        rows = bt.returns_by_label(spark.read.parquet(states_path))
    counts = spark.createDataFrame(rows, "month date, is_high_risk int, n_customers long, n_returned long")
    write_table(counts.withColumn("return_rate", F.try_divide("n_returned", "n_customers")), path)
    return spark.read.parquet(path)
