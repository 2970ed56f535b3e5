"""Making a newly fitted model current only if it foresees better what customers do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.calendar import utc_date
from riskframe.operators import customer as cust
from riskframe.operators import label as lb
from riskframe.operators.evaluate import roc_auc
from riskframe.operators.scoring import Scorecard
from riskframe.plans.label import labelled_customers
from riskframe.plans.models import fit_scorecard, register_tables
from riskframe.plans.scoring import customer_inputs, load_scorecard
from riskframe.plans.transactions import usable_transactions
from riskframe.session import workspace
from riskframe.sources.transactions import write_table


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with one fitted anew, on the customers who lapsed in the latest month; written.

    Both models see only what was known as the month began. The new one is
    published, beside the earlier versions, when its ROC AUC is strictly higher.
    """
    txns = usable_transactions(spark, data_dir)
    day = utc_date(F.col("TransactionStartTime"))
    month = txns.agg(F.max(F.trunc(day, "month"))).first()[0]
    customers = cust.customer_features(txns.where(day < F.lit(month)))
    assigned = lb.fit_kmeans(customers).assign(customers)
    risky = lb.pick_risky(lb.cluster_profile(customers, assigned).collect())["rfm_cluster"]
    back = txns.where(day >= F.lit(month)).select("CustomerId", F.lit(0).alias("lapsed")).distinct()
    path = workspace(spark, "promotion_customers")
    write_table(labelled_customers(customers, assigned, risky).join(back, "CustomerId", "left").fillna(1, ["lapsed"]), path)
    known = spark.read.parquet(path)

    champion = load_scorecard(spark, data_dir)
    terms, bins = fit_scorecard(spark, known.drop("lapsed"), champion.version + 1)
    models = {"champion": champion, "challenger": Scorecard.load(terms, bins)}
    inputs = customer_inputs(known, ["lapsed"])
    scores = [card.apply(inputs, ["lapsed"]).withColumn("role", F.lit(role)) for role, card in models.items()]
    auc = {r["role"]: r["roc_auc"] for r in roc_auc(scores[0].union(scores[1]), ["role"], label="lapsed").collect()}
    n, lapsed = known.agg(F.count("*"), F.sum("lapsed")).first()
    wins = auc["challenger"] is not None and auc["challenger"] > auc["champion"]
    if wins:
        register_tables(spark, data_dir, terms, bins)
    rows = [(card.version, role, n, lapsed, auc[role], (role == "challenger") == wins) for role, card in models.items()]
    path = workspace(spark, "promotions")
    write_table(spark.createDataFrame(
        rows, "model_version long, role string, n_customers long, n_lapsed long, roc_auc double, is_current boolean"), path)
    return spark.read.parquet(path)
