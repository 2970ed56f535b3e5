"""The monthly backtest against labelling each month's customers from its own earlier transactions."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskframe.operators import backtest as bt
from riskframe.operators import customer as cust
from riskframe.operators import label as lb
from riskframe.plans.label import proxy_label_backtest
from riskframe.plans.transactions import usable_transactions


def labelled_alone(txns, first_day):
    """Customers and returned ones by label, from a separate fit on the transactions before one month."""
    start = F.lit(datetime(first_day.year, first_day.month, 1, tzinfo=timezone.utc))
    customers = cust.customer_features(txns.where(F.col("TransactionStartTime") < start))
    if customers.select(*lb.RFM_COLUMNS).distinct().count() < lb.K:
        return []
    assigned = lb.fit_kmeans(customers).assign(customers)
    risky = lb.pick_risky(lb.cluster_profile(customers, assigned).collect())["rfm_cluster"]
    back = txns.where((F.col("TransactionStartTime") >= start) & (F.trunc("TransactionStartTime", "month") == F.lit(first_day))).select("CustomerId").distinct()
    rows = assigned.join(back.withColumn("back", F.lit(1)), "CustomerId", "left").select((F.col("rfm_cluster") == risky).cast("int").alias("l"), "back").collect()
    return [(first_day, label, sum(r["l"] == label for r in rows), sum(r["l"] == label and r["back"] == 1 for r in rows)) for label in (0, 1)]


def test_all_months_together_equal_each_month_alone(spark, small_dir):
    txns = usable_transactions(spark, small_dir).persist()
    months = [r[0] for r in txns.select(F.trunc("TransactionStartTime", "month").alias("m")).distinct().orderBy("m").collect()]
    want = [row for m in months for row in labelled_alone(txns, m)]
    got = proxy_label_backtest(spark, small_dir).orderBy("month", "is_high_risk").collect()
    assert len(want) > 2 and [tuple(r)[:4] for r in got] == want
    assert all(r["return_rate"] == (r["n_returned"] / r["n_customers"] if r["n_customers"] else None) for r in got)
    txns.unpersist()


@pytest.fixture
def history(spark):
    """Made-up transactions of seven customers over five months with one empty month between."""
    rows = [(f"C{c}", 10 * c + m, datetime(2025, m, 1 + c, tzinfo=timezone.utc)) for c in range(1, 8) for m in (1, 2, 4, 5) if (c * m) % 3 or m == 1]
    return rows + [(None, 5, datetime(2025, 2, 28, tzinfo=timezone.utc)), ("C1", None, datetime(2025, 2, 3, tzinfo=timezone.utc))]


def backtest(spark, rows):
    activity = bt.monthly_activity(spark.createDataFrame(rows, "CustomerId string, Value long, TransactionStartTime timestamp"))
    return {r[:2]: r[2:] for r in bt.returns_by_label(bt.states_by_month(activity, bt.month_starts(activity)))}


def test_later_transactions_change_no_earlier_label(spark, history):
    whole = backtest(spark, history)
    assert sorted({m.month for m, _ in whole}) == [2, 4, 5]
    assert all(whole[m, 0][0] + whole[m, 1][0] == 7 for m, _ in whole)
    until_april = backtest(spark, [r for r in history if r[2].month < 5] + [("C1", 10 ** 6, datetime(2025, 4, 30, tzinfo=timezone.utc))] * 50)
    assert {k: v[0] for k, v in until_april.items()} == {k: v[0] for k, v in whole.items() if k[0].month < 5}


def test_months_with_few_different_customers_have_no_rows(spark, history):
    assert backtest(spark, [r for r in history if r[0] in ("C1", "C2", None)]) == {}
