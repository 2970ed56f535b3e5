"""Customer features on hand-made transactions: null, tie and time rules."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators import customer as cust
from riskframe.sources.transactions import RAW_TRANSACTION_SCHEMA, clean_transactions


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(TransactionId=f"T{i}", BatchId="B", AccountId="A", SubscriptionId="S", CustomerId="C1",
                    CurrencyCode="TZS", CountryCode=255, ProviderId="ProviderId_1", ProductId="P1",
                    ProductCategory="airtime", ChannelId="ChannelId_1", Amount=10.0, Value=10,
                    TransactionStartTime="2025-01-01T00:00:00Z", PricingStrategy=1, FraudResult=0)
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_TRANSACTION_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_TRANSACTION_SCHEMA)


def test_time_parsing_rejects_malformed_text(spark):
    texts = ["2025-01-01T23:00:00Z", "2025-13-01T00:00:00Z", "2025-01-00T00:00:00Z", "2025-01-01T99:00:00Z",
             " 2025-01-01T00:00:00Z", "", "N/A", None, "2025-01-01 00:00:00", "2025-02-30T00:00:00Z"]
    raw = _raw(spark, [{"TransactionStartTime": t} for t in texts])
    kept = [r["TransactionId"] for r in clean_transactions(raw).collect()]
    assert kept == ["T0"]


def test_recency_counts_whole_days_to_snapshot(spark):
    raw = _raw(spark, [
        {"CustomerId": "C1", "TransactionStartTime": "2025-01-01T23:00:00Z"},
        {"CustomerId": None, "TransactionStartTime": "2025-01-03T01:00:00Z"},
        {"CustomerId": "C2", "TransactionStartTime": "2025-01-03T00:30:00Z"},
    ])
    got = {r["CustomerId"]: r["Recency"] for r in cust.customer_recency(clean_transactions(raw)).collect()}
    assert got == {"C1": 2, "C2": 1}


def test_modes_take_smallest_text_and_counts_ignore_nulls(spark):
    raw = _raw(spark, [
        {"ProviderId": "ProviderId_2", "Value": None, "Amount": None},
        {"ProviderId": "ProviderId_10", "Value": 5},
        {"ProviderId": "ProviderId_2", "Value": 7, "TransactionStartTime": "2025-01-01T05:00:00Z"},
        {"ProviderId": "ProviderId_10", "Value": 9, "TransactionStartTime": "2025-01-01T05:00:00Z"},
    ])
    row = cust.customer_features(clean_transactions(raw)).first()
    assert row["PreferredProvider"] == "ProviderId_10"
    assert row["TxnCount"] == 3
    assert row["GrossVolume"] == 21
    assert row["NetSpend"] == pytest.approx(30.0)
    assert row["PreferredHour"] == 0
    assert row["StdTxnValue"] == pytest.approx(2.0)


def test_single_value_has_zero_spread_and_repeats_count_once(spark):
    raw = _raw(spark, [{"TransactionId": "X", "Value": 4}, {"TransactionId": "X", "Value": 4}])
    row = cust.customer_spend(clean_transactions(raw)).first()
    assert (row["TxnCount"], row["StdTxnValue"]) == (1, 0.0)


def test_features_do_not_depend_on_partitioning(spark):
    rows = [{"TransactionId": f"T{i}", "CustomerId": f"C{i % 7}", "Value": i, "Amount": float(i),
             "ProductId": f"P{i % 3}", "TransactionStartTime": f"2025-01-{1 + i % 28:02d}T{i % 24:02d}:00:00Z"}
            for i in range(300)]
    raw = _raw(spark, rows)
    a = sorted(cust.customer_features(clean_transactions(raw)).collect())
    b = sorted(cust.customer_features(clean_transactions(raw.repartition(7, "TransactionId"))).collect())
    assert len(a) == len(b) == 7
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            # Floating sums may differ in the last bit with the order of partial results.
            assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y


def test_weekday_is_monday_zero(spark):
    # 2025-01-06 was a Monday.
    raw = _raw(spark, [{"TransactionStartTime": "2025-01-06T12:00:00Z"}])
    assert cust.customer_weekday(clean_transactions(raw)).first()["PreferredDayOfWeek"] == 0
    assert dt.date(2025, 1, 6).weekday() == 0


def test_customer_jobs_read_only_their_columns(spark, small_dir):
    from riskframe.plans import transactions
    plan = transactions.customer_fraud_count(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "FraudResult" in plan and "SubscriptionId" not in plan.split("Relation")[0]


def test_quantile_position_on_a_value_is_that_value(spark):
    from riskframe.functions.quantiles import exact_quantiles
    rows = spark.range(91).selectExpr("'x' AS column_name", "CAST(id AS DOUBLE) AS value")
    found = {r["_pi"]: r["quantile"] for r in exact_quantiles(rows, [i / 10 for i in range(11)]).collect()}
    assert found == {i: 9.0 * i for i in range(11)}


def test_features_need_only_their_inputs(spark):
    raw = _raw(spark, [{"CustomerId": c, "Value": v} for c, v in (("C1", 5), ("C1", 7), ("C2", None), (None, 3))])
    narrow = clean_transactions(raw, cust.INPUTS, "CustomerId")
    assert narrow.columns == ["TransactionId", *cust.INPUTS]
    assert sorted(cust.customer_features(narrow).collect()) == sorted(cust.customer_features(clean_transactions(raw)).collect())
