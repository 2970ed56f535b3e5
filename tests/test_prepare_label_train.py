"""Preparation, proxy label and training on small hand-made customer tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import label as lb
from riskframe.operators import prepare as pr


def test_median_imputation_even_count(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 10.0), ("e", None)], "CustomerId string, x double")
    med = pr.fit_medians(df, ["x"])
    assert med["x"] == pytest.approx(2.5)
    got = [r["x"] for r in df.select(*pr.impute_median(df, med)).collect()]
    assert got == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "CustomerId string, x double")
    med = pr.fit_medians(df, ["x"])
    m, s = pr.fit_scaling(df, med)["x"]
    got = [r[0] for r in df.select(pr.standardize(F.col("x"), med["x"], m, s)).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", 4.0)], "CustomerId string, x double")
    med = pr.fit_medians(df, ["x"])
    m, s = pr.fit_scaling(df, med)["x"]
    assert s == 1.0
    assert [r[0] for r in df.select(pr.standardize(F.col("x"), med["x"], m, s)).collect()] == [0.0, 0.0]


def _customers(spark, rows):
    return spark.createDataFrame(rows, "CustomerId string, Recency bigint, TxnCount bigint, GrossVolume bigint")


def test_proxy_label_worked_example(spark):
    c = _customers(spark, [(f"c{i}", 10 * i, i, 100 * i) for i in range(1, 7)])
    fit = lb.fit_kmeans(c)
    assigned = fit.assign(c)
    risky = lb.pick_risky(lb.cluster_profile(c, assigned).collect())["rfm_cluster"]
    labels = {r["CustomerId"]: int(r["rfm_cluster"] == risky) for r in assigned.collect()}
    assert [labels[f"c{i}"] for i in range(1, 7)] == [0, 0, 0, 0, 1, 1]


def test_kmeans_needs_three_distinct_triples(spark):
    c = _customers(spark, [("a", 1, 1, 1), ("b", 1, 1, 1), ("c", 2, 2, 2)])
    with pytest.raises(ValueError):
        lb.fit_kmeans(c)


def test_kmeans_ignores_partitioning(spark):
    rows = [(f"c{i}", (i * 37) % 90, (i * 11) % 40 + 1, (i * 7919) % 100000) for i in range(500)]
    c = _customers(spark, rows)
    a = sorted(lb.fit_kmeans(c).assign(c).collect())
    c2 = c.repartition(13, "Recency")
    b = sorted(lb.fit_kmeans(c2).assign(c2).collect())
    assert a == b


def _newton(X, y, C):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(len(w)) / C
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + reg @ w
        H = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        w = w - np.linalg.solve(H, g)
    return w


def test_prep_saves_and_reloads(spark, tmp_path):
    rows = [(f"c{i}", float(i), float(i % 5) if i % 7 else None, i % 3, "A" if i % 2 else "B", i % 2)
            for i in range(60)]
    df = spark.createDataFrame(rows, "CustomerId string, StdTxnValue double, NumUniqueProducts double, "
                                     "PreferredDayOfWeek int, PreferredProvider string, is_high_risk int")
    state = {"kind": "logit", "inputs": ["StdTxnValue"], "outputs": ["StdTxnValue"],
             "scaled": [{"name": "StdTxnValue", "median": 3.0, "mean": 2.0, "std": 0.5}]}
    import json
    prep = pr.FeaturePrep(state=json.dumps(state))
    path = str(tmp_path / "prep")
    prep.write().overwrite().save(path)
    loaded = pr.FeaturePrep.load(path)
    a = prep.transform(df).select("features").collect()
    b = loaded.transform(df).select("features").collect()
    assert a == b and loaded.output_names() == ["StdTxnValue"]
