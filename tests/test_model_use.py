"""Explaining scores, watching inputs drift, retraining, and the model without the inputs of its label."""

from __future__ import annotations

import math

import pytest

from riskframe.operators.drift import stability_index
from riskframe.plans.models import leakage_audit, retrain_and_score


def test_stability_index_counts_empty_and_null_groups(spark):
    base = spark.createDataFrame([("f", "a")] * 6 + [("f", None)] * 2, "feature string, bin string")
    current = spark.createDataFrame([(1, "f", "a")] * 6 + [(1, "f", None)] * 2 + [(2, "f", "b")] * 3, "month int, feature string, bin string")
    sizes = spark.createDataFrame([("f", 3)], "feature string, k long")
    got = {r.month: (r.n, r.psi) for r in stability_index(base, current, sizes).collect()}
    assert got[1] == (8, pytest.approx(0.0, abs=1e-12))
    pairs = [((a + 0.7) / (3 + 2.8), (e + 0.7) / (8 + 2.8)) for a, e in ((0, 6), (3, 0), (0, 0), (0, 2))]
    assert got[2] == (3, pytest.approx(sum((a - e) * math.log(a / e) for a, e in pairs)))


def test_leakage_audit_leaves_the_label_inputs_out(spark, small_dir):
    rows = {r.feature_set: r for r in leakage_audit(spark, small_dir).collect()}
    assert {k: r.n_features for k, r in rows.items()} == {"all": 13, "without_label_inputs": 10}
    for r in rows.values():
        assert r.n_test == 20 and all(0 <= r[m] <= 1 for m in ("accuracy", "precision", "recall", "f1"))
