"""Binning and weight of evidence on small hand-made tables."""

from __future__ import annotations

import pytest

from riskframe.operators import binning as bn


def test_quantile_edges_interpolate(spark):
    df = spark.createDataFrame([(f"c{i}", float(v), 0) for i, v in enumerate([100, 200, 300, 400, 500, 600])],
                               "CustomerId string, x double, y int")
    long_df = bn.numeric_long(df, ["x"], "y")
    b = bn.quantile_bins(long_df, 3)["x"]
    edges = [b.lower[0], *b.upper]
    assert edges == pytest.approx([100, 266.6666667, 433.3333333, 600])
    counts = bn.bin_counts(long_df, {"x": b}, "y").orderBy("bin_id").collect()
    assert [r["count"] for r in counts] == [2, 2, 2]


def test_categorical_woe_worked_example(spark):
    df = spark.createDataFrame(list(zip([f"c{i}" for i in range(6)], "ABABCC", [0, 1, 0, 1, 0, 1])),
                               "CustomerId string, f string, y int")
    t = {r["bin"]: r for r in bn.woe_table_categorical(df, ["f"], "y").collect()}
    assert t["A"]["woe"] == pytest.approx(0.479573, abs=1e-6)
    assert t["B"]["woe"] == pytest.approx(-0.479573, abs=1e-6)
    assert t["C"]["woe"] == pytest.approx(0.0, abs=1e-12)
    assert sum(r["iv"] for r in t.values()) == pytest.approx(0.37614, abs=1e-5)


def test_uniform_bins_constant_feature(spark):
    df = spark.createDataFrame([("a", 5.0, 0), ("b", 5.0, 1)], "CustomerId string, x double, y int")
    long_df = bn.numeric_long(df, ["x"], "y")
    b = bn.uniform_bins(long_df, 5)["x"]
    assert b.lower[0] == pytest.approx(4.995) and b.upper[-1] == pytest.approx(5.005)
    counts = bn.bin_counts(long_df, {"x": b}, "y").collect()
    assert sum(r["count"] for r in counts) == 2 and len(counts) == 5


def test_monotonic_bins_are_monotone_and_iv_nonnegative(spark):
    import random
    rng = random.Random(5)
    rows = []
    for i in range(400):
        x = rng.random() * 100
        rows.append((f"c{i}", x, 1 if rng.random() < x / 120 else 0))
    df = spark.createDataFrame(rows, "CustomerId string, x double, y int")
    long_df = bn.numeric_long(df, ["x"], "y")
    bins = bn.monotonic_bins(long_df, "y")
    table = bn.monotonic_bin_table(long_df, bins, "y").orderBy("bin_id").collect()
    rates = [r["bad_rate"] for r in table if r["n_rows"] > 0]
    assert rates == sorted(rates) or rates == sorted(rates, reverse=True)
    assert table[0]["lower"] is None and table[-1]["upper"] is None
    assert sum(r["n_rows"] for r in table) == 400
    G, B = bn.target_totals(df, "y")
    woe = bn.woe_table_monotonic(long_df, bins, "y", G, B).collect()
    assert all(r["iv"] >= 0 for r in woe)


def test_few_values_get_one_bin_each(spark):
    df = spark.createDataFrame([(f"c{i}", float(i % 3), i % 2) for i in range(30)], "CustomerId string, x double, y int")
    bins = bn.monotonic_bins(bn.numeric_long(df, ["x"], "y"), "y")["x"]
    assert bins.lower == [None, 0.0, 1.0] and bins.upper == [0.0, 1.0, None] and bins.q is None


def test_woe_fit_round_trip_and_unseen_values(spark):
    df = spark.createDataFrame(
        [(f"c{i}", float(i), "A" if i % 2 else "B", i % 2) for i in range(40)],
        "CustomerId string, x double, t string, y int")
    fit = bn.fit_woe(df, ["x", "t"], ["t"], "y")
    again = bn.WoeFit.from_json(fit.to_json(), fit.categories)
    probe = spark.createDataFrame([(None, "a"), (3.0, "A"), (None, None)], "x double, t string")
    a = {(r["x"], r["t"]): r for r in fit.encode(probe).collect()}
    assert a == {(r["x"], r["t"]): r for r in again.encode(probe).collect()} and len(a) == 3
    assert a[None, "a"]["x_woe"] == 0.0 and a[None, "a"]["t_woe"] == 0.0 and a[None, None]["t_woe"] == 0.0
    assert a[3.0, "A"]["t_woe"] != 0.0


def test_woe_strategies(spark):
    df = spark.createDataFrame([(f"c{i}", float(i), i % 3 == 0 and 1 or 0) for i in range(60)],
                               "CustomerId string, x double, y int")
    for strategy in ("monotonic", "quantile", "uniform"):
        fit = bn.fit_woe(df, ["x"], [], "y", strategy=strategy, bins=4)
        assert len(fit.numeric_woe["x"]) == len(fit.numeric["x"].lower) > 0
    with pytest.raises(ValueError):
        bn.fit_woe(df, ["x"], [], "y", strategy="kmeans")
