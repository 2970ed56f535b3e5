"""Profiling edge rules and reuse of written tables."""

from __future__ import annotations

import os
import time

import pytest

from riskframe.functions.quantiles import long_values
from riskframe.operators import profile as pf
from riskframe.session import materialized


def test_constant_column_histogram_and_null_correlation(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (1, 6.0, 2.0), (1, None, 3.0)], "a int, b double, c double")
    h = pf.equal_width_histogram(long_values(df, ["a"])).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in h] == [(0.5, 1.5, 3)]
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in pf.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "b")] is None and corr[("a", "a")] is None
    assert corr[("b", "c")] == pytest.approx(1.0) and corr[("b", "b")] == 1.0


def test_histogram_counts_every_value_once(spark):
    vals = [float(v) for v in [0, 0.1, 0.2, 0.3, 1, 2, 2, 9.99, 10]]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = pf.equal_width_histogram(long_values(df, ["x"]), {"x": 10}).orderBy("bin_id").collect()
    assert sum(r["count"] for r in rows) == len(vals)
    assert rows[-1]["count"] == 2 and rows[-1]["upper"] == 10.0


def test_density_needs_spread(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 4.0)], "a double, b double")
    d = pf.density_curve(long_values(df, ["a", "b"]), 5).collect()
    assert {r["series"] for r in d} == {"b"} and len(d) == 5


def test_preview_skips_repeated_rows(spark):
    rows = [(f"T{i}", i) for i in (3, 1, 1, 1, 2, 5, 4, 4)]
    df = spark.createDataFrame(rows, "TransactionId string, v int")
    out = {(r["side"], r["rank"]): r["TransactionId"] for r in pf.first_last_rows(df, "TransactionId", 2).collect()}
    assert out == {("head", 1): "T1", ("head", 2): "T2", ("tail", 1): "T5", ("tail", 2): "T4"}


def test_written_table_is_reused_until_input_changes(spark, tmp_path):
    src = str(tmp_path / "input.parquet")
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).selectExpr("sum(x) AS s")

    assert materialized(spark, "probe", [src], build).first()["s"] == 3
    assert materialized(spark, "probe", [src], build).first()["s"] == 3
    assert len(calls) == 1
    time.sleep(1.1)
    spark.createDataFrame([(10,)], "x int").write.mode("append").parquet(src)
    assert materialized(spark, "probe", [src], build).first()["s"] == 13
    assert len(calls) == 2
    assert os.path.isdir(src)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from riskframe.plans.label import read_csv, write_csv
    # Made-up text values covering separators, quotes, line breaks, blanks and nulls.
    rows = [("a,b", 1.0 / 3, 1), ('say "hi"', -0.0, None), ("two\nlines", 1e-300, 3), ("", None, 4),
            (None, 123456789.123456789, 5), (" padded ", float("inf"), 6)]
    schema = "t string, x double, n int"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
