"""Copies are found after one shuffle, and a customer's rows meet in one place unless they are very many."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.functions.gathering import place_of, shuffled_by
from riskframe.operators import profile as pf
from riskframe.sources.transactions import RAW_COLUMNS, RAW_TRANSACTION_SCHEMA, clean_transactions


def _transactions(spark, rows):
    """Made-up transactions 0, 1, ... of the customers in ``rows``, each delivered twice."""
    made = spark.createDataFrame([(f"T{i}", c) for i, c in enumerate(rows)] * 2, "TransactionId string, CustomerId string")
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit("2025-01-01T00:00:00Z" if f.name == "TransactionStartTime" else 1)
                         .cast(f.dataType).alias(f.name) for f in RAW_TRANSACTION_SCHEMA.fields])


def _before_shuffle(df) -> str:
    """The plan of what happens to rows before they are shuffled first."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_rows_of_a_customer_meet_unless_very_many(spark):
    raw = _transactions(spark, ["much"] * 300 + [f"C{i % 100}" for i in range(300)] + [None] * 5)
    place, rows = place_of(raw, "CustomerId", "TransactionId")
    assert rows == 1210
    places = {r["CustomerId"]: r["n"] for r in raw.groupBy("CustomerId").agg(F.count_distinct(place).alias("n")).collect()}
    assert places.pop("much") == 300
    assert set(places.values()) == {1} and len(places) == 101


def test_copies_collapse_after_the_only_shuffle(spark):
    raw = _transactions(spark, ["much"] * 300 + [f"C{i % 100}" for i in range(300)] + [None] * 5)
    clean = clean_transactions(raw, RAW_COLUMNS, "CustomerId")
    assert clean.columns == RAW_COLUMNS
    assert clean.count() == clean.select("TransactionId").distinct().count() == 605
    assert "Aggregate" not in _before_shuffle(clean)


def test_ingestion_holds_no_rows_before_the_shuffle(spark):
    clean = clean_transactions(_transactions(spark, ["A", "B", None]))
    assert clean.count() == 3
    assert "Aggregate" not in _before_shuffle(clean)


def test_each_column_is_counted_on_its_own(spark):
    raw = _transactions(spark, ["A", "B", "A", None])
    counts = pf.distinct_counts(raw)
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    found = {r["column_name"]: r["n_distinct"] for r in counts.collect()}
    assert (found["TransactionId"], found["CustomerId"], found["Amount"]) == (4, 2, 1)


def test_copies_of_whole_rows_are_counted_after_a_shuffle(spark):
    counts = pf.duplicate_count(_transactions(spark, ["A", "B", "A", None]))
    assert counts.first() == (8, 4, 4)
    assert "Aggregate" not in _before_shuffle(counts)


def test_large_tables_get_more_partitions(spark):
    assert shuffled_by(spark.range(10), 20_000_000, "id").rdd.getNumPartitions() == 100


def test_a_task_gets_as_many_rows_of_small_tables_as_of_large_ones(spark):
    assert [shuffled_by(spark.range(10), n, "id").rdd.getNumPartitions() for n in (0, 300_000, 3_000_000)] == [1, 2, 15]
