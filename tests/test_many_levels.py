"""A preparation with very many levels: fitted, saved, reloaded, used for training and for scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import prepare as pr

LEVELS = 50_000


@pytest.fixture(scope="module")
def shops(spark):
    """Two rows for each of 50,000 shops, a numeric code, and an amount; null now and then."""
    return spark.range(2 * LEVELS).select(
        F.format_string("C%06d", "id").alias("CustomerId"), F.format_string("shop %05d", F.col("id") % LEVELS).alias("shop"),
        F.when(F.col("id") % 10 > 0, (F.col("id") % 3 * 10).cast("int")).alias("code"), (F.col("id") % 97).cast("double").alias("amount"),
        (F.col("id") % LEVELS % 2).cast("int").alias("is_high_risk"))


def test_indicators_of_all_levels(spark, shops, tmp_path):
    prep = pr.FeaturePrepEstimator("tree", scaled=["amount"], categorical=["shop", "code"]).fit(shops)
    prep.write().overwrite().save(f"{tmp_path}/prep")
    loaded = pr.FeaturePrep.load(f"{tmp_path}/prep")
    names = loaded.names(spark)
    assert loaded.width() == LEVELS + 4 == names.count() == names.select("position").distinct().count()
    assert [r["name"] for r in names.where("position > 50000").orderBy("position").collect()] == ["code_0", "code_10", "code_20"]
    few = shops.where("CustomerId LIKE '%0123'")
    seen = spark.createDataFrame([("new", "no such shop", None, 1.0, 0)], shops.schema).union(few)
    got = {r["CustomerId"]: r for r in loaded.transform(seen).collect()}
    assert len(got) == seen.count() > 5
    for name, r in got.items():
        ones = [i for i, v in enumerate(r["features"][1:], 1) if v]
        shop = [] if name == "new" else [1 + int(r["shop"].split()[1])]
        # The code is 0 most often, and so where it is missing.
        assert len(r["features"]) == LEVELS + 4 and ones == [*shop, 1 + LEVELS + (r["code"] or 0) // 10]


def test_features_by_type(shops):
    assert pr.features_by_type(shops, exclude=["CustomerId", "is_high_risk"]) == (["code", "amount"], ["shop"])
