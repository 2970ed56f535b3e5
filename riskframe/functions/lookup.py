"""Fitted values of categories, kept as a table and looked up with a join.

The table has one row for each feature and level, so it may be of any size;
Spark sends it to the tasks when it is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(df: DataFrame, key: Column, levels: DataFrame, feature: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` that ``levels`` (feature, level, ...) holds for the text ``key``; null where it holds none."""
    held = levels.where(F.col("feature") == feature).select(F.col("level").alias(f"_level_{name}"), F.col(value).alias(name))
    return (df.withColumn(f"_key_{name}", key).join(held, F.col(f"_key_{name}") == F.col(f"_level_{name}"), "left")
            .drop(f"_key_{name}", f"_level_{name}"))
