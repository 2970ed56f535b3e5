"""Shuffles that bring equal rows, or the rows of one key, together in one step.

Combining rows before a shuffle only pays when a task holds many rows of the
same group. Where most groups have few rows, each task would hold nearly all of
its rows in memory and send nearly as many on, often larger than they came. Such
rows are moved first and combined where they meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task combines in memory, whatever the size of the table.
ROWS_PER_PARTITION = 200_000
BUCKETS = 1 << 16


def shuffled_by(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """``df`` with equal ``keys`` in the same partition; ``rows`` is its size, at least roughly.

    The number of partitions follows from the rows alone: left to the session, small
    partitions are merged by their compressed size, which says little about memory.
    """
    return df.repartition(max(1, math.ceil(rows / ROWS_PER_PARTITION)), *keys)


def place_of(df: DataFrame, key: str, row_id: str) -> tuple[Column, int]:
    """Where the rows of each ``key`` should meet, and the number of rows of ``df``.

    Rows of one key share a place. Only keys with so many rows that they would
    hold up a task are spread, by ``row_id``. They are found by counting hashes, so
    that at most 65,536 counts leave a task.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    counts = {r["b"]: r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()}
    rows = sum(counts.values())
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_PARTITION)
    large = [b for b, n in counts.items() if n > max(rows / (2 * parts), rows / BUCKETS * 8)]
    return F.when(bucket.isin(large), F.xxhash64(row_id)).otherwise(F.xxhash64(key)) if large else F.xxhash64(key), rows
