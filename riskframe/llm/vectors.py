"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def is_usable(vector: str, length: int) -> Column:
    """Whether a vector has ``length`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == length) & finite, F.lit(False))


def blocks(batches, size: int = BLOCK):
    """Cut batches into blocks of at most ``size`` rows, which bounds the arrays made from one."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length and without nulls, as the rows of a matrix."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32) if width else np.zeros(n + 1, np.int32)), pa.array(values.ravel()))


def added_up(parts: DataFrame, keys: list[str], values: str) -> dict[tuple, list[int]]:
    """Sums of the whole-number lists in ``values``, place by place, for each key; exact at any size.

    ``parts`` has a few rows for each task, not rows of data.
    """
    rows = (parts.select(*keys, F.posexplode(values).alias("_place", "_value"))
            .groupBy(*keys, "_place").agg(F.sum(F.col("_value").cast("decimal(38,0)")).alias("_sum")).collect())
    sums: dict[tuple, dict[int, int]] = {}
    for row in rows:
        sums.setdefault(tuple(row[k] for k in keys), {})[row["_place"]] = int(row["_sum"])
    return {k: [v[i] for i in range(len(v))] for k, v in sums.items()}
