"""Helpers shared by the text operators: folds, bounded runs of rows and word identifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import table_path

RUN_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``. Null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def runs(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``limit`` bytes of text each.

    Keeps the arrays that a task builds from a run small, whatever the length of
    the texts. A single longer text is a run of its own.
    """
    for batch in batches:
        size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts on ASCII white space after lower-casing A-Z.

    Returns the row of every word, its identifier and the distinct words that
    the identifiers number. Null and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(lists).dictionary_encode()
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    ids = words.indices.to_numpy(zero_copy_only=False)
    blank = words.dictionary.index("").as_py()
    if blank >= 0:
        kept = ids != blank
        rows, ids = rows[kept], ids[kept]
    return rows, ids, words.dictionary


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
