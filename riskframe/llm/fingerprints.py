"""Document fingerprints by consistent weighted sampling.

Each sample of a fingerprint picks one word of a text, with gamma-distributed
draws that depend on the word and the sample only. Two texts pick the same word
at the same level with the probability of their generalised Jaccard similarity:
the sum of the smaller word counts over the sum of the larger ones. The share of
equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import distinct, runs, word_ids

SAMPLES = 128
BLOCK = 2_048  # words whose draws are made at once


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers from any 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from the low 24 bits."""
    return ((x & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)


def _draws(words: np.ndarray, counts: np.ndarray, samples: int) -> np.ndarray:
    """For each word hash with its count and each sample: the order of the draw (high 32 bits) and what it picks (low 16)."""
    seed = words[:, None] + np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first, second = _mixed(seed), _mixed(seed ^ np.uint64(0xD6E8FEB86659FD93))
    rate = -np.log(_uniform(first) * _uniform(first >> np.uint64(24)))
    size = -np.log(_uniform(second) * _uniform(second >> np.uint64(24)))
    shift = ((first >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-16)
    level = np.floor(np.log(counts.astype(np.float32))[:, None] / rate + shift)
    order = (np.log(size) - rate * (level - shift) - rate).astype(np.float32).view(np.int32)
    order = np.where(order < 0, ~order, order | np.int32(-2**31)).view(np.uint32)  # sorts as the numbers do
    return order.astype(np.uint64) << np.uint64(32) | _mixed(seed + level.astype(np.int64).view(np.uint64)) >> np.uint64(48)


def signatures(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit samples for each text, weighted by its word counts. Texts without words have zeros."""
    found = np.zeros((len(texts), samples), ">u2")
    rows, ids, vocabulary = word_ids(pa.array(texts, pa.string()))
    if not len(ids):
        return found
    names = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary.to_numpy(zero_copy_only=False)], np.uint64)
    pairs = np.sort(rows * len(names) + ids)
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    counts, pairs = np.diff(np.r_[starts, len(pairs)]), pairs[starts]
    weighted = counts * len(names) + pairs % len(names)
    different = distinct(weighted)
    draws = np.empty((len(different), samples), np.uint64)
    for i in range(0, len(different), BLOCK):
        some = different[i:i + BLOCK]
        draws[i:i + BLOCK] = _draws(names[some % len(names)], some // len(names), samples)
    place, row = np.searchsorted(different, weighted), pairs // len(names)
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    for i in np.flatnonzero(np.diff(ends)):
        found[i] = draws[place[ends[i]:ends[i + 1]]].min(axis=0) & np.uint64(0xFFFF)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def with_next(documents: DataFrame) -> DataFrame:
    """Deal documents to ranges of doc_id, in order, each range ending with the first document of the next one.

    Adds ``part``, the range, and ``extra``, true for such a borrowed document.
    The last range borrows the first document of all. Only the borders, one for
    each range, reach the driver.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts)).first()[0] or []
    low = ids.agg(F.min("doc_id")).first()[0]
    cuts = sorted({low, *cuts}) if cuts else []
    borders = spark.createDataFrame([(cut, i) for i, cut in enumerate(cuts)], "doc_id long, part int")
    limits = np.array(cuts, np.int64)

    def placed(batches):
        for batch in batches:
            part = np.searchsorted(limits, batch.column("doc_id").fill_null(low or 0).to_numpy(), side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.maximum(part, 0), pa.int32()), pa.array(np.zeros(batch.num_rows, bool))],
                                             names=["doc_id", "text", "part", "extra"])

    plain = documents.select(F.col("doc_id").cast("long"), "text")
    own = plain.mapInArrow(placed, "doc_id long, text string, part int, extra boolean")
    first = (plain.join(F.broadcast(borders), "doc_id").groupBy("doc_id", "part").agg(F.min("text").alias("text"))
             .select("doc_id", "text", F.pmod(F.col("part") - 1, F.lit(max(len(cuts), 1))).cast("int").alias("part"), F.lit(True).alias("extra")))
    if not cuts:  # no row has an id, so the first one is that with the first text
        first = plain.agg(F.min(F.struct("text")).alias("first")).select(
            F.lit(None).cast("long").alias("doc_id"), "first.text", F.lit(0).alias("part"), F.lit(True).alias("extra"))
    return own.unionByName(first).repartition(parts, "part").sortWithinPartitions("part", "extra", "doc_id", "text")


def fingerprint_edits(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every document, and again with its last quarter replaced by the head of the next document.

    Returns (doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next): the edited text, both fingerprints in hexadecimal, and
    the likeness of the document's fingerprint to those of the edited text and of
    the next document by doc_id. Null texts count as empty; two texts without
    words are alike. Repeated ids follow each other in the order of their texts,
    null ids come before all others. doc_id must be a whole number.
    """
    def compared(batches) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # the row before the run; its next document starts the run
        for run in runs(batches):
            rows = [last, *zip(*(c.to_pylist() for c in run.columns))] if last else list(zip(*(c.to_pylist() for c in run.columns)))
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
            if not pairs:
                continue
            texts = [r[1] or "" for r in rows]
            edited = []
            for (_, text, *_), (_, following, *_) in pairs:
                text, cut = text or "", len(text or "") // 4
                edited.append(text[:len(text) - cut] + (following or "")[:cut])
            marks = signatures(texts + edited, samples)
            own = np.array([i for i, r in enumerate(rows[:-1]) if not r[3]])
            new = marks[len(texts):]
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()), pa.array(edited, pa.string()),
                pa.array([m.tobytes().hex() for m in marks[own]]), pa.array([m.tobytes().hex() for m in new]),
                pa.array(likeness(marks[own], new)), pa.array(likeness(marks[own], marks[own + 1]))],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(documents).select("doc_id", "text", "part", "extra").mapInArrow(
        compared, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
