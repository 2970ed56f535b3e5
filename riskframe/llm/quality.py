"""Quality classifier by positive-unlabelled learning.

Only trusted good documents carry a label that is learnt from; the rest of the
corpus is unlabelled text, a mixture of good and bad in which the share of good
documents is the class prior. The classifier minimises the non-negative unbiased
risk: the expected loss of calling good text good, plus the loss of calling
unlabelled text bad less the part of it that the good documents in there account
for, which is never allowed below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import distinct, fold, runs, word_ids

FEATURES = ("upper", "symbol", "digit", "repeated", "variety", "word_length")
# Counts of ordinary prose that are added to each text's own, so that a ratio over a few characters means little:
# characters, and the shares of capitals, symbols and digits among them.
PROSE_CHARS, PROSE_SHARES = 200, (0.016, 0.024, 0.003)
PROSE_WORDS, PROSE_WORD_BYTES = 30, 6.0
MAX_ROWS = 20_000

_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("a"):ord("z") + 1] = 0


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null text counts as empty."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    size = np.diff(ends)
    kind = _CLASS[data]
    columns = []
    for k, share in enumerate(PROSE_SHARES, 1):
        total = np.concatenate(([0], np.cumsum(kind == k, dtype=np.int32)))
        columns.append((np.diff(total[ends]) + share * PROSE_CHARS) / (size + PROSE_CHARS))
    rows, ids, vocabulary = word_ids(texts)
    n = len(texts)
    words = np.bincount(rows, minlength=n)
    again = (rows[1:] == rows[:-1]) & (ids[1:] == ids[:-1])
    different = np.bincount(distinct(rows * max(len(vocabulary), 1) + ids) // max(len(vocabulary), 1), minlength=n)
    columns += [np.bincount(rows[1:][again], minlength=n) / (words + PROSE_WORDS),
                np.log(different + PROSE_WORDS) / np.log(words + PROSE_WORDS),
                np.log((size + PROSE_WORD_BYTES * PROSE_WORDS) / (words + PROSE_WORDS))]
    return np.column_stack(columns)


@dataclass(frozen=True)
class QualityModel:
    """Weights over the standardised features; ``weights[-1]`` is the intercept."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each described text is good."""
        return _sigmoid((features - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
             decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    Where the estimated risk on bad text turns negative, the step goes the other
    way on that part, so that the model gives back what it has overfitted.
    Without positives or unlabelled text every text scores 1: nothing is known
    against it.
    """
    if not len(positive) or not len(unlabelled):
        d = len(FEATURES)
        return QualityModel(np.zeros(d), np.ones(d), np.r_[np.zeros(d), 50.0])
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p = np.column_stack(((positive - mean) / spread, np.ones(len(positive))))
    u = np.column_stack(((unlabelled - mean) / spread, np.ones(len(unlabelled))))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gp, gu = p @ w, u @ w
        as_good = -prior * (_sigmoid(-gp) @ p) / len(p)
        as_bad = (_sigmoid(gu) @ u) / len(u) - prior * (_sigmoid(gp) @ p) / len(p)
        risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        slope = (as_good + as_bad if risk >= 0 else -as_bad) + decay * np.r_[w[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, w)


def _sample(ids: DataFrame, documents: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` of the documents named in ``ids``, chosen by hash."""
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def described(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays(list(describe(run.column("text")).T), names=list(FEATURES))

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    table = found.mapInArrow(described, ", ".join(f"{x} double" for x in FEATURES)).toArrow()
    features = np.column_stack([c.to_numpy() for c in table.columns])
    return features[np.lexsort(features.T)]


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on documents outside the held-out fold.

    Positives are documents labelled 1; unlabelled text is drawn from all
    documents without a look at their labels. The class prior is the share of 1
    among all labels of the learning folds. Each of the two samples holds at most
    ``max_rows`` documents, chosen by a hash of the id. Null ids and null labels
    are not learnt from.
    """
    seen = labels.where((fold("doc_id", folds) != held_out) & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = seen.agg(F.avg("quality")).first()[0]
    good = _sample(seen.where("quality = 1").select("doc_id"), documents, max_rows)
    every = _sample(documents.where(fold("doc_id", folds) != held_out).select("doc_id"), documents, max_rows)
    return fit_risk(good, every, prior or 0.0)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents``: 0 to 1, higher for better text.

    Null and empty texts are scored as texts without characters; repeated rows
    are scored each; other columns are not read.
    """
    ids = documents.schema["doc_id"].dataType.simpleString()

    def scored(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(model.score(describe(run.column("text"))))],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {ids}, score double")


def filter_quality(documents: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns."""
    def kept(batches):
        for run in runs(batches):
            yield run.filter(pa.array(model.score(describe(run.column("text"))) >= threshold))

    return documents.mapInArrow(kept, documents.schema)
