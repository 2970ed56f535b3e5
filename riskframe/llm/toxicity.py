"""Toxicity classifier that does not lean on which group a text mentions.

A sparse logistic model over the words of a text. For each labelled text that
names a group, counterfactual copies name another group of the same kind
instead; differences between the scores of a text and its copies are penalised,
so that words for people end up with equal, small weights and a neutral mention
does not raise the score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import distinct, fold, runs, word_ids

# Words for groups of people; within a line each may stand for the others.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("deaf", "blind", "disabled"),
    ("old", "young"),
)
BUCKETS = 1 << 20
MAX_ROWS = 10_000
# A bucket can take a weight if its share of toxic texts lies so many standard deviations from the average.
SURPRISE = 5.0


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of the words of the texts, which are runs of letters and digits in lower case.

    A word also counts as its first four letters, so that inflected and joined
    forms share a weight.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " ")
    rows, ids, vocabulary = word_ids(plain)
    words = vocabulary.to_numpy(zero_copy_only=False)
    pairs = np.concatenate([rows * BUCKETS + np.array([xxhash.xxh32_intdigest(w) % BUCKETS for w in kind], np.int64)[ids]
                            for kind in (words, [w[:4] + "*" for w in words])])
    pairs = distinct(pairs)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = presence(texts)
        total = np.bincount(rows, self.weights[buckets], minlength=len(texts)) + self.intercept
        return 0.5 + 0.5 * np.tanh(total / 2)


def swapped(texts: list[str | None]) -> tuple[list[int], list[str]]:
    """Texts that name a group, each with its next group of the same kind instead: (row, new text)."""
    following = {w: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, w in enumerate(kind)}
    any_of = r"(?i)\b(" + "|".join(following) + r")\b"
    rows = np.flatnonzero(pc.match_substring_regex(pa.array(texts, pa.string()), any_of).fill_null(False).to_numpy(zero_copy_only=False))
    pattern = re.compile(any_of)
    return rows.tolist(), [pattern.sub(lambda m: following[m[0].lower()], texts[i]) for i in rows]


def features(texts: pa.Array) -> dict[str, pa.Array]:
    """What the fit needs of each text: the buckets of its words, and those of its counterfactual copy, null if it names no group."""
    def lists(found: tuple[np.ndarray, np.ndarray], present: np.ndarray) -> pa.Array:
        ends = np.r_[0, np.cumsum(np.bincount(found[0], minlength=len(present)))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, mask=np.r_[~present, False]), pa.array(found[1].astype(np.int32)))

    other, copies = swapped(texts.to_pylist())
    named = np.isin(np.arange(len(texts)), other)
    rows, buckets = presence(pa.array(copies, pa.string()))
    return {"words": lists(presence(texts), np.ones(len(texts), bool)), "copy": lists((np.array(other, np.int64)[rows], buckets), named)}


def fit_features(words: pa.Array, copy: pa.Array, toxic: np.ndarray, fairness: float = 1.0, sparsity: float = 1e-4,
                 steps: int = 1500) -> ToxicityModel:
    """Fit the sparse model to ``features`` by accelerated proximal steps.

    Buckets whose presence differs clearly between the classes (``SURPRISE``) can
    take a weight. ``fairness`` weighs the mean squared difference of the
    log-odds of a text and its counterfactual copy. With fewer than two classes
    every text scores the share of toxic rows, or 0 without any rows.
    """
    n, toxic = len(words), np.asarray(toxic, float)
    weights, share = np.zeros(BUCKETS), toxic.mean() if n else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(weights, 50.0 if share else -50.0)
    rows, buckets, copy_rows, copy_buckets = (f(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (words, copy) for f in (pc.list_parent_indices, pc.list_flatten))
    other = np.flatnonzero(copy.is_valid().to_numpy(zero_copy_only=False))
    seen, bad = np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets, toxic[rows], minlength=BUCKETS)
    surprise = np.abs(bad - share * seen) / np.sqrt(share * (1 - share) * (seen + 1))
    chosen = np.flatnonzero(surprise >= SURPRISE)
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))

    def kept(r, b):
        return r[column[b] >= 0], column[b][column[b] >= 0]

    r, c = kept(rows, buckets)
    # Rows of differences between a text and its copy: 1 where only the text has a word, -1 where only the copy has it.
    place = np.full(n, -1)
    place[other] = np.arange(len(other))
    own = place[r] >= 0
    cr, cc = kept(place[copy_rows], copy_buckets)
    dr, dc = np.r_[place[r[own]], cr], np.r_[c[own], cc]
    k, m = max(len(chosen), 1), max(len(other), 1)
    different, entry = np.unique(dr * k + dc, return_inverse=True)
    sign = np.bincount(entry, np.r_[np.ones(own.sum()), -np.ones(len(cr))], minlength=len(different))
    dr, dc, sign = different[sign != 0] // k, different[sign != 0] % k, sign[sign != 0]
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))  # either class counts for half
    w, b = np.zeros(k), 0.0
    ahead, ahead_b, t = w, b, 1.0
    step = 1 / (weight.max() * (1 + len(r) / n) / 4 + 2 * fairness * len(dr) / m)
    for _ in range(steps):
        error = 0.5 + 0.5 * np.tanh((np.bincount(r, ahead[c], minlength=n) + ahead_b) / 2) - toxic
        error *= weight
        apart = np.bincount(dr, sign * ahead[dc], minlength=m)
        slope = np.bincount(c, error[r], minlength=k) / n + 2 * fairness / m * np.bincount(dc, sign * apart[dr], minlength=k)
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * sparsity, 0)
        new_b = ahead_b - step * error.mean()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_b = new + (before - 1) / t * (new - w), new_b + (before - 1) / t * (new_b - b)
        w, b = new, new_b
    weights[chosen] = w[:len(chosen)]
    return ToxicityModel(weights, float(b))


def fit_words(texts: list[str | None], toxic: np.ndarray, **options) -> ToxicityModel:
    """``fit_features`` for texts at hand."""
    return fit_features(**features(pa.array(texts, pa.string())), toxic=toxic, **options)


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                 max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold, chosen by a hash of the id.

    Null ids and null labels are not learnt from. Only the features of the texts reach
    the driver, at most two numbers for each bucket and text.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def prepared(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": run.column("doc_id"), "toxic": run.column("toxic").cast(pa.int64()), **features(run.column("text"))})

    chosen = (labels.where((fold("doc_id", folds) != held_out) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    learnt = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    rows = learnt.mapInArrow(prepared, f"doc_id {key}, toxic long, words array<int>, copy array<int>").toArrow().sort_by("doc_id").combine_chunks()
    one = lambda name: pa.concat_arrays(rows[name].chunks) if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    return fit_features(one("words"), one("copy"), rows["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents``: 0 to 1, higher for more toxic text.

    Null and empty texts score the model's intercept; repeated rows are scored
    each; other columns are not read.
    """
    ids = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed size: one weight for each bucket

    def scored(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(shared.value.score(run.column("text")))],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {ids}, score double")
