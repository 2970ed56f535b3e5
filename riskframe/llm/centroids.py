"""Exact k-means on whole-number vectors of 64 components, by counting bits.

Bit i of all 64 components of a vector is one 64-bit word, its bit plane i. The
dot product of a vector and a centroid is then the sum over pairs of planes of
popcount(a AND b) times the weights of both planes, and distances follow from
it, all in whole numbers. Vectors are packed once; each round reads only planes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.vectors import added_up, blocks, is_usable, lists, matrix
from riskframe.session import checkpoint_dir

WIDTH = 64
# With more planes, a squared distance could exceed 63 bits.
MAX_PLANES = 28
SCALE = 64


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts: powers of two, the last one negative (two's complement)."""
    weights = np.left_shift(np.int64(1), np.arange(planes, dtype=np.int64))
    weights[-1] = -weights[-1]
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of whole numbers: (n, 64) int64 to (n, planes) uint64."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all packed vectors in ``a`` with all in ``b``: (n, k) int64."""
    weights = plane_weights(a.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for i, w in enumerate(weights):
        # Sums of 28 products below 2^34 are exact in double precision.
        shared = np.bitwise_count(a[:, i, None, None] & b[None]).astype(np.float64)
        total += w * (shared @ weights.astype(np.float64)).astype(np.int64)
    return total


def nearest(vectors: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each packed vector, the smaller of equals, and the squared distance.

    ``squares`` are the vectors' squared lengths; ``centroids`` are whole numbers, one row each.
    """
    packed = pack(centroids, vectors.shape[1])
    distances = squares[:, None] - 2 * dot(vectors, packed) + (centroids * centroids).sum(1)
    clusters = distances.argmin(1)
    return clusters, distances[np.arange(len(vectors)), clusters]


@dataclass
class Clusters:
    """Packed vectors (vec_id, planes, square) and the centroids fitted to them, which are whole numbers."""

    packed: DataFrame
    centroids: np.ndarray

    def assign(self) -> DataFrame:
        """vec_id, cluster, distance (squared) for each vector."""
        centroids = self.centroids

        def place(batches):
            for b in blocks(batches):
                cluster, distance = nearest(matrix(b.column("planes")).view(np.uint64), b.column("square").to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

        return self.packed.mapInArrow(place, f"vec_id {self.packed.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def pack_vectors(vectors: DataFrame, vec_id: str, vector: str, scale: float = SCALE) -> DataFrame:
    """vec_id, planes, square of each vector with 64 finite components; each becomes floor(scale * x)."""
    usable = vectors.where(is_usable(vector, WIDTH)).select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    low, high = usable.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    ends = [math.floor(scale * x) for x in (low or 0.0, high or 0.0)]
    planes = 1 + max((-1 - x if x < 0 else x).bit_length() for x in ends)
    if planes > MAX_PLANES:
        raise ValueError(f"components from {low} to {high} need {planes} bit planes; exact distances allow {MAX_PLANES}")

    def convert(batches):
        for b in blocks(batches):
            values = np.floor(scale * matrix(b.column("vector"))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), lists(pack(values, planes).view(np.int64)), pa.array((values * values).sum(1))],
                                             ["vec_id", "planes", "square"])

    return usable.mapInArrow(convert, f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, planes array<long>, square long")


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    k = len(centroids)

    def count(batches):
        # Set bits of each plane and component, by cluster, with the number of vectors in front.
        totals = None
        for b in blocks(batches):
            vectors = np.ascontiguousarray(matrix(b.column("planes")).view(np.uint64))
            cluster, _ = nearest(vectors, b.column("square").to_numpy(), centroids)
            members = (np.arange(k)[:, None] == cluster).astype(np.float64)
            bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little").astype(np.float64)
            found = np.hstack([members.sum(1)[:, None], members @ bits]).astype(np.int64)
            totals = found if totals is None else totals + found
        if totals is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), lists(totals)], ["cluster", "counts"])

    moved = centroids.copy()
    for (cluster,), (n, *bits) in added_up(packed.mapInArrow(count, "cluster int, counts array<long>"), ["cluster"], "counts").items():
        if n:
            weights = [int(w) for w in plane_weights(len(bits) // WIDTH)]
            moved[cluster] = [sum(w * bits[i * WIDTH + d] for i, w in enumerate(weights)) // n for d in range(WIDTH)]
    return moved


def fit_centroids(vectors: DataFrame, k: int, rounds: int, vec_id: str = "vec_id", vector: str = "embedding", seed: int = 1) -> Clusters:
    """Cluster ``vectors`` around ``k`` centroids in a fixed number of rounds.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``, in that order. Vectors that are null, of another length than 64
    or not finite are left out; repeated rows all count; fewer vectors than
    ``k`` make fewer centroids, and none make none. Other columns are not read.
    """
    checkpoint_dir(vectors.sparkSession)
    packed = pack_vectors(vectors, vec_id, vector).checkpoint()
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order, "planes").limit(k).select("planes").collect()
    centroids = unpack(np.array([r["planes"] for r in first], np.int64)) if first else np.zeros((0, WIDTH), np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids)
    return Clusters(packed, centroids)


def unpack(planes: np.ndarray) -> np.ndarray:
    """The whole numbers of packed vectors: (n, planes) to (n, 64)."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little").reshape(len(planes), -1, WIDTH)
    return np.einsum("npd,p->nd", bits.astype(np.int64), plane_weights(planes.shape[1]))
