"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance.

Fingerprints are dealt to shards and each shard is searched with a vantage-point
tree. A shard holds the fingerprints that agree with each other on some of the
blocks of bits: of b blocks, at most d can hold the d bits in which a pair may
differ, so every pair meets in a shard of b - d equal blocks. That is a ball of
radius 0 under the distance over those blocks alone; balls over all 64 bits would
not do as shards, since nearly all fingerprints lie within a few bits of any
border between two of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.text import runs
from riskframe.session import checkpoint_dir

SEED = 42
LEAF = 32
# A shard with more fingerprints is cut into parts of this size, and each pair of parts is searched by a task of its own.
PART = 4_096


def fingerprints(texts: list[str | None], width: int) -> np.ndarray:
    """64-bit fingerprint of each text over shingles of ``width`` words, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    is one shingle; without words the fingerprint is 0. A bit is set if it is set
    in over half of the shingles' hashes.
    """
    found = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if words:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) > width else [b" ".join(words)]
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
            ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
            found[i] = np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0]
    return found


def add_fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def printed(batches):
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(fingerprints(run.column("text").to_pylist(), width).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(printed, f"doc_id {key}, fingerprint long")


def _lowest_near(prints: np.ndarray, labels: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the smallest label among those within ``bits``, itself included.

    A vantage-point tree: each node splits its points at the median distance from
    one of them, and a query goes to the sides that its own distance, give or take
    ``bits``, can reach by the triangle inequality.
    """
    best = labels.copy()

    def search(points: np.ndarray, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if len(points) > LEAF:
            vantage = prints[points[0]]
            away = np.bitwise_count(prints[points] ^ vantage).astype(int)
            border = int(np.median(away))
            inner = away <= border
            if not inner.all():
                asked = np.bitwise_count(prints[queries] ^ vantage).astype(int)
                search(points[inner], queries[asked - bits <= border])
                search(points[~inner], queries[asked + bits > border])
                return
        for some in np.array_split(queries, len(queries) * len(points) // (1 << 20) + 1):
            near = np.bitwise_count(prints[some, None] ^ prints[points]) <= bits
            best[some] = np.minimum(best[some], np.where(near, labels[points], len(prints)).min(axis=1))

    search(np.arange(len(prints)), np.arange(len(prints)))
    return best


def group_near(prints: np.ndarray, bits: int) -> np.ndarray:
    """The first index that each fingerprint reaches over links of at most ``bits``."""
    labels = np.arange(len(prints))
    while True:
        lower = _lowest_near(prints, labels, bits)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _links(shard: pa.Table, bits: int) -> pa.Table:
    """Links of each fingerprint of a shard to the first one of its group there."""
    shard = shard.sort_by([("node", "ascending")])
    prints, nodes = shard["fingerprint"].to_numpy().view(np.uint64), shard["node"].to_numpy()
    first = group_near(prints, bits)
    linked = first != np.arange(len(first))
    return pa.table({"node": nodes[linked], "other": nodes[first[linked]]})


def near_groups(prints: DataFrame, bits: int, blocks: int = 6) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of (doc_id, fingerprint).

    component_id is the smallest doc_id reachable over links of at most ``bits``
    differing bits, itself included. Equal fingerprints are one node, so exact
    copies cost nothing. Rows with a null doc_id share the component of their
    fingerprint, which is null if no other row has an id.
    """
    checkpoint_dir(prints.sparkSession)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum((1 << int(edges[i + 1])) - (1 << int(edges[i])) for i in kept) for kept in combinations(range(blocks), blocks - bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = nodes.where("node IS NOT NULL").select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(signed)])).alias("shard"))
    sizes = shards.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = (shards.join(sizes, "shard")
             .select("shard", "fingerprint", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint", "node"))
    small = F.size("members") <= 2
    gathered = dealt.groupBy("shard", "i", "j").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    pairs = gathered.where(small & (F.size("members") == 2)).select(
        F.col("members")[0]["node"].alias("node"), F.col("members")[1]["node"].alias("other"),
        F.bit_count(F.col("members")[0]["fingerprint"].bitwiseXOR(F.col("members")[1]["fingerprint"])).alias("apart"))

    def searched(batches):
        for batch in batches:
            found = [_links(pa.table({"fingerprint": m.field("fingerprint"), "node": m.field("node")}), bits)
                     for m in (batch.column("members")[i].values for i in range(batch.num_rows))]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

    large = gathered.where(~small).select("members").mapInArrow(searched, "node long, other long")
    links = pairs.where(F.col("apart") <= bits).select("node", "other").union(large)
    groups = connected_components(links)
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(documents: DataFrame, width: int, bits: int) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: (doc_id, fingerprint, component_id).

    ``width`` is the number of words in a shingle and ``bits`` the largest number
    of differing bits of a link. Null and blank texts have fingerprint 0 and are
    linked like any other; repeated rows are returned each; other columns are not
    read. doc_id must be a whole number.
    """
    checkpoint_dir(documents.sparkSession)
    return near_groups(add_fingerprints(documents, width).withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint(), bits)


def drop_near_copies(documents: DataFrame, width: int, bits: int) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Rows that repeat its id stay with it, and so do rows without an id.
    """
    copies = simhash_groups(documents, width, bits).where("doc_id != component_id").select(F.col("doc_id").alias("_copy_id")).distinct()
    return documents.join(copies, F.col("doc_id") == F.col("_copy_id"), "left_anti")
