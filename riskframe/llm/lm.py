"""Word language model in compact memory-mapped tries.

The model counts every three words that follow each other. A trie has three levels:
words, the words that follow each, and the words that follow those pairs. Pointers
from one level into the next are ascending lists in Elias-Fano form; the successors
of a context lie next to each other, in order, with quantised probabilities, and are
searched within the range of their context only. Counts of single words and of pairs
are sums over the levels below, so only triples are counted.

Tries are cut into shards by ranges of a word and its successor, so that a frequent
word spans several of them.

The probability of a word is its discounted share among the successors of the two
words before, plus the mass that the discount left over times its probability after
one word; that one backs off to the word's overall share in the same way.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.monotone import Monotone
from riskframe.llm.text import runs, word_ids
from riskframe.session import checkpoint_dir

DISCOUNT = 0.75
SHARDS = 4  # for each shuffle partition, so that few successors are in memory at once
PLACED_ROWS, PLACED_PAIRS = 500, 1 << 14  # texts, and pairs of each run of them, by which the ranges of the shards are set
END, START = "\n", "\n\n"  # END stands for the end of a text and the word before its first, START for the one before that
LISTS = ("words", "counts", "pairs", "triples")
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


@dataclass(frozen=True)
class Model:
    """Files of the shards in order, the ranges they hold, and the totals over all learnt tokens."""

    folder: str
    files: tuple[str | None, ...]
    edges: tuple[int, ...]
    tokens: int
    different: int


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words; START, END, the words, END and END of each text in a row; the row and the offset of each."""
    rows, ids, vocabulary = word_ids(texts)
    names = np.array([*map(_hash, vocabulary.to_pylist()), _hash(END), _hash(START)], np.uint64)
    length = np.bincount(rows, minlength=len(texts)) + 4
    first = np.cumsum(length) - length
    words = np.full(length.sum(), len(names) - 2)
    words[first] = len(names) - 1
    words[np.arange(len(ids)) + 4 * rows + 2] = ids
    row = np.repeat(np.arange(len(texts)), length)
    return names, words, row, np.arange(len(words)) - first[row]


def _range_key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Position of pairs of words in the order by which shards are cut."""
    return before >> HALF << HALF | after & LOW


def _flags(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each entry differs from the one before in any column."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)] if len(columns[0]) else np.zeros(0, bool)


def _count_triples(batches, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Triples in each run of texts, added up, in one row for each shard.

    A row lists its words, the successors of each and the successors of each pair;
    flags mark where the next word or pair begins and which triples occur repeatedly.
    """
    for run in runs(batches):
        names, words, _, offset = _sequence(run.column("text"))
        n, at = len(names), np.flatnonzero(offset >= 2)
        pairs, pair = np.unique(words[at - 2] * n + words[at - 1], return_inverse=True)
        shard = np.searchsorted(edges, _range_key(names[pairs // n], names[pairs % n]), side="right")
        order = np.argsort(shard, kind="stable")  # pairs of a word stay together
        place = np.empty(len(pairs), np.int64)
        place[order] = np.arange(len(pairs))
        pairs, shard = pairs[order], shard[order]
        triples = np.sort(place[pair] * n + words[at])
        new = np.flatnonzero(_starts(triples))
        counts, triples = np.diff(np.r_[new, len(triples)]), triples[new]
        pair = triples // n
        pair_edges = np.flatnonzero(_starts(shard))
        rows = []
        for begin, end in zip(pair_edges, np.r_[pair_edges[1:], len(pairs)]):
            low, high = np.searchsorted(pair, [begin, end])
            before, count = pairs[begin:end] // n, counts[low:high]
            next_word = _starts(before)
            rows.append((int(shard[begin]), names[before[next_word]].tobytes(), _flags(next_word), (names[pairs[begin:end] % n] & LOW).astype(np.uint32).tobytes(),
                         _flags(_starts(pair[low:high])), (names[triples[low:high] % n] & LOW).astype(np.uint32).tobytes(),
                         _flags(count > 1), count[count > 1].astype(np.uint32).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=COUNTED)


COUNTED = ["shard", "words", "next_word", "seconds", "next_pair", "thirds", "repeated", "counts"]


def _triples(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, the two after them in one number, and counts of a row of ``_count_triples``."""
    bits = lambda column, size: np.unpackbits(np.frombuffer(row[column], np.uint8), count=size)
    seconds, thirds = (np.frombuffer(row[c], np.uint32).astype(np.uint64) for c in ("seconds", "thirds"))
    pair = np.cumsum(bits("next_pair", len(thirds)), dtype=np.int64) - 1
    first = np.frombuffer(row["words"], np.uint64)[np.cumsum(bits("next_word", len(seconds)), dtype=np.int64) - 1]
    counts = np.ones(len(thirds), np.int64)
    counts[bits("repeated", len(thirds)) == 1] = np.frombuffer(row["counts"], np.uint32)
    return first[pair], seconds[pair] << HALF | thirds, counts


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each positive value and what the bytes stand for: the mean logarithm of the values in equal steps of it."""
    logs = np.log2(values)
    low, width = (logs.min(), np.ptp(logs) / 255 or 1.0) if len(logs) else (0.0, 1.0)
    code = np.rint((logs - low) / width).astype(np.uint8)
    return code, 2.0 ** (np.bincount(code, logs, minlength=256) / np.maximum(np.bincount(code, minlength=256), 1))


def build_trie(first: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of a shard from its triples, which may repeat."""
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    new = np.flatnonzero(_starts(first, rest))
    first, rest, counts = first[new], rest[new], np.add.reduceat(counts[order], new)
    second = rest >> HALF
    pairs = np.flatnonzero(_starts(first, second))
    words = np.flatnonzero(_starts(first[pairs]))
    pair_counts = np.add.reduceat(counts, pairs)
    word_counts = np.add.reduceat(pair_counts, words)
    fans = np.diff(np.r_[pairs, len(first)])
    lists = {"words": first[pairs][words], "counts": np.r_[0, np.cumsum(word_counts)], "pairs": np.r_[words, len(pairs)], "triples": np.r_[pairs, len(first)]}
    arrays = {f"{name}.{field}": getattr(m, field) for name, values in lists.items() for m in [Monotone.of(values)] for field in Monotone.FIELDS}
    shares = {"pair_share": (pair_counts - DISCOUNT) / np.repeat(word_counts, np.diff(lists["pairs"])), "pair_rest": DISCOUNT * fans / pair_counts,
              "triple_share": (counts - DISCOUNT) / np.repeat(pair_counts, fans)}
    for name, values in shares.items():
        arrays[name], arrays[f"{name}.book"] = _quantised(values)
    return arrays | {"seconds": second[pairs].astype(np.uint32), "thirds": (rest & LOW).astype(np.uint32)}


def _search(keys: np.ndarray, begin: np.ndarray, stop: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key within its own range of ``keys``, or -1."""
    low, high = begin.copy(), stop.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        smaller = keys[middle] < wanted[left]
        low[left[smaller]] = middle[smaller] + 1
        high[left[~smaller]] = middle[~smaller]
        left = left[low[left] < high[left]]
    hit = np.flatnonzero(low < stop)
    hit = hit[keys[low[hit]] == wanted[hit]]
    found = np.full(len(low), -1)
    found[hit] = low[hit]
    return found


class Trie:
    """A shard over the arrays of ``build_trie``, which may be views of a mapped file."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.words, self.counts, self.pairs, self.triples = (Monotone(*(arrays[f"{n}.{f}"] for f in Monotone.FIELDS)) for n in LISTS)
        self.arrays = arrays

    def _value(self, name: str, place: np.ndarray) -> np.ndarray:
        return self.arrays[f"{name}.book"][self.arrays[name][place]]

    def totals(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word occurs in the shard, and how many different words follow it there."""
        place = self.words.find(names)
        at = np.maximum(place, 0)
        return tuple(np.where(place < 0, 0, (m.at(at + 1) - m.at(at)).astype(np.int64)) for m in (self.counts, self.pairs))

    def look_up(self, names: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each pair or -1, the discounted count of its second word, and the mass left to words that do not follow the pair.

        Pairs with the same first word should lie next to each other.
        """
        new = _starts(names)
        word = self.words.find(names[new])
        at = np.maximum(word, 0)
        begin, stop = self.pairs.at(at).astype(np.int64), self.pairs.at(at + 1).astype(np.int64)
        count = (self.counts.at(at + 1) - self.counts.at(at)).astype(np.int64)
        which = np.cumsum(new) - 1
        place = _search(self.arrays["seconds"], begin[which], np.where(word < 0, begin, stop)[which], after)
        at = np.maximum(place, 0)
        return place, np.where(place < 0, 0.0, self._value("pair_share", at) * count[which]), np.where(place < 0, 1.0, self._value("pair_rest", at))

    def shares(self, places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Discounted share of each word among the successors of the pair at each place; 0 if it is none."""
        found = _search(self.arrays["thirds"], self.triples.at(places).astype(np.int64), self.triples.at(places + 1).astype(np.int64), after)
        return np.where(found < 0, 0.0, self._value("triple_share", np.maximum(found, 0)))


def _shard_edges(documents: DataFrame, shards: int) -> np.ndarray:
    """Ranges that hold about equally many pairs of a few texts, drawn from all so that frequent words of any language are split."""
    def keys(batches):
        for run in runs(batches):
            names, words, _, offset = _sequence(run.column("text"))
            at = np.flatnonzero(offset >= 1)
            found = np.sort(_range_key(names[words[at - 1]], names[words[at]]))
            yield pa.RecordBatch.from_arrays([pa.array(found[::len(found) // PLACED_PAIRS + 1].view(np.int64))], names=["key"])

    placed = documents.select("text").orderBy(F.rand(1)).limit(PLACED_ROWS).mapInArrow(keys, "key long").toArrow()["key"].to_numpy().view(np.uint64)
    placed = np.sort(placed)
    return placed[np.arange(1, shards) * len(placed) // shards] if len(placed) else placed


def build_model(documents: DataFrame, folder: str | None = None) -> Model:
    """Count all words, pairs and triples of ``documents`` and write the tries, by default to a new folder beside the checkpoints.

    The number of shards follows that of shuffle partitions. Null texts count as empty.
    Only the sizes of the shards and the words at their edges reach the driver.
    """
    spark = documents.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/words-{uuid.uuid4().hex}"
    edges = _shard_edges(documents, SHARDS * int(spark.conf.get("spark.sql.shuffle.partitions")))
    start = np.uint64(_hash(START))

    def built(table: pa.Table) -> pa.Table:
        arrays = build_trie(*map(np.concatenate, zip(*map(_triples, table.to_pylist()))))
        name = f"{uuid.uuid4().hex}.arrow"  # a repeated task writes a file of its own
        batch = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays.values()],
                                           schema=pa.schema([pa.field(k, pa.large_binary(), metadata={"kind": a.dtype.str}) for k, a in arrays.items()]))
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        with store.open_output_stream(f"{top}/{name}") as out, pa.ipc.new_file(out, batch.schema) as writer:
            writer.write(batch)
        trie = Trie(arrays)
        words = trie.words.at(np.arange(trie.words.size))
        words = words[words != start]
        split = words[np.isin(words >> HALF, edges >> HALF)]  # these may lie in several shards
        return pa.table({"shard": table["shard"][:1], "file": [name], "words": [len(words) - len(split)], "tokens": [int(trie.totals(words)[0].sum())],
                         "split": pa.array([split.view(np.int64)], pa.list_(pa.int64()))})

    counted = documents.select("text").mapInArrow(lambda batches: _count_triples(batches, edges), "shard long, " + ", ".join(f"{c} binary" for c in COUNTED[1:]))
    made = counted.groupBy("shard").applyInArrow(built, "shard long, file string, words long, tokens long, split array<long>").collect()
    files = {r.shard: r.file for r in made}
    return Model(folder, tuple(files.get(i) for i in range(len(edges) + 1)), tuple(edges.tolist()), sum(r.tokens for r in made),
                 sum(r.words for r in made) + len({w for r in made for w in r.split}))


@lru_cache(1)
def _open(model: Model) -> list[Trie | None]:
    """Map the files of a model; those of a remote store are copied to an unnamed local file first."""
    store, top = fs.FileSystem.from_uri(model.folder)

    def opened(name: str | None) -> Trie | None:
        if name is None:
            return None
        if isinstance(store, fs.LocalFileSystem):
            source = pa.memory_map(f"{top}/{name}")
        else:
            with store.open_input_stream(f"{top}/{name}") as remote, tempfile.TemporaryFile() as local:
                while block := remote.read(1 << 20):
                    local.write(block)
                local.flush()
                source = pa.BufferReader(pa.py_buffer(mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ)))
        batch = pa.ipc.open_file(source).get_batch(0)
        # The buffer of a column's only value is a view of the map; the value itself would be a copy in memory.
        return Trie({f.name: np.frombuffer(c.buffers()[2], f.metadata[b"kind"].decode()) for f, c in zip(batch.schema, batch.columns)})

    return [opened(name) for name in model.files]


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield int(shard[part[0]]), part


def _totals(names: np.ndarray, edges: np.ndarray, tries: list[Trie | None]) -> tuple[np.ndarray, np.ndarray]:
    """How often each word was learnt and how many different words follow it, over all shards that may hold it."""
    count, fan = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    shard, last = (np.searchsorted(edges, names >> HALF << HALF | low, side="right") for low in (np.uint64(0), LOW))
    left = np.arange(len(names))
    while len(left):
        for i, some in _by_shard(shard[left]):
            if tries[i]:
                more = tries[i].totals(names[left[some]])
                count[left[some]] += more[0]
                fan[left[some]] += more[1]
        shard[left] += 1
        left = left[shard[left] <= last[left]]
    return count, fan


def score_run(texts: pa.Array, model: Model, tries: list[Trie | None]) -> list[np.ndarray]:
    """n_tokens, n_known, base_score and score of each text."""
    names, words, row, offset = _sequence(texts)
    edges, size = np.array(model.edges, np.uint64), len(names)
    count, fan = _totals(names, edges, tries)
    overall = (count + 1) / (model.tokens + model.different + 1)
    # Each pair is looked up once, as the last two words of a triple and as the first two of the next.
    pairs, pair = np.unique(np.r_[words[:1], words[:-1]] * size + words, return_inverse=True)
    before, after, keys = pairs // size, pairs % size, (names & LOW).astype(np.uint32)
    shard = np.searchsorted(edges, _range_key(names[before], names[after]), side="right")
    place, share, rest = np.full(len(pairs), -1), np.zeros(len(pairs)), np.ones(len(pairs))
    for i, some in _by_shard(shard):
        if tries[i]:
            place[some], share[some], rest[some] = tries[i].look_up(names[before[some]], keys[after[some]])
    seen = np.maximum(count[before], 1)
    chance = share / seen + np.where(count[before] > 0, DISCOUNT * fan[before] / seen, 1.0) * overall[after]
    at = np.flatnonzero((offset >= 2) & (np.r_[offset[1:], 0] > 0))  # all but the second END
    context, token, row = pair[at - 1], words[at], row[at]
    third = np.zeros(len(at))
    asked = np.flatnonzero((place[context] >= 0) & (place[pair[at]] >= 0))  # a triple was learnt only if both its pairs were
    for i, some in _by_shard(shard[context[asked]]):
        some = asked[some]
        third[some] = tries[i].shares(place[context[some]], keys[token[some]])
    n, chance = len(texts), third + rest[context] * chance[pair[at]]
    return [np.bincount(row, minlength=n), np.bincount(row, count[token] > 0, minlength=n).astype(np.int64),
            np.bincount(row, np.log10(overall[token]), minlength=n), np.bincount(row, np.log10(chance), minlength=n)]


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``documents``.

    Tokens are the words in lower case and the end of the text. ``base_score``
    sums log10((c + 1) / (N + V + 1)) over the tokens, with a token's count c, all N
    learnt tokens and the V different ones; ``score`` is the log10 probability under
    the model. Null texts have the end only; repeated rows are scored each; other
    columns are not read.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def scored(batches):
        tries = _open(model)
        for run in runs(batches):
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), *map(pa.array, score_run(run.column("text"), model, tries))],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scored, f"doc_id {key}, n_tokens long, n_known long, base_score double, score double")
