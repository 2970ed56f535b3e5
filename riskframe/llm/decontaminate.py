"""Benchmark decontamination: find the word sequences of test items in documents.

Every run of ``WINDOW`` words of a test item is a window; a shorter item is one
window. The hashes of all windows mark slots of a broadcast table of fixed size.
Each run of words of the documents is looked up there, and those that meet a
marked slot are then compared with the windows word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Windows that a broadcast table may hold: some hundred MB. A larger set is joined by a shuffle instead.
BROADCAST_WINDOWS = 1_000_000
# Slots of the table of hashes, a byte each. More windows than slots only mean more runs of words to compare.
SLOTS = 1 << 20


def words(text: str) -> Column:
    """Words of a text: digits, letters A-Z in lower case and all signs beyond ASCII. Null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD), F.lit(0))


def _starts(own: str, length: Column | int) -> Column:
    """Places, from 1, at which ``length`` words of the array column ``own`` begin."""
    last = F.size(own) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _window(own: str, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(own, start, length), " ")


def _slot(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(SLOTS)).cast("int")


def _marked(sought: DataFrame) -> Column:
    """``SLOTS`` bytes, 1 where the hash of a window falls. The driver sees at most as many numbers."""
    marked = bytearray(SLOTS)
    for row in sought.select(_slot(F.split("window", " ")).alias("slot")).distinct().toLocalIterator():
        marked[row.slot] = 1
    return F.lit(bytes(marked))


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, content, n_words, n_hit, item_ids) for every row of ``documents``; ``content`` is a hash of the text.

    ``items`` has item_id and text. A word is hit if it lies inside any
    occurrence of a window; ``item_ids`` are the items with a window in the text,
    as sorted strings. Null texts have no words, items without words no window, and
    a null item_id hits words but is not listed. Repeated rows are returned each.
    Other columns are not read.
    """
    checkpoint_dir(items.sparkSession)
    tests = items.select(F.col("item_id").cast("string"), words("text").alias("own")).where(F.size("own") > 0)
    length = F.least(F.size("own"), F.lit(window))
    sought = (tests.select("item_id", length.alias("length"), F.explode(F.transform(_starts("own", length), lambda i: _window("own", i, length))).alias("window"))
              .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")).checkpoint())
    lengths = {r.length: r["count"] for r in sought.groupBy("length").count().collect()}  # at most `window` rows
    marked = _marked(sought)
    if sum(lengths.values()) <= BROADCAST_WINDOWS:
        sought = F.broadcast(sought)
    likely = F.array().cast("array<struct<length:int,start:int,window:string>>")
    for n in sorted(lengths):
        met = F.filter(_starts("own", n), lambda i: F.substring(marked, _slot(F.slice("own", i, n)) + 1, F.lit(1)) == F.lit(b"\x01"))
        likely = F.concat(likely, F.transform(met, lambda i: F.struct(F.lit(n).alias("length"), i.alias("start"), _window("own", i, n).alias("window"))))
    # The texts are read once; what is kept of them is small.
    read = (documents.select("doc_id", F.xxhash64("text").alias("content"), words("text").alias("own"))
            .select("doc_id", "content", F.size("own").cast("long").alias("n_words"), likely.alias("likely")).checkpoint())
    # Equal rows share a key, so their hits are counted once and joined to each of them.
    hits = (read.select("doc_id", "content", F.inline("likely")).join(sought, ["length", "window"])
            .select("doc_id", "content", "items", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")))
    found = (hits.groupBy("doc_id", "content", "word").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
             .groupBy("doc_id", "content").agg(F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")))
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("content").alias("hit_content"), "n_hit", "item_ids")
    return (read.select("doc_id", "content", "n_words").join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("content") == F.col("hit_content")), "left")
            .select("doc_id", "content", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def remove_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` without a window of any item, with all their columns."""
    hit = (find_items(documents, items, window).where("n_hit > 0")
           .select(F.col("doc_id").alias("_hit_id"), F.col("content").alias("_hit_content")).distinct())
    return documents.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("_hit_content")), "left_anti")
