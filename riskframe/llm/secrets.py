"""Secret scan: find credentials in texts and tell live ones from widely copied examples.

Three patterns find candidates. Every candidate value is then counted over the
whole corpus by the repositories and owners that hold it, with copies of a text
counted once: a key from a manual turns up everywhere, a real one in few texts or
with few owners, even where its text was copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir

# Kind of secret: its pattern, the group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# A value is an example if more repositories and also more owners than these hold it.
MAX_REPOSITORIES, MAX_OWNERS = 9, 4
MIN_DIFFERENT = 8
BLOCK = 256  # elements of an array that are summed up together

_SPAN = "struct<start:int,kind:int,stop:int,name:string,value:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas in it refer to it."""
    return F.transform(F.array(value), use)[0]


def _sums_before(numbers: Column) -> Column:
    """For each number of an array the sum of those before it, with one more element for the sum of all.

    Sums run within blocks and over the blocks, because adding an element to an array copies it.
    """
    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def within(blocks: Column) -> Column:
        totals = scan(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda done, x: done + x)), F.lit(0))
        return _bound(totals, lambda t: F.concat(F.flatten(F.transform(blocks, lambda b, i: F.slice(scan(b, F.get(t, i)), 1, F.size(b)))), F.slice(t, -1, 1)))

    cut = lambda n: F.transform(F.sequence(F.lit(0), F.floor(F.size(n) / BLOCK).cast("int")), lambda i: F.slice(n, i * BLOCK + 1, BLOCK))
    return _bound(numbers, lambda n: _bound(cut(n), within))


def _spans(text: Column, order: int, name: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern whose value is long enough. The texts between the matches give their places."""
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("before"), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def placed(parts: Column, begin: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            start = F.get(begin, i) + part["before"]
            return F.struct(start.alias("start"), F.lit(order).alias("kind"), (start + part["match"]).alias("stop"), F.lit(name).alias("name"), part["value"].alias("value"))
        return F.filter(F.transform(parts, span), lambda s: F.coalesce(F.length(s["value"]) >= least, F.lit(False)))

    found = _bound(parts, lambda p: _bound(_sums_before(F.transform(p, lambda x: x["before"] + F.coalesce(x["match"], F.lit(0)))), lambda begin: placed(p, begin)))
    return F.when(F.regexp_like(text, F.lit(pattern)), found.cast(f"array<{_SPAN}>")).otherwise(none)


def find_spans(text: Column) -> Column:
    """All candidates of a text by place and kind: start and stop in characters, kind and value."""
    return F.array_sort(F.concat(*[_spans(text, i, name, *how) for i, (name, how) in enumerate(PATTERNS.items())]))


def scan_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source", max_repositories: int = MAX_REPOSITORIES,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Candidates of every document, and which of them are live.

    Returns (doc_id, content, spans, live) for every row, where ``content`` is a
    hash of the text. ``spans`` are all candidates; ``live`` are the places of the
    values that look random, with a digit and ``MIN_DIFFERENT`` different characters,
    and that at most ``max_repositories`` repositories or at most ``max_owners`` owners
    hold. So a value that a single owner repeats stays live. Equal texts count once,
    for one of their owners. Null texts have no candidates; a null owner or repository
    counts as one more of its kind; repeated rows are returned each. Other columns are
    not read.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = documents.select("doc_id", F.xxhash64("text").alias("content"), F.xxhash64(F.col(repository).cast("string")).alias("repository"),
                            F.xxhash64(F.col(owner).cast("string")).alias("owner"), find_spans(text).alias("spans")).checkpoint()
    found = base.select("doc_id", "content", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.xxhash64("span.value"))
    value = F.col("span.value")
    random = value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DIFFERENT)
    # Counted level by level, so that each step adds up partial counts of a value however many copies it has.
    spread = (found.groupBy("value", "content").agg(F.max(random).alias("random"), F.min(F.struct("owner", "repository")).alias("held"))
              .groupBy("value", "held.owner", "held.repository").agg(F.max("random").alias("random"))
              .groupBy("value", "owner").agg(F.max("random").alias("random"), F.count("*").alias("repositories"))
              .groupBy("value").agg(F.max("random").alias("random"), F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    own = spread.where(F.col("random") & ((F.col("repositories") <= max_repositories) | (F.col("owners") <= max_owners))).select("value", "repositories")
    place = F.struct((F.col("span.stop") - F.length("span.value")).alias("start"), F.col("span.stop").alias("stop"), "repositories")
    live = (found.join(own, "value").select(F.col("doc_id").alias("live_id"), F.col("content").alias("live_content"), place.alias("place"))
            .groupBy("live_id", "live_content").agg(F.array_sort(F.collect_set("place")).alias("live")))
    return (base.join(live, F.col("doc_id").eqNullSafe(F.col("live_id")) & (F.col("content") == F.col("live_content")), "left")
            .select("doc_id", "content", "spans", F.coalesce("live", F.array().cast("array<struct<start:int,stop:int,repositories:bigint>>")).alias("live")))


def redact(documents: DataFrame, mask: str = "[secret]", **options) -> DataFrame:
    """All columns of ``documents`` with ``mask`` in place of every live secret; ``n_chars``, where there is one, follows the text."""
    live = (scan_secrets(documents, **options).where(F.size("live") > 0)
            .groupBy(F.col("doc_id").alias("_live_id"), F.col("content").alias("_live_content")).agg(F.first("live").alias("_live")))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate("_live", begin, lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["text"].alias("text")))
                      .otherwise(F.struct(s["stop"].alias("at"), F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mask)).alias("text"))))
    rest = F.concat(cut["text"], F.substring(F.col("text"), cut["at"] + 1, F.length("text")))
    joined = documents.join(live, F.col("doc_id").eqNullSafe(F.col("_live_id")) & (F.xxhash64("text") == F.col("_live_content")), "left")
    clean = joined.withColumn("text", F.when(F.col("_live").isNotNull(), rest).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_live").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*documents.columns)
