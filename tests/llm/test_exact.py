"""Exact duplicates against a plain grouping, over several batches and with colliding digests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.llm import exact

SPACES = " \t\n\v\f\r"
TEXTS = ["a b", "ab", " a\nb ", "a b", None, "", " \n", "long " * 30_000, "long" * 30_000, "é 中", "é中", "中é", "only one"]


def write(spark, folder, rows):
    """Documents whose other columns have the names of results."""
    spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, kept int").repartition(2).write.mode("append").parquet(folder)


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(dict.fromkeys(map(ord, SPACES))), []).append((-len(t or ""), i is None, i or 0, i))
    result = []
    for members in groups.values():
        keep = min(members)
        result += [(m[3], keep[3], len(members), n == 0) for n, m in enumerate(sorted(members))]
    return sorted(result, key=str)


def decided(frame):
    return sorted((tuple(r) for r in frame.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """All texts under two ids, with a repeated row and rows without an id."""
    rows = [(i, t) for i, t in enumerate(TEXTS + TEXTS[::-1])]
    return rows + [rows[1], (None, "a b"), (None, "nobody's")]


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: text[:1]], ids=["sha256", "colliding"])
def test_decisions_match_plain_grouping(spark, tmp_path, rows, digest):
    write(spark, f"{tmp_path}/documents", rows)
    found = exact.exact_duplicates(spark, f"{tmp_path}/documents", digest=digest)
    assert decided(found) == brute(rows)


def test_later_files_meet_what_is_remembered(spark, tmp_path, rows):
    folder, state = f"{tmp_path}/documents", f"{tmp_path}/state"
    write(spark, folder, rows[:10])
    assert decided(exact.exact_duplicates(spark, folder, state=state)) == brute(rows[:10])
    write(spark, folder, rows[10:])
    exact.remember_texts(spark, folder, state, bytes_per_batch=1)
    sizes = exact.remembered_texts(spark, state).agg(F.sum("group_size"), F.count("*")).first()
    assert sizes[0] == len(rows) and sizes[1] == len({r[0] for r in exact.exact_duplicates(spark, folder).select("digest").collect()})
    assert decided(exact.exact_duplicates(spark, folder, state=state)) == brute(rows)


def test_single_file_and_empty_table(spark, tmp_path, rows):
    spark.createDataFrame(rows[:5], "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/one")
    file = next(p for p in (tmp_path / "one").iterdir() if p.suffix == ".parquet")
    assert decided(exact.exact_duplicates(spark, str(file))) == brute(rows[:5])
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none")
    assert exact.exact_duplicates(spark, f"{tmp_path}/none").count() == 0
