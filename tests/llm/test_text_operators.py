"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from riskframe.llm import bpe, decontaminate, fingerprints, licenses, lm, quality, secrets, simhash, toxicity, warc
from riskframe.llm.components import connected_components
from riskframe.llm.monotone import Monotone

WORDS = "the river runs past old mills and over stones where small birds rest in spring while boats wait near wooden bridges".split()
# The key and the token below are made up for the tests.
KEY, TOKEN = "AKIA" + "Q7" * 8, "t0ken-9f8e7d6c5b"


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n)) + "."


TEXTS = [prose(1), prose(2), None, "", "   \n", "One", prose(1), prose(3, 5_000), "É ß 中文 😀\t" + prose(4), f'password = "{TOKEN}" {KEY}']


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with null, empty and very long texts, a repeated row, a null id and columns whose names clash with results."""
    rows = [(i, t, "en", f"s{i % 3}", 7, "x", 0.5) for i, t in enumerate(TEXTS)]
    rows += [rows[1], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, content string, score double").repartition(3)


def values(frame, *columns):
    return Counter(tuple(map(str, r)) for r in frame.select(*columns).collect())


def test_quality_separates_held_out_text_and_keeps_columns(documents):
    good = quality.describe(pa.array([prose(i) for i in range(200)]))
    # Made-up junk: shouting, symbols and repeats.
    junk = quality.describe(pa.array([prose(i).upper() + "!!!" if i % 2 else "$$$ ### " * 40 for i in range(60)]))
    model = quality.fit_risk(good[:100], np.vstack([good[100:150], junk[:30]]), 50 / 80)
    assert (model.score(good[150:]) >= 0.7).mean() > 0.95 and (model.score(junk[30:]) < 0.7).mean() > 0.95
    assert quality.score_quality(documents, model).count() == documents.count()
    kept = quality.filter_quality(documents, model, 0.0)
    assert kept.columns == documents.columns and kept.count() == documents.count()
    assert quality.fit_risk(good[:0], junk, 0.5).score(junk).min() > 0.99


def test_quality_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(documents, quality.fit_quality(documents, labels)).where("score < 0.99").count() == 0
    assert toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).where("score > 0.01").count() == 0


def test_toxicity_gives_groups_equal_weight():
    # Made-up sentences in which one group is mentioned in toxic texts only.
    texts = [f"{prose(i, 8)} {'you worthless muslim' if i % 2 else 'kind christian neighbours'}" for i in range(400)]
    labels = np.array([i % 2 for i in range(400)])
    neutral = pa.array(["a muslim family", "a christian family"])
    apart = [abs(np.subtract(*toxicity.fit_words(texts, labels, fairness=f).score(neutral))) for f in (0.0, 10.0)]
    assert apart[1] < apart[0] / 2
    assert toxicity.fit_words(texts, labels, fairness=10.0).score(pa.array(["worthless"]))[0] > 0.5


def test_tokens_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer(bpe.load_definition(path))
    r = random.Random(1)
    parts = ["a", " ", "  ", "\n", "é", "the", "ing", "'s", "12", "!", "<|endoftext|>", "<|end", "中", "😀", "\x1c", "\x85", "=====", "²"]
    for text in [t or "" for t in TEXTS] + ["".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(3_000)] + ["a" * 9_000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == text


def test_word_beginnings_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

    ids = Counted({bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257})
    automaton = bpe.MergeAutomaton(ids, [(b"b", b"c"), (b"a", b"b")])
    assert automaton.encode(b"abcab") == (97, 256, 257)
    ids.lookups = 0
    assert automaton.encode(b"xyz" * 50) == tuple(b"xyz" * 50)
    assert ids.lookups < 150


def test_secrets_equal_python_and_live_ones_are_masked(spark, documents):
    kinds = [(re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
             (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
    # Made-up credentials, some too short and one inside another.
    texts = [*TEXTS, "Token: token: abcdefghijk", "secret=short passwd=longenough1", "ab12" * 12 + " AKIAX AKIA" + "Z" * 12, "😀 api_key='" + "0f" * 20 + "'"]
    rows = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for doc_id, spans in secrets.scan_secrets(rows).select("doc_id", "spans").collect():
        expected = sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(kinds) for m in p.finditer(texts[doc_id] or "") if len(m[g]) >= least)
        assert [(s.start, s.kind, s.stop) for s in spans] == expected
    sums = " ".join(f"{i:040x}" for i in range(50_000))  # a made-up list of checksums
    many = secrets.scan_secrets(spark.createDataFrame([(0, sums, "s")], "doc_id long, text string, source string")).first().spans
    assert [(s.start, s.stop) for s in many] == [(41 * i, 41 * i + 40) for i in range(50_000)]
    shared = documents.union(documents.where(F.col("text").contains(KEY)).withColumn("doc_id", F.lit(99).cast("long"))
                             .withColumn("source", F.lit("other")).withColumn("text", F.lit(f"see {KEY}")))
    clean = secrets.redact(shared)
    assert clean.columns == documents.columns and clean.count() == shared.count()
    text = clean.where("doc_id = 9").first().text
    assert TOKEN not in text and KEY in text  # the key has too few different characters


def test_only_widely_spread_values_are_examples(spark):
    # Made-up keys: one in a text that many sources copied, one in many texts of one source, one in many texts of many sources.
    copied, repeated, example = ("AKIA" + f"{c}7X2K9M4" * 2 for c in "ABC")
    rows = [(f"key {copied}", f"s{i}") for i in range(20)] + [(f"{i} {repeated}", "s0") for i in range(20)] + [(f"{i} {example}", f"s{i}") for i in range(20)]
    found = secrets.scan_secrets(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where(F.size("live") > 0).collect()} == set(range(40))


def test_monotone_lists():
    r = np.random.default_rng(0)
    for numbers in (np.unique(r.integers(0, 2**64 - 1, 3_000, dtype=np.uint64)), np.arange(100), np.array([7]), np.sort(r.integers(0, 50, 400))):
        held = Monotone.of(numbers)
        assert (held.at(np.arange(len(numbers))) == numbers.astype(np.uint64)).all()
        asked = np.r_[numbers.astype(np.uint64), np.arange(200, dtype=np.uint64)]
        assert ((held.find(asked) >= 0) == np.isin(asked, numbers.astype(np.uint64))).all()
    assert (Monotone.of(np.zeros(0)).find(np.arange(3, dtype=np.uint64)) == -1).all()


def test_language_model_equals_counts(spark, documents):
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    rows = documents.select("doc_id", "text").collect()
    single, pair, triple = Counter(), Counter(), Counter()
    for _, text in rows:
        single.update(tokens(text))
        pair.update(zip([None, *tokens(text)], tokens(text)))
        triple.update(zip([None, None, *tokens(text)], [None, *tokens(text)], tokens(text)))
    n, v = sum(single.values()), len(single)
    total, fan, total_2, fan_2 = Counter(), Counter(), Counter(), Counter()
    for (a, _), c in pair.items():
        total[a], fan[a] = total[a] + c, fan[a] + 1
    for (a, b, _), c in triple.items():
        total_2[a, b], fan_2[a, b] = total_2[a, b] + c, fan_2[a, b] + 1

    def chance(a, b, w):
        after_one = (pair[b, w] - lm.DISCOUNT + lm.DISCOUNT * fan[b] * (single[w] + 1) / (n + v + 1)) / total[b]
        return (triple[a, b, w] - lm.DISCOUNT + lm.DISCOUNT * fan_2[a, b] * after_one) / total_2[a, b]

    model = lm.build_model(documents)
    assert (model.tokens, model.different) == (n, v)
    scored = {r.doc_id: r for r in lm.score_texts(documents, model).collect()}
    for doc_id, text in rows:
        own = tokens(text)
        base = sum(math.log10((single[w] + 1) / (n + v + 1)) for w in own)
        full = sum(math.log10(chance(*three)) for three in zip([None, None, *own], [None, *own], own))
        assert scored[doc_id].n_tokens == scored[doc_id].n_known == len(own)
        assert scored[doc_id].base_score == pytest.approx(base) and scored[doc_id].score == pytest.approx(full, rel=2e-3)
    empty = lm.build_model(documents.limit(0))
    assert lm.score_texts(documents, empty).where("score != 0 OR n_known != 0").count() == 0


def test_language_model_is_read_in_place(documents):
    model = lm.build_model(documents)
    trie = next(t for t in lm._open(model) if t)
    with open("/proc/self/maps") as maps:
        held = [[int(x, 16) for x in line.split()[0].split("-")] for line in maps if line.rstrip().endswith(".arrow")]
    for array in trie.arrays.values():
        at = array.__array_interface__["data"][0]
        assert not array.nbytes or any(begin <= at < end for begin, end in held)


def test_fingerprints_estimate_weighted_likeness(documents):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    counts = lambda text: Counter(text.encode().lower().split())
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        cut = len(text) // 4
        assert rows[i].edited == text[:len(text) - cut] + following[:cut] and rows[i].n_chars == len(text)
        a, b = counts(text), counts(rows[i].edited)
        assert rows[i].near_edited == pytest.approx(sum((a & b).values()) / max(sum((a | b).values()), 1) if a | b else 1, abs=0.2)
    assert rows[0].fingerprint == rows[6].fingerprint and rows[2].fingerprint == rows[3].fingerprint
    assert fingerprints.fingerprint_edits(documents).count() == documents.count()
    assert fingerprints.fingerprint_edits(documents.limit(0)).count() == 0


def test_fingerprints_without_ids(spark):
    rows = spark.createDataFrame([(None, "bbbb"), (None, "aaaa"), (None, "cccc")], "doc_id long, text string")
    assert sorted(r.edited for r in fingerprints.fingerprint_edits(rows).collect()) == ["aaab", "bbbc", "ccca"]


def test_licenses(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License. More", "licensed under cc by-nc 4.0", None, "",
             ". ".join(licenses.SENTENCES[k] for k in ("mit-grant", "as-is"))]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["Apache-2.0", "MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: ["MIT"]}


def test_licenses_of_wrapped_headers(spark):
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software"""
    gnu = """/* {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1} Public
 * License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version.
 *
 * {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. */"""
    mit = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    endorse = """
3. Neither the name of the Some University nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission."""
    isc = """// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above
// copyright notice and this permission notice appear in all copies."""
    mpl = """dnl This Source Code Form is subject to the terms of the Mozilla Public
dnl License, v. 2.0. If a copy of the MPL was not distributed with this"""
    expected = [(apache, "Apache-2.0"), (gnu.format("This program", "General", "3"), "GPL-3.0-or-later"), (gnu.format("Tool", "General", "2"), "GPL-2.0-or-later"),
                (gnu.format("This library", "Lesser General", "2.1"), "LGPL-2.1-or-later"), (gnu.format("This program", "Affero General", "3"), "AGPL-3.0-or-later"),
                (mit, "MIT"), (bsd, "BSD-2-Clause"), (bsd + endorse, "BSD-3-Clause"), (isc, "ISC"), (mpl, "MPL-2.0"),
                ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"),
                ("This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
                ("It is not\tlicensed under the MIT License.", None)]
    rows = spark.createDataFrame([(i, f"Intro\n\n{t}\n\nint x;") for i, (t, _) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows).collect()}
    assert found == {i: [name] if name else [] for i, (_, name) in enumerate(expected)}


def test_near_groups_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 100)
    r = np.random.default_rng(1)
    base = r.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [np.uint64(1) << r.integers(0, 64, 360).astype(np.uint64) for _ in range(3)]
    prints = np.r_[base, np.r_[np.repeat(base[:30], 2), np.full(300, base[5])] ^ flips[0] ^ flips[1] ^ flips[2], base[:3]]
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    for _ in range(20):
        group = np.where(near, group, len(prints)).min(axis=1)
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.near_groups(rows, 4).collect()} == dict(enumerate(group.tolist()))
    kept = simhash.drop_near_copies(documents, 4, 4)
    assert kept.columns == documents.columns and not {3, 4, 6} & {r.doc_id for r in kept.select("doc_id").collect()}
    assert simhash.simhash_groups(documents.limit(0), 4, 4).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (70, None)], "a long, b long")
    assert values(connected_components(links), "node", "component") == Counter([(str(i), "0") for i in range(41)] + [("50", "50"), ("51", "50")])


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(3, "u3", "é" * 80), (1, "u 1\n", "é" * 80), (2, None, "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", "WARC/1.1\r\n\r\n" * 20)],
                                  "page_id long, url string, html string")
    folder = warc.write_archive(pages)
    read = warc.read_archive(spark, folder)
    held = {r.record_id[10:-1]: r for r in read.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in held.items() if k in "13"} == {"1": ("response", None), "3": ("revisit", "<urn:page:1>")}
    assert all(held[str(p.page_id)].payload.decode() == (p.html or "") for p in pages.collect() if p.page_id not in (3, 5))
    assert read.where("record_type = 'revisit'").count() == 1
    assert warc.read_archive(spark, warc.write_archive(pages.limit(0))).count() == 0


def test_archive_appends_overwrites_and_skips(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * 200) for i in range(4)], "page_id long, url string, html string")
    folder = warc.write_archive(pages.where("page_id < 2"))
    warc.write_archive(pages.where("page_id >= 2"), folder)
    read = lambda: sorted(r.record_id for r in warc.read_archive(spark, folder).collect())
    assert read() == [f"<urn:page:{i}>" for i in range(4)]
    warc.archive_records(pages.limit(1)).write.format("warc").mode("overwrite").save(folder)
    assert read() == ["<urn:page:0>"]
    warc.write_archive(pages.where("page_id = 3"), folder)
    assert read() == ["<urn:page:0>", "<urn:page:3>"]

    row = dict.fromkeys(warc.HEADERS) | {"record_type": "revisit", "refers_to": "<urn:page:1>", "payload": None}
    assert f"\r\nWARC-Profile: {warc.REVISIT_PROFILE}\r\n".encode() in warc.record(row)
    reader = warc.WarcReader(folder, True)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), EqualTo(("payload",), b"")])) == [EqualTo(("payload",), b"")]
    assert reader.wanted == {"record_type": {"revisit"}}
    conditions = warc.read_archive(spark, folder).where("record_type = 'revisit'")
    assert "Filter (" not in conditions._jdf.queryExecution().executedPlan().toString()  # the source applies the condition itself


def test_benchmark_windows_equal_brute_force(spark, documents):
    item = " ".join(prose(1).split()[5:20])
    items = [("a", item), ("b", item.upper()), ("c", "one"), ("d", None), ("e", "!?"), ("f", "not in any document at all but long enough for a window")]
    found = decontaminate.find_items(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.where("n_hit > 0").collect()} == {0: (15, ["a", "b"]), 6: (15, ["a", "b"]), 5: (1, ["c"])}
    assert found.count() == documents.count()
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.remove_contaminated(documents, none).count() == documents.count()
