"""Licence scan: recognise licences by the sentences that announce them.

A text is brought to plain words, whatever its line breaks and comment marks, and
searched for the known sentences of licences. The identifiers found in a document,
in order, are matched against rules from the most to the least specific; a match
uses its sentences up.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRANT = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
          "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
          "and to permit persons to whom the Software is furnished to do so")
_COMPLY = '(the "License"); you may not use this file except in compliance with the License'
_GNU = "you can redistribute it and/or modify it under the terms of the"
_FSF = "as published by the Free Software Foundation"

# Identifiers of sentences by which licences are announced or granted. <under> stands for "Licensed under" and its like, other names in <> for one to twelve words.
SENTENCES = {
    "apache-2-line": "<under> the Apache License, Version 2.0",
    "apache-2-short": "<under> the Apache License 2.0",
    "apache-2-header": f"Licensed under the Apache License, Version 2.0 {_COMPLY}",
    "apache-2-asf": f"The ASF licenses this file to you under the Apache License, Version 2.0 {_COMPLY}",
    "apache-2-copy": "You may obtain a copy of the License at <scheme> www.apache.org/licenses/LICENSE-2.0",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "mit-line": "Released under the MIT License",
    "mit-licensed": "<under> the MIT License",
    "mit-grant": f"{_GRANT}, subject to the following conditions",
    "mit-0-grant": _GRANT,
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
             "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice "
                     "and this permission notice appear in all copies",
    "isc-line": "<under> the ISC License",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "gpl-warranty": "<work> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "bsd-forms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
                  "materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "Neither the name of <holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
                   "written permission",
    "bsd-2-line": "<under> the BSD 2-Clause License",
    "bsd-3-line": "<under> the BSD 3-Clause License",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-line": "<under> the Mozilla Public License 2.0",
    "mpl-2-version": "<under> the Mozilla Public License, Version 2.0",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-1.1-header": f"The contents of this file are subject to the Mozilla Public License Version 1.1 {_COMPLY}",
    "epl-1-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    "epl-2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at <place>",
    "boost-line": "<under> the Boost Software License, Version 1.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
                  "following restrictions",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "<holder> has waived all copyright and related or neighboring rights to <work>",
    "cc0-title": "CC0 1.0 Universal",
}
# Licence and the sentences that show it, in this order and next to each other among the known ones.
RULES = [
    ("Apache-2.0", ("apache-2-header", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-asf", "apache-2-copy")),
    ("BSD-4-Clause", ("bsd-forms", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-forms", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-forms", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-forms", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "as-is")),
    ("MIT-0", ("mit-0-grant", "as-is")),
    *[(name, (key,)) for name, keys in {
        "Apache-2.0": ("apache-2-header", "apache-2-asf", "apache-2-line", "apache-2-short", "apache-2-title"), "BSD-2-Clause": ("bsd-forms", "bsd-2-line"),
        "BSD-3-Clause": ("bsd-3-line",), "MIT": ("mit-grant", "mit-line", "mit-licensed"), "MIT-0": ("mit-0-grant",), "ISC": ("isc-grant", "isc-grant-and", "isc-line"),
        "0BSD": ("0bsd-grant",), "MPL-2.0": ("mpl-2-header", "mpl-2-line", "mpl-2-version", "mpl-2-title"), "MPL-1.1": ("mpl-1.1-header",), "EPL-1.0": ("epl-1-header",),
        "EPL-2.0": ("epl-2-header",), "BSL-1.0": ("boost-line", "boost-title"), "Zlib": ("zlib-grant",), "Unlicense": ("unlicense",), "CC0-1.0": ("cc0-waiver", "cc0-title"),
    }.items() for key in keys],
]
for _name, _title, _version in (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
                                ("AGPL", "Affero General", "3")):
    _id, _full = f"{_name.lower()}-{_version}", f"GNU {_title} Public License"
    _spdx = f"{_name}-{_version if '.' in _version else _version + '.0'}"
    SENTENCES |= {
        f"{_id}-later": f"{_GNU} {_full} {_FSF}, either version {_version} of the License, or (at your option) any later version",
        f"{_id}-only": f"{_GNU} {_full} {_FSF}, version {_version} of the License",
        f"{_id}-only-short": f"{_GNU} {_full} {_FSF}, version {_version}",
        f"{_id}-only-before": f"{_GNU} {_full} version {_version} {_FSF}",
        f"{_id}-line": f"<under> the {_full}, version {_version}",
        f"{_id}-line-later": f"<under> the {_full}, version {_version} or later",
    }
    RULES += [(f"{_spdx}-or-later", (f"{_id}-later", "gpl-warranty")), (f"{_spdx}-or-later", (f"{_id}-later",)), (f"{_spdx}-or-later", (f"{_id}-line-later",)),
              *[(f"{_spdx}-only", (f"{_id}-{kind}",)) for kind in ("only", "only-short", "only-before", "line")]]
for _kind, _title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        _id = f"cc-{_kind.lower()}-{_version[0]}"
        SENTENCES |= {f"{_id}-line": f"<under> CC {_kind} {_version}", f"{_id}-title": f"<under> a Creative Commons {_title} {_version} {_area} License",
                      f"{_id}-the": f"<under> the Creative Commons {_title} {_version} {_area} License"}
        RULES += [(f"CC-{_kind}-{_version}", (f"{_id}-{form}",)) for form in ("line", "title", "the")]

_SOME = r"[^ \n]+(?:[ \n][^ \n]+){0,11}?"
_UNDER = r"(?:(?:this|the)[ \n][^ \n]+[ \n]is[ \n])?(?:dual[ \n])?(?:licen[cs]ed|released|distributed|published|available)[ \n]under(?:[ \n]the[ \n]terms[ \n]of)?"


def _pattern(sentence: str) -> str:
    """Regular expression for a sentence in plain words, which may run over several lines."""
    parts = [_UNDER if p == "<under>" else _SOME if p[0] == "<" else p.lower() for p in re.findall(r"<\w+>|[^\W_]+", sentence)]
    return r"[ \n]".join(re.sub("^(sub)?licen[cs]e", r"\1licen[cs]e", p) for p in parts)


def plain_words(text: Column) -> Column:
    """Letters and digits in lower case with single blanks between them, or a line break where a sentence may start or end."""
    text = F.regexp_replace(F.lower(text), r"""[.!?:;]["']*(?!\S)|(?<!\S)[-–—]+(?!\S)|/[/*]|[*#<>|()\[\]{}\v]""", "\n")
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*+(?:(?:rem|dnl) )?", "\n")
    return F.trim(text)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, sentence_ids, licenses) for every row: known sentences in order, and the licences that the rules see in them.

    A sentence starts and ends at a line break, a bracket, a comment mark, a dash,
    or punctuation before white space, and may itself run over any of these. Where
    several known sentences start at one place, the longest counts. A licence is
    listed once, in the order of the rules. Null texts have no sentences; repeated
    rows are returned each. Other columns are not read.
    """
    patterns = sorted(((_pattern(s), key) for key, s in SENTENCES.items()), key=lambda p: (p[0].startswith((_UNDER, _SOME)), -len(p[0])))
    known = rf"(?<![^\n])(?:{'|'.join(p for p, _ in patterns)})(?![^\n])"
    name = lambda found: F.coalesce(*[F.when(found.rlike(rf"\A(?:{p})\z"), F.lit(key)) for p, key in patterns])
    none = F.array().cast("array<string>")
    read = documents.select("doc_id", F.regexp_extract_all(plain_words(F.coalesce("text", F.lit(""))), F.lit(known), F.lit(0)).alias("found"))
    read = read.select("doc_id", F.when(F.size("found") > 0, F.transform("found", name)).otherwise(none).alias("sentence_ids"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f",{',,'.join(ids)},").alias("ids")) for name, ids in RULES])
    start = F.struct(F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(",")).alias("left"), none.alias("licenses"))
    matched = F.aggregate(rules, start, lambda done, rule: F.when(F.contains(done["left"], rule["ids"]), F.struct(
        F.replace(done["left"], rule["ids"], F.lit(";")).alias("left"), F.array_union(done["licenses"], F.array(rule["name"])).alias("licenses"))).otherwise(done))
    return read.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, matched["licenses"]).otherwise(none).alias("licenses"))
