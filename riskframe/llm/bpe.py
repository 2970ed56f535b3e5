"""Byte-pair encoding with an automaton over tokens, compiled from a list of merges.

The automaton accepts exactly the token sequences that byte-pair merging
produces. It starts with one state for each byte and an arc between any two. The
merges are then added in order: the gadget of a merge (left, right) cuts the arc
from ``left`` to ``right`` and adds a state for the joined token, which is
entered like ``left`` and left like ``right`` as they were at that moment. Every
state is named by the token on the arcs into it, so the whole table is one
gadget for each merge and its arcs are looked up through the gadgets and kept.
A word has a single path through the automaton; its arc labels are the tokens
when encoding and the bytes when decoding.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskframe.llm.text import runs

# A byte-level vocabulary splits texts into contractions, letters, numbers and other signs with a leading blank, and white space.
SPLIT = r"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
# White space with the other signs up to the next white space. No token crosses the border between two such stretches.
STRETCH = r"[{0}]*[^{0}]+|[{0}]+".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
STRETCHES_KEPT = 250_000
_STRETCH = re.compile(STRETCH)


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """``merges`` holds pairs of byte strings in order of priority; ``ids`` the identifier of each token's bytes."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.ids = ids
        self.labels = {i: token for token, i in ids.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {ids[bytes([b])]: -1 for b in range(256)}
        self.cut: dict[tuple[int, int], int] = {}
        for at, (left, right) in enumerate(merges):
            self._add_gadget(at, ids[left], ids[right], ids[left + right])
        self.arc = lru_cache(1 << 18)(self._arc)
        self.start = lru_cache(1 << 18)(self._start)
        self.reach: dict[bytes, int] = {}  # length of the longest token that goes on after these four bytes
        self.size, self.shorter = ([0] * (max(ids.values()) + 1) for _ in range(2))
        for token, i in ids.items():
            self.size[i], self.shorter[i] = len(token), self._start(token[:-1])
            if len(token) > 4:
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 0))

    def _start(self, word: bytes) -> int:
        """The longest token that ``word`` starts with; -1 for an empty word."""
        return next((self.ids[word[:n]] for n in range(len(word), 0, -1) if word[:n] in self.ids), -1)

    def _add_gadget(self, at: int, left: int, right: int, joined: int) -> None:
        if joined in self.made:
            raise ValueError(f"two merges make the same token: {self.labels[joined]!r}")
        self.cut[left, right] = at
        self.made[joined], self.parts[joined] = at, (left, right)

    def _arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no gadget on the way back to two bytes has cut the arc."""
        upto = len(self.cut)
        while True:
            if self.cut.get((state, token), upto + 1) <= upto:
                return False
            before, after = self.made[state], self.made[token]
            if before < 0 and after < 0:
                return True
            if before > after:  # left as its right part was left, before the gadget cut anything
                upto, state = before - 1, self.parts[state][1]
            else:  # entered as its left part is entered
                upto, token = after, self.parts[token][0]

    def encode(self, word: bytes) -> tuple[int, ...]:
        """Follow the arcs through ``word``, the longest token first; a dead end takes the last arc back."""
        path: list[int] = []
        closed: set[int] = set()
        ids, reach, start, arc, size, shorter, end = self.ids.get, self.reach.get, self.start, self.arc, self.size, self.shorter, len(word)
        at, last = 0, -1
        while at < end:
            head = word[at:at + 4]
            token, longest = None, reach(head)
            if longest:
                stop = at + longest if at + longest < end else end
                while token is None and stop > at + 4:
                    token = ids(word[at:stop])
                    stop -= 1
            if token is None:
                token = start(head)
            while token < 0 or at + size[token] in closed or (last >= 0 and not arc(last, token)):
                if token < 0:
                    closed.add(at)
                    token = path.pop()
                    at -= size[token]
                    last = path[-1] if path else -1
                token = shorter[token]
            path.append(token)
            at += size[token]
            last = token
        return tuple(path)


class _Stretches(dict):
    """Token ids of the stretches met so far; starts anew when ``STRETCHES_KEPT`` are held."""

    def __init__(self, automaton: MergeAutomaton, split: regex.Pattern):
        super().__init__()
        self.automaton, self.split = automaton, split

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        if len(self) >= STRETCHES_KEPT:
            self.clear()
        # Plain letters, with or without a blank before them, are one word in any case.
        if stretch.isascii() and (stretch[1:] if stretch[0] == " " else stretch).isalpha():
            found = self.automaton.encode(stretch.encode())
        else:
            found = tuple(chain.from_iterable(self.get(w) or self.automaton.encode(w.encode()) for w in self.split.findall(stretch)))
        self[stretch] = found
        return found


class Tokenizer:
    """Encodes and decodes texts with the vocabulary of a byte-level ``tokenizer.json`` given as text."""

    def __init__(self, definition: str):
        saved = json.loads(definition)
        signs = byte_signs()
        plain = lambda token: bytes(signs[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in saved["added_tokens"]}
        ids = {plain(t): i for t, i in saved["model"]["vocab"].items() if t not in self.added}
        automaton = MergeAutomaton(ids, [(plain(a), plain(b)) for a, b in pairs])
        self.stretches = _Stretches(automaton, regex.compile(saved["split"]))
        self.labels = automaton.labels | {i: t.encode() for t, i in self.added.items()}
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def encode(self, text: str) -> list[int]:
        """Token ids; strings of added tokens become those tokens."""
        found: list[int] = []
        for part in self.cuts.split(text) if self.cuts else [text]:
            found += [self.added[part]] if part in self.added else chain.from_iterable(map(self.stretches.__getitem__, _STRETCH.findall(part)))
        return found

    def decode(self, ids: list[int]) -> str:
        """Labels of the tokens in a row; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def load_definition(path: str) -> str:
    """Read a ``tokenizer.json`` and add the pattern that splits texts into words.

    Letters and numbers are those of the Unicode version that the tokenizer's own
    library knows: characters that only a later version calls so are left out.
    """
    from tokenizers import Tokenizer as Library

    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    splitter = Library.from_file(path).pre_tokenizer
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    known = {}
    for k in "LN":
        later = [c for c in regex.findall(rf"\p{{{k}}}", every) if len(splitter.pre_tokenize_str("!" + c)) == 1]
        known[k] = rf"[\p{{{k}}}--[{_ranges(later)}]]" if later else rf"\p{{{k}}}"
    saved["split"] = SPLIT.replace("{L}", known["L"]).replace("{N}", known["N"])
    return json.dumps(saved)


def _ranges(characters: list[str]) -> str:
    """The characters as ranges of a character class."""
    codes = np.unique([ord(c) for c in characters])
    parts = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\U{p[0]:08x}-\\U{p[-1]:08x}" for p in parts)


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each worker process, kept between tasks with the words it has met."""
    return Tokenizer(definition)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: the token ids of the whole text, and the text made of them again.

    ``definition`` comes from ``load_definition``. A null text counts as empty and
    has no tokens; repeated rows are encoded each; other columns are not read.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encoded(batches):
        own = _tokenizer(shared.value)
        for run in runs(batches):
            ids = [own.encode(text or "") for text in run.column("text").to_pylist()]
            flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32))
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.ListArray.from_arrays(ends, flat), pa.array(map(own.decode, ids), pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {key}, ids array<int>, decoded string")
