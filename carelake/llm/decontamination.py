"""Removing benchmark passages from training text with a generalised suffix automaton.

The automaton of all normalised test items is built once and sent to the executors; document
words then stream through it, and the longest match that ends at each word is known at every
step. Items are taken in blocks of bounded size, so the automaton fits in a worker however
large the benchmark grows: further blocks are further passes over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import bound_batches, set_aside

#: Item words in one automaton; about 300 bytes of memory each.
BLOCK_WORDS = 200_000

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_NORMAL = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normal_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Every word sequence of some items; reports the windows that end at each word of a text."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: dict[tuple[int, int], int] = {}
        self.link, self.length, self._arcs = [-1], [0], [[]]
        self.shortest = min((min(window, len(w)) for _, w in items), default=window)
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self._arcs = []
        # (state, window length) -> the items that hold it
        self.windows: dict[int, dict[int, set]] = {}
        for item, words in coded:
            size = min(window, len(words))
            for i, (state, _) in enumerate(self._states(words)):
                if i >= size - 1:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def _add(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self._arcs.append([])
        return len(self.length) - 1

    def _arc(self, state: int, word: int, to: int) -> None:
        if (state, word) not in self.next:
            self._arcs[state].append(word)
        self.next[state, word] = to

    def _split(self, state: int, word: int, to: int) -> int:
        """The state of the strings that reach ``to`` from ``state``, apart from its longer ones."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._add(self.length[state] + 1, self.link[to])
        for w in self._arcs[to]:
            self._arc(copy, w, self.next[to, w])
        self.link[to] = copy
        while state >= 0 and self.next.get((state, word)) == to:
            self.next[state, word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (last, word) in self.next:
            return self._split(last, word, self.next[last, word])
        new = self._add(self.length[last] + 1, 0)
        while last >= 0 and (last, word) not in self.next:
            self._arc(last, word, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last, word])
        return new

    def _states(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and the length of the longest match that ends there."""
        state = length = 0
        for w in words:
            while state and (state, w) not in self.next:
                state = self.link[state]
                length = self.length[state]
            if (state, w) in self.next:
                state, length = self.next[state, w], length + 1
            yield state, length

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges that lie in a window of an item, merged and in order, and those items."""
        codes = np.array([self.vocabulary.get(w, -1) for w in words] + [-1], np.int64)
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False))
        spans: list[tuple[int, int]] = []
        items: set = set()
        for first, past in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= self.shortest].tolist():
            for end, (state, length) in enumerate(self._states(codes[first:past].tolist()), first + 1):
                while state > 0:
                    for size, held in self.windows.get(state, {}).items():
                        if size <= length:
                            items |= held
                            begin = end - size
                            while spans and spans[-1][1] >= begin:
                                begin = min(begin, spans.pop()[0])
                            spans.append((begin, end))
                    state = self.link[state]
        return spans, items


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = normal_words(text)
        if words and item is not None:
            if block and size + len(words) > limit:
                yield block
                block, size = [], 0
            block.append((item, words))
            size += len(words)
    yield block


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark passages found in each text.

    A struct of ``n_words``, ``spans`` (word ranges ``(first, past)`` inside a run of ``window``
    words that an item also holds; an item with fewer words counts as one run) and ``items``
    (their ids as strings, sorted). Null texts and items have no words. An existing column named
    ``leaks`` is replaced; all others stay as they are.
    """
    bound_batches(spark)
    item_rows = items.select(F.col(item_id).cast("string"), item_text)
    found = None
    for block in _blocks(item_rows, BLOCK_WORDS):
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        column = _matcher(automaton)(F.col(text_column))
        found = column if found is None else _merge(found, column)
    return docs.withColumn("leaks", found)


_LEAKS = "n_words long, spans array<struct<first: int, past: int>>, items array<string>"


def _matcher(automaton):
    @F.pandas_udf(_LEAKS)
    def match(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            words = normal_words(t)
            spans, items = automaton.value.matches(words)
            rows.append((len(words), [{"first": a, "past": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match


def _merge(a: Column, b: Column) -> Column:
    """Join what two blocks of items have found."""

    @F.pandas_udf(_LEAKS)
    def merge(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        spans = []
        for x, y in zip(a["spans"], b["spans"], strict=True):
            merged: list[dict] = []
            for s in sorted([*x, *y], key=lambda s: s["first"]):
                if merged and merged[-1]["past"] >= s["first"]:
                    merged[-1]["past"] = max(merged[-1]["past"], s["past"])
                else:
                    merged.append(dict(s))
            spans.append(merged)
        items = [sorted({*x, *y}) for x, y in zip(a["items"], b["items"], strict=True)]
        return pd.DataFrame({"n_words": a["n_words"], "spans": spans, "items": items})

    return merge(a, b)


def _without(text: str, spans: str) -> Column:
    """The texts without the given word ranges; everything else stays byte for byte."""

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(text, spans, strict=True):
            if t is None or not len(found):
                out.append(t)
                continue
            data, at, kept = t.encode(), 0, []
            places = [m.span() for m in _WORD.finditer(data)]
            for s in found:
                kept.append(data[at : places[s["first"]][0]])
                at = places[s["past"] - 1][1]
            out.append(b"".join([*kept, data[at:]]).decode())
        return pd.Series(out, dtype=object)

    return cut(text, spans)


def remove_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, text_column: str = "text", window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of ``docs``; drop documents of which they cover over ``max_coverage``.

    Columns are those of ``docs``. Null, empty and clean texts stay as they are.
    """
    docs, restore = set_aside(docs, ["leaks"], [text_column])
    columns = docs.columns
    found = find_leaks(spark, docs, items, text_column, window=window)
    hit = F.aggregate("leaks.spans", F.lit(0), lambda n, s: n + s["past"] - s["first"])
    found = found.where(hit <= max_coverage * F.col("leaks.n_words"))
    return restore(found.withColumn(text_column, _without(text_column, "leaks.spans")).select(*columns))
