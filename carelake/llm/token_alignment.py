"""Aligning the tokens that two vocabularies give for the same texts.

Both tokenisations spell the same bytes, so they can be cut where a token of each ends. Most such
places lie before a token that starts with a space. Those that both sides share are found first,
for many texts at once. They split the texts into short windows, which recur all the time, so how
a window aligns is worked out once and remembered under its two tuples of token ids.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import SPLIT, byte_symbols
from carelake.llm.hashing import Runs, chunks, mix
from carelake.llm.tables import bound_batches, stored
from carelake.session import new_run_dir

SPACE = "▁"
#: Windows that a worker remembers, and the most tokens of each; bytes of texts aligned together.
REMEMBERED, REMEMBERED_LENGTH, TOGETHER = 100_000, 32, 1 << 20
#: The most frequent id pairs, whose counts go to every task. The other pairs are joined.
SHARED_PAIRS = 1 << 18
#: From this many links on, the ids of a group are counted before they are paired.
LONG_GROUP = 64
_NONE = np.zeros(0, np.uint32)


def _spell(bytes_of: list[bytes], ids: list[int]) -> bytes:
    return b"".join(map(bytes_of.__getitem__, ids))


class ByteVocabulary:
    """A byte-level vocabulary; strings of its special tokens are plain text."""

    def __init__(self, text: str):
        spec, byte_of = json.loads(text), byte_symbols()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes_of = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self._coder = tiktoken.Encoding("byte-level", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of a space and each text; none if they do not spell both."""
        out = []
        for text in texts:
            ids = self._coder.encode_ordinary(" " + text)
            out.append(np.array(ids, np.uint32) if text and _spell(self.bytes_of, ids) == b" " + text.encode() else _NONE)
        return out


class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback, which starts each text with a space."""

    def __init__(self, model: bytes):
        self._coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._coder.id_to_piece(i) for i in range(self._coder.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(SPACE, " ").encode() for p in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none if they do not spell a space and the text."""
        encoded = zip(texts, self._coder.encode(texts, num_threads=1), strict=True)
        return [np.array(ids, np.uint32) if text and _spell(self.bytes_of, ids) == b" " + text.encode() else _NONE for text, ids in encoded]


def _ranges(first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range behind the other."""
    size = past - first
    return np.arange(size.sum()) + np.repeat(past - np.cumsum(size), size)


class _Side:
    """The tokens of several texts, one text behind the other."""

    def __init__(self, encoded: list[np.ndarray], sizes: np.ndarray, spaced: np.ndarray):
        self.ids = np.concatenate(encoded)
        size = sizes[self.ids]
        self.end = np.cumsum(size)
        self.start = self.end - size
        self.marked = spaced[self.ids]

    def cut(self, anchors: np.ndarray) -> None:
        """Split into windows that start at the anchors, given as a flag for each byte."""
        self.window = np.append(np.flatnonzero(self.marked & anchors[self.start]), len(self.ids))


class Aligner:
    """Aligns texts under two vocabularies, remembering how windows align."""

    def __init__(self, a, b):
        self.vocabularies = a, b
        self._sizes = [np.array([len(t) for t in v.bytes_of]) for v in self.vocabularies]
        self._spaced = [np.array([t.startswith(b" ") for t in v.bytes_of]) for v in self.vocabularies]
        #: Every id as text with each mark that can follow it: inside a group, and at its end.
        self._texts = [f"{i}{mark}" for v, marks in ((a, ",|"), (b, ",;\n")) for mark in marks for i in range(len(v.bytes_of))]
        self._forget()

    def _forget(self) -> None:
        """Start anew with no window remembered."""
        self._known: dict[tuple[bytes, bytes], int] = {}
        #: For each window: its groups as text, their number, and where its id pairs start.
        self._groups: list[str] = []
        self._n_groups, self._pairs_at = array("q"), array("q", [0])
        #: The id pairs of all windows, one behind the other, and how many links each stands for.
        self._pairs, self._times = array("q"), array("q")

    def _windows(self, a: _Side, b: _Side) -> np.ndarray:
        """The number of each window; those not remembered are aligned, all at once."""
        # A window that recurs in these texts is looked up once.
        hashes = [Runs(mix(s.ids + np.uint64(1))).hash(s.window[:-1], s.window[1:]) for s in (a, b)]
        _, first, which = np.unique(mix(hashes[0]) + hashes[1], return_index=True, return_inverse=True)
        order = np.argsort(first)
        left, right, numbers, new, known, fresh = a.ids.tobytes(), b.ids.tobytes(), [], [], self._known, len(self._groups)
        edges = [(4 * s.window[first[order] + n]).tolist() for s in (a, b) for n in (0, 1)]
        for window, i, past_i, j, past_j in zip(first[order].tolist(), *edges, strict=True):
            key = left[i:past_i], right[j:past_j]
            n = known.get(key)
            if n is None:
                n = fresh + len(new)
                new.append(window)
                if past_i - i + past_j - j <= 8 * REMEMBERED_LENGTH:
                    known[key] = n
            numbers.append(n)
        if new:
            self._align(a, b, np.array(new))
        out = np.empty(len(order), np.int64)
        out[order] = numbers
        return out[which]

    def _align(self, a: _Side, b: _Side, windows: np.ndarray) -> None:
        """Cut the windows where tokens of both sides end, and note the groups and id pairs of each."""
        at = [_ranges(s.window[windows], s.window[windows + 1]) for s in (a, b)]
        (ids_a, ids_b), (end_a, end_b) = (a.ids[at[0]], b.ids[at[1]]), (a.end[at[0]], b.end[at[1]])
        last_a, last_b = end_b[np.searchsorted(end_b, end_a)] == end_a, end_a[np.searchsorted(end_a, end_b)] == end_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        past_a, past_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        first_a, first_b = np.append(0, past_a[:-1]), np.append(0, past_b[:-1])
        group_past = np.searchsorted(end_a[past_a - 1], a.end[a.window[windows + 1] - 1], side="right")
        window = np.repeat(np.arange(len(windows)), np.diff(group_past, prepend=0))

        # The groups as text: of each group A's ids, then B's.
        n_a, n_b = map(len, (v.bytes_of for v in self.vocabularies))
        closing = np.isin(np.arange(len(past_b)), group_past - 1)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + first_b[group_a]] = ids_a + n_a * last_a
        order[np.arange(len(ids_b)) + past_a[group_b]] = ids_b + 2 * n_a + n_b * last_b + n_b * (last_b & closing[group_b])
        self._groups += "".join(map(self._texts.__getitem__, order.tolist())).split("\n")[:-1]
        self._n_groups.frombytes(np.diff(group_past, prepend=0).tobytes())

        # Links: every id of a group's A with every id of its B. Long groups have few different ids.
        size_a, size_b = past_a - first_a, past_b - first_b
        long = size_a * size_b > LONG_GROUP
        n = np.where(long, 0, size_b)[group_a]
        x, y = np.repeat(ids_a, n).astype(np.int64), ids_b[_ranges(first_b[group_a], first_b[group_a] + n)]
        found = [(x << 32 | y, np.ones(len(x), np.int64), np.repeat(window[group_a], n))]
        for g in np.flatnonzero(long):
            (x, k), (y, m) = (np.unique(i[f[g] : p[g]], return_counts=True) for i, f, p in ((ids_a, first_a, past_a), (ids_b, first_b, past_b)))
            pairs = (x.astype(np.int64)[:, None] << 32 | y).ravel()
            found.append((pairs, (k[:, None] * m).ravel(), np.full(len(pairs), window[g])))
        pairs, times, window = map(np.concatenate, zip(*found, strict=True))
        by_window = np.argsort(window, kind="stable")
        at = self._pairs_at[-1] + np.cumsum(np.bincount(window, minlength=len(windows)))
        for column, values in ((self._pairs, pairs[by_window]), (self._times, times[by_window]), (self._pairs_at, at)):
            column.frombytes(values.tobytes())

    def align(self, texts: list[str]) -> list[tuple]:
        """Per text: tokens of each side, groups, links, the groups as text, id pairs and their numbers of links."""
        encoded = [v.encode(texts) for v in self.vocabularies]
        whole = [i for i, both in enumerate(zip(*encoded, strict=True)) if len(both[0]) and len(both[1])]
        out = [(0, 0, 0, 0, "", _NONE, _NONE)] * len(texts)
        if not whole:
            return out
        if len(self._groups) >= REMEMBERED:
            self._forget()
        a, b = (_Side([e[i] for i in whole], n, s) for e, n, s in zip(encoded, self._sizes, self._spaced, strict=True))
        shared = [np.zeros(a.end[-1], bool) for _ in "ab"]
        for flags, side in zip(shared, (a, b), strict=True):
            flags[side.start[side.marked]] = True
        for side in (a, b):
            side.cut(shared[0] & shared[1])
        number = self._windows(a, b)
        text_at = np.cumsum([0, *(len(encoded[0][i]) for i in whole)])
        first = np.searchsorted(a.window, text_at)

        pairs_at, pairs, times = (np.frombuffer(x.tobytes(), np.int64) for x in (self._pairs_at, self._pairs, self._times))
        n_groups = np.concatenate(([0], np.cumsum(np.frombuffer(self._n_groups.tobytes(), np.int64)[number])))
        row = _ranges(pairs_at[number], pairs_at[number + 1])
        pairs, times, past = pairs[row], times[row], np.concatenate(([0], np.cumsum(np.diff(pairs_at)[number])))
        windows = number.tolist()
        for k, i in enumerate(whole):
            mine = slice(past[first[k]], past[first[k + 1]])
            own, where = np.unique(pairs[mine], return_inverse=True)
            links = np.bincount(where, times[mine]).astype(np.int64)
            groups = ";".join(map(self._groups.__getitem__, windows[first[k] : first[k + 1]]))
            out[i] = (len(encoded[0][i]), len(encoded[1][i]), int(n_groups[first[k + 1]] - n_groups[first[k]]), int(links.sum()), groups, own, links)
        return out


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(ByteVocabulary(byte_vocabulary), PieceVocabulary(piece_model))


def aligner(spark: SparkSession, byte_vocabulary: str, piece_model: bytes):
    """A function from a text column to the alignment of its tokens under two vocabularies.

    ``byte_vocabulary`` is the JSON text of a byte-level BPE tokenizer (side A, given a space and
    the text), ``piece_model`` a SentencePiece model with byte fallback (side B). The result has
    ``n_a`` and ``n_b`` tokens in ``n_groups`` groups, each ending where tokens of both sides end,
    with ``n_links`` pairs of tokens that share a group. ``groups`` reads ``a1,a2|b1;a3|b2``.
    ``pairs`` are the distinct linked ids, A's in the upper 32 bits, and ``times`` their links.
    A text that is null or empty, or that either side does not spell exactly, has no tokens.
    """
    bound_batches(spark, 2 * TOGETHER)  # the groups as text take several times the text
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    def align(text: pd.Series) -> pd.DataFrame:
        work, texts, rows = _aligner(*shared.value), [t or "" for t in text], []
        for first, past in chunks(texts, TOGETHER):
            rows += work.align(texts[first:past])
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return align


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how many rows of ``aligned(pairs)`` hold each id pair, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, but with the support that each row's links have in all rows.

    ``count_sum`` adds up, over the row's links, in how many rows their id pair is linked.
    ``n_best`` counts the links whose pair has the highest such number for its A id, ties included.
    The counts of the ``SHARED_PAIRS`` most frequent pairs go to every task; the rest are joined.
    """
    work = new_run_dir(spark, "token-alignment")
    aligned = stored(spark, aligned.withColumn("row", F.monotonically_increasing_id()), f"{work}/aligned")
    counts = stored(spark, pair_counts(aligned), f"{work}/counts")
    frequent = counts.orderBy(F.desc("n"), "pair").limit(SHARED_PAIRS).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    @F.pandas_udf("n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, best = table.value
        rows = []
        for p, t in zip(pairs, times, strict=True):
            at = np.minimum(np.searchsorted(known, p), len(known) - 1)
            hit = known[at] == p if len(p) else np.zeros(0, bool)
            at, there = at[hit], t[hit]
            rare = [{"pair": x, "times": y} for x, y in zip(p[~hit].tolist(), t[~hit].tolist(), strict=True)]
            rows.append((int(there[best[at]].sum()), int((there * n[at]).sum()), rare))
        return pd.DataFrame(rows, columns=["n_best", "count_sum", "rare"])

    found = stored(spark, aligned.select("row", look_up("pairs", "times").alias("s")).select("row", "s.*"), f"{work}/support")
    rare = found.select("row", F.inline("rare")).join(counts, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    total = [(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more"))]
    return aligned.drop("pairs", "times").join(found.join(rare, "row", "left").select("row", *total), "row").drop("row")
