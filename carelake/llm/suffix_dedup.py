"""Removing byte strings that occur more than once, through a Burrows-Wheeler transform.

The transform of a batch of text fragments is searched backwards, breadth first: each round
puts one more byte in front of every string found so far, so common-prefix lengths of
neighbouring suffixes become known in increasing order. The search stops at the minimum
length; neighbours without a length by then share at least that many bytes.
``repeats.repeated_windows`` decides which fragments have to meet in a task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.repeats import Unit, covered, repeated_windows


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least.

    Symbols are below 512. Each round doubles the compared length and sorts only the
    suffixes that are still tied.
    """
    n, known = len(symbols), 7
    key = np.zeros(n, np.int64)
    for i in range(known):
        key <<= 9
        key[: n - i] |= symbols[i:]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    rank = np.empty(n, np.int32)
    while True:
        head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = head
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if known >= depth or not len(tied):
            return order
        rows = order[tied]
        after = rows + known
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = head[tied].astype(np.int64) * (n + 1) + following
        by = np.argsort(key)
        order[tied], key = rows[by], key[by]
        new[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        known *= 2


def shared_prefixes(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """A mask of the positions whose next ``min_length`` symbols also start elsewhere.

    Symbol 0 separates texts; positions closer than ``min_length`` to one have no meaning.
    """
    n = len(symbols)
    order = suffix_order(symbols, min_length)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int32)  # the row of the suffix that starts one symbol earlier
    step[by_symbol] = np.arange(n)
    same = before[by_symbol][1:] == before[by_symbol][:-1]
    last, next_ = np.full(n, -1), np.full(n, n)  # the nearest rows with the same symbol before them
    last[by_symbol[1:][same]] = by_symbol[:-1][same]
    next_[by_symbol[:-1][same]] = by_symbol[1:][same]

    apart = np.zeros(n + 1, bool)  # between rows i-1 and i: the common prefix is known, and shorter than min_length
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(min_length):
        if not len(low):
            break
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)
        text = before[rows] > 0
        first = np.flatnonzero(text & (last[rows] < low[owner]))
        final = np.flatnonzero(text & (next_[rows] >= high[owner]))
        first = rows[first[np.argsort(owner[first] * 512 + before[rows[first]])]]
        final = rows[final[np.argsort(owner[final] * 512 + before[rows[final]])]]
        low, high = step[first], step[final] + 1
        fresh = ~(apart[low] & apart[high])
        low, high = low[fresh], high[fresh]
        apart[low] = apart[high] = True
    shared = np.zeros(n, bool)
    shared[order] = ~(apart[:-1] & apart[1:])
    return shared


def compare_fragments(pieces: list[bytes], counts: list[int], min_length: int) -> list[np.ndarray]:
    """For each piece, which of its first ``count`` positions start a string found in another."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    shared = shared_prefixes(symbols, min_length)
    return [shared[end - len(p) - 1 :][:n] for end, p, n in zip(ends, pieces, counts, strict=True)]


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``min_length`` bytes which starts anywhere else too.

    All occurrences go, the first included, and strings are judged on the input. Matches stay
    inside documents. Returns ``id_column``, ``n_bytes``, ``spans`` (the removed byte ranges as
    ``(first, past)``) and ``kept`` (the other bytes; a cut may split a character). A null or
    short text is kept whole; null counts as empty. Rows that repeat an id must repeat its text;
    a row without id is returned whole and compared with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    runs = repeated_windows(spark, docs.where("id IS NOT NULL"), Unit(False, min_length, min(64, min_length)), partial(compare_fragments, min_length=min_length))

    @F.pandas_udf("spans array<struct<first: int, past: int>>, kept binary")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for data, found in zip(text, runs, strict=True):
            data = (data or "").encode()
            if found is None:
                out.append(([], data))
                continue
            gone = covered([(r["first"], r["past"]) for r in found], min_length, len(data))
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans = [{"first": int(a), "past": int(b)} for a, b in edges.reshape(-1, 2)]
            out.append((spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["spans", "kept"])

    joined = docs.join(runs, "id", "left").select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut("text", "runs").alias("r"))
    return joined.select(F.col("id").alias(id_column), "n_bytes", "r.*")
