"""Removing word sequences that occur more than once, by relative Lempel-Ziv parsing.

Each document is factored greedily against an index of the reference text. A factor is the
longest stretch that continues one earlier occurrence. Parsing resumes at the first window
that the factor does not hold whole, not behind the factor, so windows across factor
boundaries are looked up too and none is missed. ``repeats.repeated_windows`` splits the
reference into blocks such that a repeated window always meets its other occurrences.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.hashing import Runs, Words
from carelake.llm.repeats import Unit, covered, repeated_windows


def factor(pieces: list[bytes], counts: list[int], window: int) -> list[np.ndarray]:
    """For each piece, which of its first ``count`` windows also occur in another piece."""
    words = Words(pieces)
    hashes = Runs(words.hash).every(window)
    seen: dict[int, tuple[int, int]] = {}
    windows = [hashes[words.first[i] :][:n] for i, n in enumerate(counts)]
    marks = [np.zeros(n, bool) for n in counts]
    for i, own in enumerate(windows):
        at, keys = 0, own.tolist()
        while at < len(keys):
            source, begin = seen.setdefault(keys[at], (i, at))
            if source == i:
                at += 1
                continue
            other = windows[source][begin:]
            length = min(len(keys) - at, len(other))
            differs = np.flatnonzero(own[at : at + length] != other[:length])
            length = int(differs[0]) if len(differs) else length
            marks[i][at : at + length] = marks[source][begin : begin + length] = True
            at += length
    return marks


def remove_repeated_words(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """Cut every word that lies in a sequence of ``window`` words which starts anywhere else too.

    Words are separated by ASCII white space and compared unchanged. All occurrences go, the
    first included, and windows are judged on the input. Returns ``id_column``, ``n_words``,
    ``spans`` (removed word ranges as ``(first, past)``) and ``kept`` (the other words, one space
    between them). A null text has no words. Rows that repeat an id must repeat its text; a row
    without id is returned whole and compared with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    runs = repeated_windows(spark, docs.where("id IS NOT NULL"), Unit(True, window, min(6, window)), partial(factor, window=window))

    @F.pandas_udf("n_words long, spans array<struct<first: int, past: int>>, kept string")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for data, found in zip(text, runs, strict=True):
            words = (data or "").encode().split()
            spans, kept = [], words
            if found is not None:
                gone = covered([(r["first"], r["past"]) for r in found], window, len(words))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans = [{"first": a, "past": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                bounds = [0, *edges, len(words)]
                kept = [w for a, b in zip(bounds[::2], bounds[1::2], strict=True) for w in words[a:b]]
            out.append((len(words), spans, b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "spans", "kept"])

    joined = docs.join(runs, "id", "left").select("id", cut("text", "runs").alias("r"))
    return joined.select(F.col("id").alias(id_column), "r.*")
