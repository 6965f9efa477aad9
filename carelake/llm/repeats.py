"""Finding every window of a fixed length that occurs more than once in a collection.

Comparing all windows would shuffle one row per symbol. Instead each window is represented
by its *anchor*: the short run of symbols with the smallest hash inside it. Equal windows
have equal anchors at equal offsets, and neighbouring windows mostly share theirs, so the
consecutive windows of one anchor travel as one *fragment*:

1. Fragments whose anchor occurs once cannot hold a repeated window and are dropped.
2. A fragment that occurs again as a whole is repeated throughout; one row stands for all.
3. Only fragments that share an anchor but differ (the edges of a shared passage) are
   compared symbol by symbol, by the ``compare`` function of the caller, in bounded batches.

The result is exact: no group is capped or sampled. Fragments of an anchor that has more
differing fragments than ``GROUP_LIMIT`` are resolved by counting their windows' hashes in
Spark, so that no task ever holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.hashing import CHUNK_BYTES, Runs, Words, byte_values, chunks, mix, signed
from carelake.session import new_run_dir

#: Differing fragments of one anchor that a task compares at once.
GROUP_LIMIT = 20_000
#: Bytes of fragments that a task compares at once, unless one anchor has more.
BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Unit:
    """What a window counts: bytes or words, how many, and the length of the anchor run."""

    words: bool
    window: int
    anchor: int

    @property
    def span(self) -> int:
        """Number of anchor runs in a window."""
        return self.window - self.anchor + 1


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, in linear time."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def fragments_of(texts: list[bytes], unit: Unit) -> dict[str, np.ndarray]:
    """The fragments of some texts.

    ``text``: index of the text; ``start``: first window, counted in its text; ``n``: number
    of windows; ``anchor`` and ``content``: hashes; ``at``, ``size``: byte range in the text.
    """
    if unit.words:
        words = Words(texts)
        symbols, first, text_at = words.hash, words.first, words.text_at
    else:
        symbols = byte_values(b"".join(texts))
        first = text_at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))))
    if len(symbols) < unit.window:
        return {}
    runs = Runs(symbols)
    hashes = runs.every(unit.anchor)
    # The position in the low bits breaks ties towards the left, the same way in equal windows.
    bits = np.uint64(int(len(hashes)).bit_length())
    best = _sliding_min(((hashes >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64), unit.span)
    at = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(first, np.arange(len(at)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(at)) + unit.window <= first[text + 1])
    if not len(inside):
        return {}
    at, text = at[inside], text[inside]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(text) != 0))))
    n = np.diff(np.append(new, len(at)))
    start, text = inside[new], text[new]
    end = start + n - 1 + unit.window
    out = {"text": text, "start": start - first[text], "n": n, "anchor": signed(hashes[at[new]])}
    out["content"] = signed(mix(runs.raw(start, end) + (end - start).astype(np.uint64)))
    low, high = (words.start[start], words.end[end - 1]) if unit.words else (start, end)
    return out | {"at": low - text_at[text], "size": high - low}


def _fragment_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data = batch.column(0), batch.column(1).cast(pa.binary())
            texts = [x or b"" for x in data.to_pylist()]
            for a, b in chunks(texts):
                found = fragments_of(texts[a:b], unit)
                if found:
                    columns = [ids.take(pa.array(found["text"] + a)), pa.array(found["anchor"]), pa.array(found["content"])]
                    columns += [pa.array(found[c].astype(np.int32)) for c in ("start", "n", "at", "size")]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "anchor", "content", "start", "n", "at", "size"])

    return rows


def _grouped(compare: Callable, unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Feed whole anchor groups, which arrive next to each other, to ``compare`` in batches."""

    def solve(keys: list[tuple[int, int, int]], data: list[bytes]) -> pa.RecordBatch:
        found = [_as_runs(m) for m in compare(data, [k[2] for k in keys])]
        rows = [(*k[:2], f) for k, f in zip(keys, found, strict=True) if f]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["anchor", "content", "hits"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[tuple[int, int, int]] = []
        data: list[bytes] = []
        size = 0
        for batch in batches:
            for anchor, content, n, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BATCH_BYTES and anchor != keys[-1][0]:
                    yield solve(keys, data)
                    keys, data, size = [], [], 0
                keys.append((anchor, content, n))
                data.append(piece)
                size += len(piece)
        if keys:
            yield solve(keys, data)

    return rows


def _as_runs(mask: np.ndarray) -> list[int]:
    """``[first, past, first, past, ...]`` of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()


def _window_hashes(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, n, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = Runs(Words([piece]).hash if unit.words else byte_values(piece)).every(unit.window)[:n]
                same = np.full(len(hashes), anchor), np.full(len(hashes), content)
                yield pa.RecordBatch.from_arrays([*map(pa.array, same), pa.array(signed(hashes)), pa.array(np.arange(len(hashes), dtype=np.int32))], ["anchor", "content", "window", "offset"])

    return rows


def repeated_windows(spark: SparkSession, docs: DataFrame, unit: Unit, compare: Callable) -> DataFrame:
    """Runs of windows that occur more than once in ``docs(id, text)``.

    Returns one row per document that has any: ``id`` and ``runs``, an array of structs
    ``(first, past)`` of window numbers, unsorted. ``compare(pieces, counts)`` gets the bytes of
    fragments and their numbers of windows, and returns for each a mask of the windows that
    also occur in another one. Null and short texts have no windows. ``id`` must be unique.
    """
    work = new_run_dir(spark, "repeats")
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, anchor long, content long, start int, n int, at int, size int"
    docs.select("id", "text").mapInArrow(_fragment_rows(unit), schema).write.parquet(f"{work}/fragments")
    fragments = spark.read.parquet(f"{work}/fragments")

    again = fragments.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    fragments.join(again, "anchor").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")

    distinct = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.min_by(F.struct("at", "size", "n"), "id").alias("where")
    )
    distinct.select("anchor", "content", "copies", "id", "where.*").write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    differing = distinct.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    pieces = (
        distinct.join(differing, "anchor")
        .join(docs.select("id", "text"), "id")
        .select("anchor", "content", "n", "contents", F.expr("substring(CAST(text AS BINARY), at + 1, size)").alias("piece"))
    )
    pieces.write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")
    columns = ["anchor", "content", "n", "piece"]
    small = pieces.where(F.col("contents") <= GROUP_LIMIT).select(*columns).repartition("anchor").sortWithinPartitions("anchor", "content")
    compared = small.mapInArrow(_grouped(compare, unit), "anchor long, content long, hits array<int>")
    windows = pieces.where(F.col("contents") > GROUP_LIMIT).select(*columns).mapInArrow(_window_hashes(unit), "anchor long, content long, window long, offset int")
    counted = windows.join(windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1"), ["anchor", "window"])
    counted = counted.select("anchor", "content", F.array("offset", F.col("offset") + 1).alias("hits"))

    found = distinct.where("copies > 1").select("anchor", "content", F.array(F.lit(0), "n").alias("hits"))
    partly = compared.unionByName(counted).join(distinct.where("copies = 1").select("anchor", "content"), ["anchor", "content"])
    runs = shared.join(found.unionByName(partly), ["anchor", "content"]).select(
        "id",
        F.expr("transform(sequence(0, size(hits) - 2, 2), i -> struct(start + hits[i] AS first, start + hits[i + 1] AS past))").alias("runs"),
    )
    return runs.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def covered(runs: list, window: int, length: int) -> np.ndarray:
    """A mask of the symbols that lie in a repeated window."""
    change = np.zeros(length + 1, np.int32)
    for first, past in runs:
        change[first] += 1
        change[past - 1 + window] -= 1
    return np.cumsum(change[:-1]) > 0


__all__ = ["CHUNK_BYTES", "Unit", "covered", "repeated_windows"]
