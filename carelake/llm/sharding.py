"""Cutting a corpus into shards of nearly equal size, without parting equal texts.

Equal texts form a group that stays whole. Groups stand in a fixed order, by a hash of their text, and
each shard gets a stretch of it. The smallest capacity with which the shards hold everything is
found by binary search: a capacity will do if filling one shard after the other reaches the end.

The search runs in Spark's driver on a summary: large groups one by one, all others in blocks. Where a
cut may fall inside a block, that block is summed up again in finer parts, until the cuts are exact.
The driver thus holds a bounded number of sums, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import stored
from carelake.session import new_run_dir

#: Bits of a group's hash; the first of them name its block, and each finer look adds some.
KEY_BITS, BLOCK_BITS, FINER_BITS = 60, 14, 6
#: Bytes that storing a text takes besides the text.
OVERHEAD = 8
#: Rows that are numbered together, and the fewest parts they are dealt into; rows in one written file.
NUMBERED_ROWS, LEAST_PARTS, FILE_ROWS = 1_000_000, 256, 500_000


def text_key(text: str | Column) -> Column:
    """The group of a text, as its place in the order of groups. Null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS)


def text_size(text: str | Column) -> Column:
    """Bytes that a text takes in a shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def _smallest(fits, low: int, high: int) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


class Summary:
    """Stretches of the order of groups, as rows of ``(place, group, width, size)``.

    A stretch is one group (``width`` 0), or the groups whose keys share all but ``width`` bits with
    ``place``. A large group, named in ``group``, stands at the start of its block; elsewhere ``group`` is -1.
    """

    def __init__(self, rows: np.ndarray):
        order = np.lexsort((rows[:, 1], rows[:, 1] < 0, rows[:, 0]))
        self.rows = rows[order]
        self.place, self.group, self.width, size = self.rows.T
        self.end = np.cumsum(size)
        self.start, self.total, self.largest = self.end - size, int(size.sum()), int(size[self.width == 0].max(initial=0))

    def fill(self, capacity: int, shards: int) -> list[int]:
        """How many stretches lie before the end of each shard, filled one after the other without cutting any."""
        filled, cuts = 0, []
        for _ in range(shards):
            cuts.append(int(np.searchsorted(self.end, filled + capacity, side="right")))
            filled = int(self.end[cuts[-1] - 1]) if cuts[-1] else 0
        return cuts

    def reach(self, filled: int, capacity: int) -> int:
        """How far a shard could get at best, if blocks could be cut anywhere."""
        at = int(np.searchsorted(self.end, filled + capacity, side="right"))
        if at == len(self.end):
            return self.total
        return int(self.start[at]) if self.width[at] == 0 else filled + capacity

    def search(self, shards: int) -> tuple[list[int], np.ndarray]:
        """The cuts for the smallest capacity with blocks left whole, and the blocks that a better cut could fall into."""

        def may_fit(capacity: int) -> bool:
            filled = 0
            for _ in range(shards):
                filled = self.reach(filled, capacity)
            return filled == self.total

        least = _smallest(may_fit, max(-(-self.total // shards), self.largest), self.total)
        capacity = _smallest(lambda c: self.fill(c, shards)[-1] == len(self.end), least, self.total)
        doubtful, low, high = np.zeros(len(self.end), bool), 0, 0
        for _ in range(shards if least < capacity else 0):
            at = int(np.searchsorted(self.end, low + least, side="right"))
            low = int(self.start[at]) if at < len(self.end) else self.total
            high = self.reach(high, capacity)
            doubtful |= (self.start < high) & (self.end > low)
        return self.fill(capacity, shards), np.flatnonzero(doubtful & (self.width > 0))


@dataclass(frozen=True)
class ShardPlan:
    """Where each group of equal texts goes."""

    shards: int
    #: The shard of single groups that the order of keys does not place, and the first keys of later shards.
    placed: dict[int, int]
    first_keys: list[tuple[int, int]]

    def shard_of_key(self, key: Column) -> Column:
        """The shard of a group, from 0."""
        out = F.when(F.lit(False), 0)
        for k, shard in self.placed.items():
            out = out.when(key == k, shard)
        for k, shard in reversed(self.first_keys):
            out = out.when(key >= k, shard)
        return out.cast("int")


def _sums(groups: DataFrame, width: int) -> np.ndarray:
    """Groups summed up in blocks that share all but ``width`` bits of their keys."""
    place = F.shiftleft(F.shiftright("key", width), width)
    sums = groups.groupBy(place.alias("place")).agg(F.sum("size").alias("size")).collect()
    return np.array([(r.place, -1, width, r["size"]) for r in sums], np.int64).reshape(-1, 4)


def plan_shards(spark: SparkSession, sizes: DataFrame, shards: int) -> ShardPlan:
    """Plan for the smallest possible largest shard of ``sizes(key, size)``, which may repeat keys.

    A group as large as a fair share of what is left gets a shard of its own; the others fill the rest.
    Without rows, every group would go to the first shard.
    """
    groups = stored(spark, sizes.groupBy("key").agg(F.sum("size").alias("size")), f"{new_run_dir(spark, 'sharding')}/groups")
    total, width = groups.agg(F.sum("size")).first()[0] or 0, KEY_BITS - BLOCK_BITS
    is_large = F.col("size") > total >> BLOCK_BITS  # true of fewer than 2 ** BLOCK_BITS groups
    large = {r.key: r["size"] for r in groups.where(is_large).collect()}
    placed: dict[int, int] = {}
    for key in sorted(large, key=lambda k: (-large[k], k)):
        if len(placed) == shards - 1 or large[key] * (shards - len(placed)) < total:
            break
        placed[key] = len(placed)
        total -= large.pop(key)
    alone, small = len(placed), groups.where(~is_large)
    single = np.array([(k >> width << width, k, 0, n) for k, n in large.items()], np.int64).reshape(-1, 4)
    summary = Summary(np.concatenate([single, _sums(small, width)]))
    cuts, doubtful = summary.search(shards - alone)
    while len(doubtful):
        finer = []
        for width in np.unique(summary.width[doubtful]).tolist():
            blocks = summary.place[doubtful][summary.width[doubtful] == width].tolist()
            wanted = F.broadcast(spark.createDataFrame([(b,) for b in blocks], "block long"))
            inside = small.join(wanted, F.shiftleft(F.shiftright("key", width), width) == F.col("block"), "left_semi")
            finer.append(_sums(inside, max(0, width - FINER_BITS)))
        summary = Summary(np.concatenate([np.delete(summary.rows, doubtful, axis=0), *finer]))
        cuts, doubtful = summary.search(shards - alone)

    shard = alone + np.searchsorted(cuts, np.arange(len(summary.end)), side="right")
    first = [(int(summary.place[c]), alone + i + 1) for i, c in enumerate(cuts[:-1]) if c < len(summary.end)]
    # In a block with a cut, the order of keys does not tell where its large groups are.
    cut_blocks = {k >> KEY_BITS - BLOCK_BITS for k, _ in first}
    at_cuts = [i for i in np.flatnonzero(summary.group >= 0).tolist() if int(summary.place[i]) >> KEY_BITS - BLOCK_BITS in cut_blocks]
    return ShardPlan(shards, placed | {int(summary.group[i]): int(shard[i]) for i in at_cuts}, [(0, alone), *first])


def number_slots(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``df`` with ``slot``: the rows of each ``shard`` numbered without gaps from 0.

    Rows are dealt by a hash of all their columns, so that a large shard is numbered by many tasks;
    a repeated row thus stays with its copies.
    """
    parts = max(LEAST_PARTS, df.count() // NUMBERED_ROWS)
    df = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition("__part")
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy("__part", "shard").agg(F.count("*").alias("__n"))
    counts = counts.select("__part", "shard", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    number = F.row_number().over(Window.partitionBy("__part", "shard").orderBy(id_column))
    numbered = df.withColumn("__number", number).join(counts, ["__part", "shard"])
    return numbered.withColumn("slot", F.col("__before") + F.col("__number") - 1).drop("__part", "__number", "__before")


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int, text_column: str = "text") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<i>`` each, in shards of nearly equal size.

    Equal texts go to one shard; null counts as an empty text. A column ``shard`` is replaced.
    """
    plan = plan_shards(spark, docs.select(text_key(text_column).alias("key"), text_size(text_column).alias("size")), shards)
    file = F.pmod(F.xxhash64(*docs.columns), F.lit(1 + docs.count() // (shards * FILE_ROWS)))
    placed = docs.withColumn("shard", plan.shard_of_key(text_key(text_column)))
    placed.repartition("shard", file).write.partitionBy("shard").parquet(path)
