"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full sets.

Banding normally needs fresh hash functions for each table. Here a few small collections of
minimum hashes are computed once and every *pair* of collections forms a table key, so the
number of hash functions grows with the square root of the number of tables.

Documents that meet in a table are not compared pairwise. Each is compared with the table
entry's *centre*, a set with many copies. Links between others, ``x`` and ``y``, are only looked
for if ``x`` isn't linked to the centre. A prefix join finds them all, in one of two ways:

* If enough of ``x`` is missing in the centre (``x`` is *far*), by what ``x`` and ``y`` both have and the
  centre lacks.
* Otherwise by their differences from the centre. ``x`` and ``y`` must share more than (1 - r) / 2 of
  those of ``y`` (r: the largest share by which linked sets differ).

The members that the fewest others of the same centre share come first. So neither large groups of
near copies nor many loosely related texts cost much more comparisons than they have members.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.hashing import Runs, Words, chunks, mix, signed
from carelake.llm.tables import bound_batches, components, stored
from carelake.session import new_run_dir

#: Collections, and minimum hashes in each. A pair of sets with similarity 0.85 is missed with
#: probability 7e-6, one with 0.8 with 1e-4.
COLLECTIONS, DEPTH = 12, 2
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, COLLECTIONS * DEPTH), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``length`` words, A-Z lower-cased.

    A text with fewer words has one run, all of it; a text without words has none.
    """
    out = []
    for a, b in chunks(texts):
        words = Words([t.lower() for t in texts[a:b]])
        runs = Runs(words.hash)
        hashes = runs.every(length)
        for first, past in zip(words.first[:-1], words.first[1:], strict=True):
            if past - first < length:
                out.append(runs.hash(np.array([first]), np.array([past])) if past > first else hashes[:0])
            else:
                out.append(np.unique(hashes[first : past - length + 1]))
    return out


def _sketcher(length: int):
    @F.pandas_udf("n_shingles long, set_a long, set_b long, parts array<long>")
    def sketch(text: pd.Series) -> pd.DataFrame:
        sets = shingle_sets([(t or "").encode() for t in text], length)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        out = {"n_shingles": sizes, "set_a": np.zeros(len(sets), np.int64), "set_b": np.zeros(len(sets), np.int64)}
        parts = np.zeros((len(sets), COLLECTIONS), np.uint64)
        if len(full):
            hashes = np.concatenate([sets[i] for i in full])
            at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            out["set_a"][full] = signed(np.add.reduceat(mix(hashes), at))
            out["set_b"][full] = signed(np.add.reduceat(mix(hashes ^ _SEEDS[0, 0]), at))
            for i in range(COLLECTIONS):
                for j in range(i * DEPTH, (i + 1) * DEPTH):
                    parts[full, i] = mix(parts[full, i] + np.minimum.reduceat((hashes ^ _SEEDS[0, j]) * _SEEDS[1, j], at))
        return pd.DataFrame(out | {"parts": list(signed(parts))})

    return sketch


@lru_cache(maxsize=64)
def _shingles(text: str, length: int) -> np.ndarray:
    """One text's set; the centre's is asked for again and again."""
    return shingle_sets([text.encode()], length)[0]


def _comparer(length: int, percent: int):
    apart = (100 - percent) / (100 + percent)

    @F.pandas_udf("linked boolean, far boolean, size int, own_prefix int, n_added int, differences array<long>, n_differences int, prefix int")
    def compare(text: pd.Series, centre: pd.Series) -> pd.DataFrame:
        """Whether two texts are linked, their differences, and how many of the rarest must be joined on.

        What the text has and the centre lacks comes first (``n_added``). A far text has nothing else.
        """
        rows = []
        for x, c in zip(text, centre, strict=True):
            own, other = _shingles(x, length), _shingles(c, length)
            common = len(np.intersect1d(own, other, assume_unique=True))
            linked = 100 * common >= percent * (len(own) + len(other) - common)
            own_prefix = len(own) + percent * len(own) // -100 + 1
            differences = np.setdiff1d(own, other, assume_unique=True)
            n_added = len(differences)
            far = n_added >= own_prefix
            if not far:
                differences = np.concatenate([differences, np.setdiff1d(other, own, assume_unique=True)])
            n = len(differences)
            prefix = n - floor((1 - apart) * n / 2)
            if not linked:
                prefix = max(prefix, n + 1 - max(1, ceil(n - apart * len(own) * (1 + 100 / percent) - 1e-9)))
            rows.append((linked, far, len(own), own_prefix, n_added, signed(differences), n, prefix))
        return pd.DataFrame(rows, columns=["linked", "far", "size", "own_prefix", "n_added", "differences", "n_differences", "prefix"])

    return compare


def _possible_links(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(id, centre)`` of texts with the same centre that may be linked, one of them not to the centre."""
    rows = compared.withColumn("asks", ~F.col("linked")).select("*", F.posexplode("differences").alias("i", "member")).drop("differences")
    # Members that no other text shares with an asking one can't be met. They come first in the order, and are only counted.
    shared = rows.groupBy("centre", "member").agg(F.count("*").alias("holders"), F.bool_or("asks").alias("asked")).where("holders > 1 AND asked")
    added = (F.col("i") < F.col("n_added")).cast("int")
    text = Window.partitionBy("centre", "id")
    by_rarity = text.orderBy("holders", "member").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(shared.drop("asked"), ["centre", "member"]).withColumns({
        "added": added == 1,
        "at": F.col("n_differences") - F.count("*").over(text) + F.count("*").over(by_rarity),
        "own_at": F.col("n_added") - F.sum(added).over(text) + F.coalesce(F.sum(added).over(by_rarity), F.lit(0)),
    })
    # Both ways follow one rule: a text's own members are its differences from nothing.
    own = F.struct(F.lit(True).alias("own"), F.col("far").alias("asks"), F.col("own_at").alias("at"), F.col("size").alias("n"))
    other = F.struct(F.lit(False).alias("own"), "asks", "at", F.col("n_differences").alias("n"))
    ways = F.array(F.when(F.col("added") & (F.col("own_at") < F.col("own_prefix")), own), F.when(~F.col("far") & (F.col("at") < F.col("prefix")), other))
    rows = rows.select("centre", "member", "id", "size", F.explode(F.array_compact(ways)).alias("way")).select("centre", "member", "id", "size", "way.*")

    x, y = rows.where("asks").alias("x"), rows.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("centre", "member", "own")]
    once = (F.col("x.id") < F.col("y.id")) | (~F.col("y.asks") & (F.col("x.id") != F.col("y.id")))
    apart = (100 - percent) / (100 + percent)
    needed = (F.col("x.n") + F.col("y.n") - apart * (F.col("x.size") + F.col("y.size"))) / 2 - 1e-6
    possible = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= needed
    return x.join(y, [*same, once, possible]).select(F.least("x.id", "y.id").alias("id"), F.greatest("x.id", "y.id").alias("centre")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have a similarity of ``percent`` % or more.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, itself included) and ``kept`` (whether it is that id), one row per input row. A null
    text, or one without words, is linked with nothing. Ids are unique; rows that repeat an id
    must repeat its text. A row without id is its own component, null, and kept.
    """
    bound_batches(spark)
    work = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = stored(spark, docs.select("id", _sketcher(shingle)("text").alias("s")).select("id", "s.*"), f"{work}/sketches")

    # One representative for all texts with the same set.
    sets = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("parts").alias("parts")
    )
    sets = stored(spark, sets, f"{work}/sets")

    parts = sets.select("id", "copies", F.posexplode("parts").alias("i", "part"))
    shared = parts.groupBy("i", "part").agg(F.count("*").alias("n")).where("n > 1").select("i", "part")
    per_set = parts.join(shared, ["i", "part"]).groupBy("id", "copies").agg(F.sort_array(F.collect_list(F.struct("i", "part"))).alias("p"))
    keys = F.expr("flatten(transform(p, (x, k) -> transform(slice(p, k + 2, size(p)), y -> xxhash64(x.i, x.part, y.i, y.part))))")
    tables = per_set.select("id", (F.col("copies") + F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 31)).alias("rank"), F.explode(keys).alias("key"))
    tables = stored(spark, tables, f"{work}/tables")
    # The centre of a table entry is the highest-ranked set among its members' own best centres, so
    # entries of one group of near copies agree on the text that the copies come from.
    best = F.max(F.struct("rank", "id")).alias("best")
    centres = tables.groupBy("key").agg(best, F.count("*").alias("n")).where("n > 1").select("key", "best")
    tables = tables.join(centres, "key").select("key", "id", "best")
    homes = tables.groupBy("id").agg(F.max("best").alias("home"))
    centres = tables.join(homes, "id").groupBy("key").agg(F.max("home")["id"].alias("centre"))
    spokes = stored(spark, tables.join(centres, "key").where("id != centre").select("id", "centre").distinct(), f"{work}/spokes")

    met = spokes.select("id").union(spokes.select("centre")).distinct()
    # These ids grow with the corpus, so they are never broadcast.
    texts = stored(spark, docs.join(met.hint("merge"), "id").dropDuplicates(["id"]), f"{work}/texts")
    centre_texts = texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text"))
    compare = _comparer(shingle, percent)
    compared = spokes.join(texts, "id").join(centre_texts, "centre").select("id", "centre", compare("text", "centre_text").alias("r"))
    compared = stored(spark, compared.select("id", "centre", "r.*"), f"{work}/compared")

    others = stored(spark, _possible_links(compared, percent), f"{work}/others")
    others = others.join(texts, "id").join(centre_texts, "centre").select("id", "centre", compare("text", "centre_text")["linked"].alias("linked"))

    links = compared.select("id", "centre", "linked").union(others).where("linked").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    found = sets.select("set_a", "set_b", "id").join(components(spark, links), "id", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    whole = F.col("n_shingles") > 0
    out = sketches.join(found, ["set_a", "set_b"], "left").select(
        "id", "n_shingles", F.when(whole & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id")
    )
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
