"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its runs of five words; a shorter line has one run, all of it. In scripts
that put no spaces between words, each character counts as a word. Sets are sorted by rarity;
two sets of a given similarity then share one of their first few members, so only those
*prefixes* are joined. Sizes and positions rule out most pairs that meet, and the rest are
compared in full.

Only built-in Spark expressions are used. Rarity comes from a table of counts per hash bucket,
of fixed size: any order gives right results, a good one keeps common phrases out of prefixes.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import set_aside, stored
from carelake.session import new_run_dir

RUN = 5
#: Buckets in the table of counts.
BUCKETS = 1 << 14
_WHITE = " \t\x0b\f\r"
#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = "\\u0E00-\\u0FFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u4DBF\\u4E00-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}"


def _with_words(df: DataFrame, line: str) -> DataFrame:
    """``df`` with the hashes of the words of ``line`` as ``__1``, instead of ``line``."""
    spaced = F.regexp_replace(F.regexp_replace(line, "[\\t\\x0B\\f\\r]", " "), f"([{_UNSPACED}])", " $1 ")
    # Most lines are plain ASCII with single spaces, which is quicker to see than what the pattern looks for.
    plain = (F.octet_length(line) == F.char_length(line)) & ~reduce(or_, [F.contains(F.col(line), F.lit(c)) for c in "\t\x0b\f\r"])
    white = F.when(plain, F.col(line)).when(F.col(line).rlike(f"[\\t\\x0B\\f\\r{_UNSPACED}]"), spaced).otherwise(F.col(line))
    return df.select(*[c for c in df.columns if c != line], F.transform(F.array_remove(F.split(white, " "), ""), lambda w: F.xxhash64(w)).alias("__1"))


def _with_members(df: DataFrame, line: str) -> DataFrame:
    """``df`` with ``members`` for ``line``: the hashes of its distinct runs of ``RUN`` words.

    A line with fewer words has one member, the hash of them all; a line without words has none.

    Each word is hashed once; runs of two, four and five words are hashes of shorter ones. The steps are
    separate projections, so that Spark evaluates each once.
    """
    pair = lambda a, b, skip: F.zip_with(a, F.slice(b, skip + 1, F.greatest(F.size(b) - skip, F.lit(0))), lambda x, y: F.xxhash64(x, y))
    df = _with_words(df, line)
    df = df.withColumn("__2", pair("__1", "__1", 1)).withColumn("__4", pair("__2", "__2", 2)).withColumn("__5", pair("__4", "__1", RUN - 1))
    runs = F.array_distinct(F.slice("__5", 1, F.greatest(F.size("__1") - RUN + 1, F.lit(0))))
    short = F.when(F.size("__1") > 0, F.array(F.xxhash64("__1"))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn("members", F.when(F.size("__1") >= RUN, runs).otherwise(short)).drop("__1", "__2", "__4", "__5")


def _every_run(df: DataFrame, line: str) -> DataFrame:
    """The hash of each run of ``RUN`` words of each ``line``, as ``h``: the members, with those that a line repeats."""
    words = _with_words(df, line).select("__1", F.posexplode_outer("__1").alias("at", "word")).where(F.col("at") + RUN <= F.size("__1"))
    a, b, c, d, e = [F.get("__1", F.col("at") + i) for i in range(RUN)]
    return words.select(F.xxhash64(F.xxhash64(F.xxhash64(a, b), F.xxhash64(c, d)), e).alias("h"))


def _least_overlap(a: str, b: str, percent: int) -> Column:
    return F.ceil(percent / (100 + percent) * (F.col(a) + F.col(b)) - 1e-9)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(key, other)`` whose whole sets are similar enough."""
    both = pairs.join(sets.select("key", F.col("members").alias("x")), "key").join(sets.select(F.col("key").alias("other"), F.col("members").alias("y")), "other")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("key", "other")


def repeated_lines(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """The lines with an earlier line that is ``percent`` % similar, as ``(id_column, line_no)``.

    Lines are ordered by id and number (from 0), over all documents. The amount of white space
    between words doesn't matter. Lines of fewer than five words are returned if an earlier line
    has the same words; lines without words never are. Rows with a null id or text have no lines.
    Ids are unique; rows that repeat an id must repeat its text.
    """
    work = new_run_dir(spark, "lines")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    lines = docs.select("id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    members = _with_members(lines, "line")

    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    counts = {r.b: r.n for r in _every_run(lines, "line").groupBy(bucket(F.col("h")).alias("b")).agg(F.count("*").alias("n")).collect()}
    classes = F.split(F.lit(",".join(str(int(8 * log2(1 + counts.get(b, 0)))) for b in range(BUCKETS))), ",").cast("array<bigint>")
    ranked = F.sort_array(F.transform("members", lambda h: F.shiftleft(F.element_at(classes, bucket(h) + 1), 54).bitwiseOR(F.shiftrightunsigned(h, 10))))
    ranked = members.select("id", "line_no", ranked.alias("ranked"))
    size = F.size("ranked")
    prefix = F.slice("ranked", 1, size - F.ceil(percent / 100 * size - 1e-9).cast("int") + 1)
    lines = stored(spark, ranked.select("id", "line_no", F.xxhash64("ranked").alias("key"), size.alias("n"), prefix.alias("prefix")), f"{work}/lines").where("n > 0")

    # Equal sets count once from here on.
    first = lines.groupBy("key").agg(F.count("*").alias("copies"), F.min(F.struct("id", "line_no")).alias("first"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    first = stored(spark, first, f"{work}/first")
    # Members of prefixes that different sets share. One exchange serves the grouping and the join.
    met = first.select("key", "first", "n", F.posexplode("prefix").alias("at", "member")).repartition("member")
    several = met.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1").select("member")
    met = stored(spark, met.join(several, "member"), f"{work}/met")

    def possible(x: str, y: str) -> Column:
        rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.at"), F.col(f"{y}.n") - F.col(f"{y}.at"))
        return (F.col(f"{x}.key") != F.col(f"{y}.key")) & (rest >= _least_overlap(f"{x}.n", f"{y}.n", percent))

    pair = [F.col("x.key").alias("key"), F.col("y.key").alias("other")]
    # Most copies resemble the earliest line they meet; only the others look at all earlier lines.
    earliest = met.groupBy("member").agg(F.min(F.struct("first", "key", "n", "at")).alias("e")).select("member", "e.*")
    near = stored(spark, met.alias("x").join(earliest.alias("y"), (F.col("x.member") == F.col("y.member")) & possible("x", "y")).select(*pair).distinct(), f"{work}/near")

    wanted = met.select("key", "first").distinct().groupBy("first.id").agg(F.collect_list(F.struct(F.col("first.line_no").alias("line_no"), "key")).alias("wanted"))
    texts = docs.join(wanted, "id").select("id", F.split("text", "\n").alias("all"), "wanted")
    texts = texts.select("id", F.explode(F.transform("wanted", lambda w: F.struct(w["key"].alias("key"), F.get("all", w["line_no"]).alias("line")))).alias("w")).select("id", "w.*")
    # Only rows that repeat an id repeat a key. With the id, which the rows are dealt out by, the texts don't move again.
    sets = stored(spark, _with_members(texts.dropDuplicates(["id", "key"]).drop("id"), "line"), f"{work}/sets")

    similar = stored(spark, _similar(near, sets, percent), f"{work}/similar")
    gone = similar.select("key").distinct()
    left = met.join(gone, "key", "left_anti")
    earlier = F.col("y.first") < F.col("x.first")
    rest = left.alias("x").join(met.alias("y"), (F.col("x.member") == F.col("y.member")) & earlier & possible("x", "y")).select(*pair).distinct()
    rest = stored(spark, rest.join(near, ["key", "other"], "left_anti"), f"{work}/rest")
    gone = stored(spark, gone.union(_similar(rest, sets, percent).select("key")).distinct(), f"{work}/gone")

    fate = first.select("key", "copies", "first").join(gone.withColumn("gone", F.lit(True)), "key", "left").where("gone OR copies > 1").select("key", "first", "gone")
    out = lines.select("id", "line_no", "key").join(fate, "key").where("gone OR first != struct(id, line_no)")
    return out.select(F.col("id").alias(id_column), "line_no")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` returns; other columns stay.

    A document that loses all its lines with a word goes too. Null and empty texts stay.
    """
    docs, restore = set_aside(docs, ["__id", "__gone"], [id_column, text_column])
    found = repeated_lines(spark, docs, id_column, text_column, percent).groupBy(F.col(id_column).alias("__id")).agg(F.collect_list("line_no").alias("__gone"))
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    joined = docs.join(found, F.col(id_column) == F.col("__id"), "left").withColumn(text_column, F.when(F.col("__gone").isNull(), F.col(text_column)).otherwise(kept))
    return restore(joined.where(F.col("__gone").isNull() | (F.btrim(text_column, F.lit(_WHITE + "\n")) != "")).select(*docs.columns))
