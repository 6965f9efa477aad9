"""Each operator over a folder of tables: functions of ``(spark, base_dir)`` that return a DataFrame.

They run the operator on the whole ``documents`` table and reduce its output to counts and digests
that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontamination, language, licenses, line_dedup, minhash, quality_rules, sharding, substring_dedup, suffix_dedup, token_alignment, toxicity
from carelake.llm.tables import stored
from carelake.session import new_run_dir

#: Documents whose id falls into this class of its checksum are held out from training.
LANGUAGE_HELD_OUT, TOXICITY_HELD_OUT = (4, 2), (3, 1)
TOXIC_FROM = 0.7
SHARDS = 24


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """The byte-level vocabulary at ``path``, or the 50k one in the folder that TOKENIZER_DIR names."""
    if path:
        return bpe.read_vocabulary(spark, path)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, or the 32k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _held_out(classes: tuple[int, int]) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % classes[0] == classes[1]


def _removed(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, and the numbers of those that nearly repeat an earlier line."""
    docs = table(spark, base_dir, "documents")
    found = line_dedup.repeated_lines(spark, docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    lines = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return lines.join(found, "doc_id", "left").select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its group of near duplicates by sets of three-word runs, 85 % alike."""
    return minhash.near_duplicates(spark, table(spark, base_dir, "documents"), shingle=3, percent=85)


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: what is left without byte strings of 400 that also start elsewhere."""
    out = suffix_dedup.remove_repeated_bytes(spark, table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_bytes", _removed("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words that lie in benchmark passages, and the items they come from."""
    out = decontamination.find_leaks(spark, table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    out = out.select("doc_id", "leaks.*").select("doc_id", "n_words", _removed("spans").alias("n_hit"), "items")
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its predicted language, from a model that never saw the held-out documents."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang", _held_out(LANGUAGE_HELD_OUT).alias("held_out"))
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.predict_language(spark, docs.select(F.struct("doc_id", "held_out").alias("doc"), "text"), model, "doc").select("doc.*", "lang_pred", "score")


def repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: what is left without sequences of 35 words that also start elsewhere."""
    out = substring_dedup.remove_repeated_words(spark, table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", _removed("spans").alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    labels = table(spark, base_dir, "labels").where(~_held_out(TOXICITY_HELD_OUT)).select("doc_id", "toxic")
    return toxicity.train_toxicity_model(table(spark, base_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic."""
    score = toxicity.toxicity_score(spark, toxicity_model(spark, base_dir))
    out = table(spark, base_dir, "documents").select("doc_id", _held_out(TOXICITY_HELD_OUT).alias("held_out"), score("text").alias("score"))
    return out.select("*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: text statistics, a fixed minimum standard, and the verdict of the learned rules."""
    docs = quality_rules.text_statistics(table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "stats")
    rules = quality_rules.learn_rules(docs.join(table(spark, base_dir, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select("doc_id", *counts, failed.alias("base_failed"), rules.verdict().alias("rule")).select("*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licence notices in its text."""
    return licenses.find_licences(table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its token ids, and the text that they decode to, as digests."""
    recode = bpe.recoder(spark, vocabulary(spark))
    docs = table(spark, base_dir, "documents").select("doc_id", recode("text").alias("r")).select("doc_id", "r.*")
    tokens = (F.octet_length("ids") / 4).cast("long")
    return docs.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def shard_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its shard among 24 of nearly equal bytes, and its place in it."""
    docs = table(spark, base_dir, "documents").select(
        "doc_id", sharding.text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), sharding.text_key("text").alias("key")
    )
    docs = stored(spark, docs, f"{new_run_dir(spark, 'shard-slots')}/sizes")
    plan = sharding.plan_shards(spark, docs.select("key", "size"), SHARDS)
    placed = sharding.number_slots(docs.withColumn("shard", plan.shard_of_key(F.col("key"))))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("int").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how its tokens under two vocabularies align, and how usual its pairs of tokens are."""
    align = token_alignment.aligner(spark, vocabulary(spark), piece_model())
    docs = table(spark, base_dir, "documents").select("doc_id", align("text").alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    docs = docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times")
    return token_alignment.link_support(spark, docs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
