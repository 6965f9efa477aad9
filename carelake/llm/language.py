"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.ngrams import Characters, batches

BITS, LONGEST = 16, 3
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``scores[n-gram bucket, language]``: log probabilities."""

    languages: list[str]
    prior: np.ndarray
    scores: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Log likelihood of each text in each language, up to a constant."""
        out = []
        for batch in batches(texts):
            chars = Characters(batch)
            total = np.tile(self.prior, (len(batch), 1))
            for buckets in chars.grams(LONGEST, BITS):
                for k in range(len(self.languages)):
                    total[:, k] += np.add.reduceat(self.scores[k][buckets], chars.first, dtype=np.float64)
            out.append(total)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


#: Values of the hash that documents are chosen by; enough for a few out of any number.
HASHES = 1 << 53


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            total = np.zeros(1 << BITS, np.int64)
            for batch in batches(texts.tolist()):
                for buckets in Characters(batch).grams(LONGEST, BITS):
                    total += np.bincount(buckets, minlength=1 << BITS)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used], "docs": np.where(used == used[0], len(texts), 0)})


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", max_docs: int = 20_000) -> LanguageModel:
    """Learn from about ``max_docs`` labelled documents, chosen by a hash of their id; whole texts.

    Rows without a text or a language are left out. Only counts per language and n-gram bucket
    reach the driver. If no row is left, the model knows no language.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = max_docs / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(HASHES)) < int(share * HASHES))
    rows = labelled.select("text", "lang").mapInPandas(_counts, "lang string, bucket int, n long, docs long")
    rows = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).collect()
    if not rows:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BITS), np.float32))
    languages = sorted({r.lang for r in rows})
    counts, seen = np.full((len(languages), 1 << BITS), 0.5), np.zeros(len(languages))
    for r in rows:
        counts[languages.index(r.lang), r.bucket] += r.n
        seen[languages.index(r.lang)] += r.docs
    scores = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.log(seen / seen.sum()), scores)


def predict_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score``, the prediction's probability, for every row.

    A null text, or one without letters, gets ``und`` and 0, and so does every text if the model knows no language. Ties go to the first language in
    alphabetical order. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        known = np.array([bool(shared.value.languages) and t is not None and _LETTER.search(t) is not None for t in text], bool)
        logs = shared.value.score([t for t, k in zip(text, known, strict=True) if k])
        lang, score = np.full(len(text), "und", object), np.zeros(len(text))
        if len(logs):
            best = logs.argmax(axis=1)
            lang[known] = np.array(shared.value.languages, object)[best]
            score[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang_pred": lang, "score": score})

    found = docs.select(F.col(id_column), predict(F.col(text_column)).alias("r"))
    return found.select(id_column, "r.*")
