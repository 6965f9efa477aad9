"""Toxicity scores from averaged subword embeddings under a linear softmax.

A passage is the bag of the character n-grams of its words; their embeddings are averaged and
a linear layer turns the average into the probability of each label. Embeddings and layer are
trained jointly. Misspelt and unseen words share n-grams, and so vectors, with known ones.

Labels belong to whole documents while few of their words matter, so the model judges short
passages and a document scores as its worst one. Training alternates between choosing each
document's worst passage and fitting the model to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.ngrams import Characters, batches
from carelake.llm.tables import bound_batches

BITS, SHORTEST, LONGEST = 18, 3, 5
#: Words in a passage.
PASSAGE = 6


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each subword's share of the log odds; ``scale``, ``shift``: from passage to document."""

    weights: np.ndarray
    scale: float
    shift: float

    def worst(self, texts: list[str], want_bags: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The log odds of each text's worst passage and, if wanted, the subwords in that passage."""
        odds, bags = [], []
        for batch in batches(texts):
            chars = Characters(batch)
            first, of, per_order = _passages(chars)
            total, n = np.zeros(len(first)), np.zeros(len(first))
            for buckets, inside in per_order:
                total += np.add.reduceat(np.where(inside, self.weights[buckets], np.float32(0)), first, dtype=np.float64)
                n += np.add.reduceat(inside, first, dtype=np.int64)
            mean = total / np.maximum(n, 1)
            past = np.append(first[1:], len(chars.codes))
            for a, b in zip(*(np.searchsorted(of, np.arange(len(batch)), side) for side in ("left", "right")), strict=True):
                k = a + int(mean[a:b].argmax())
                odds.append(mean[k])
                if want_bags:
                    bags.append(_bag(first[k], past[k], per_order))
        return np.array(odds), bags

    def probability(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.worst(texts)[0] + self.shift, -500, 500)))


def _passages(chars: Characters) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """First positions of all passages, the text of each, and the subwords at every position.

    A subword may begin or end with the space beside a word but does not reach across one.
    """
    white = chars.codes <= 32
    starts = np.flatnonzero(white[:-1] & ~white[1:])  # the space before each word but a text's first
    text = np.searchsorted(chars.past, starts, side="right")
    rank = np.arange(len(starts)) - np.searchsorted(text, text)
    at_start = np.isin(starts, chars.past[:-1] - 1)
    first = np.union1d(chars.first, starts[(rank % PASSAGE == PASSAGE - 1) & ~at_start])
    orders, solid = [], np.ones(len(white), bool)
    for n, buckets in enumerate(chars.grams(LONGEST, BITS), 1):
        if n > 2:
            solid = solid.copy()
            solid[: len(white) - n + 2] &= ~white[n - 2 :]
            solid[len(white) - n + 2 :] = False
        if n >= SHORTEST:
            orders.append((buckets, solid))
    return first, np.searchsorted(chars.past, first, side="right"), orders


def _bag(first: int, past: int, orders: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([buckets[first:past][inside[first:past]] for buckets, inside in orders])


def _fit(bags: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator, size: int = 8, epochs: int = 8, rate: float = 20.0) -> np.ndarray:
    """Train embeddings and softmax together; returns each subword's weight in the log odds."""
    embeddings = rng.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            ids = np.concatenate([bags[i] for i in rows])
            n = np.array([len(bags[i]) for i in rows])
            owner = np.repeat(np.arange(len(rows)), n)
            mean = np.add.reduceat(embeddings[ids], np.cumsum(n) - n) / n[:, None]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            back = (p @ layer.T) / n[:, None]
            layer -= 0.01 * step * mean.T @ p / len(rows)
            bias -= 0.01 * step * p.mean(axis=0)
            used, at = np.unique(ids, return_inverse=True)
            for k in range(size):
                embeddings[used, k] -= step * np.bincount(at, back[owner, k])
    return embeddings @ (layer[:, 1] - layer[:, 0]) + (bias[1] - bias[0])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_docs: int = 2_000, seed: int = 5) -> ToxicityModel:
    """Learn from about ``max_docs`` documents of either label, chosen by a hash of their id.

    Whole texts are used. Rows without a text or a label (0 or 1) are left out. If either
    label is missing, there is nothing to learn, and the model gives every text 0.5.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")).where("id IS NOT NULL AND y IN (0, 1)")
    counts = {r.y: r.n for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0)
    share = F.when(F.col("y") == 1, max_docs / counts[1]).otherwise(max_docs / counts[0])
    # About 2 * max_docs ids at any size of the tables, so they can be broadcast.
    chosen = F.broadcast(rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    sample = sorted(texts.join(chosen, "id").collect(), key=lambda r: r.id)
    texts, labels = [r.text for r in sample], np.array([r.y for r in sample])
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0)

    # First guess: how much more often a subword occurs in documents of either label.
    seen = np.zeros((2, 1 << BITS))
    for t, y in zip(texts, labels, strict=True):
        chars = Characters([t])
        seen[y, np.unique(_bag(0, len(chars.codes), _passages(chars)[2]))] += 1
    n = np.bincount(labels, minlength=2)[:, None]
    odds = np.log((seen + 1) / (n + 2))
    weights = (np.maximum(0, odds[1] - odds[0] - 1) ** 2).astype(np.float32)

    rng = np.random.default_rng(seed)
    bags: list[np.ndarray] = []
    targets: list[int] = []
    for _ in range(3):
        _, worst = ToxicityModel(weights, 1, 0).worst(texts, want_bags=True)
        chosen = [(b, int(y)) for b, y in zip(worst, labels, strict=True)]
        # Passages of clean documents stay clean; what was chosen in toxic ones is chosen anew.
        clean = [b for b, y in zip(bags, targets, strict=True) if y == 0]
        bags = [b for b, _ in chosen if len(b)] + clean
        targets = [y for b, y in chosen if len(b)] + [0] * len(clean)
        weights = _fit(bags, np.array(targets), rng).astype(np.float32)

    # From the worst passage to the document: logistic regression on one number.
    x = ToxicityModel(weights, 1, 0).worst(texts)[0]
    scale, shift = 1.0, 0.0
    spread = max(float(x.std()), 1e-6)
    for _ in range(2_000):
        error = 1 / (1 + np.exp(-np.clip(scale * x + shift, -500, 500))) - labels
        scale -= 0.5 * float((error * x).mean()) / spread**2
        shift -= 0.5 * float(error.mean())
    return ToxicityModel(weights, scale, shift)


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """A function from a text column to the probability, 0 to 1, that a document is toxic.

    Null counts as empty; texts without words get the lowest of scores.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability([t or "" for t in text]), dtype="float64")

    return score
