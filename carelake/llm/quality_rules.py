"""Quality filtering by a learned decision list of readable threshold rules.

Document statistics are plain Spark expressions. Rules are learned one at a time: each grows a
conjunction of thresholds that covers low-quality examples and few others, loses the
conditions that don't help on held-back examples, and takes the examples it covers out of the
next rule's way. The finished list is one conditional expression, evaluated by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import set_aside

WHITE = " \t\n\x0b\f\r"
#: Statistics that rules may test, as shares or means so that they hold at any length.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / word_chars",
    "capital_share": "n_capitals / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}


def text_statistics(docs: DataFrame, text_column: str = "text", window: int = 5) -> DataFrame:
    """Add a struct ``stats`` of counts over each whole text; null and empty texts count 0 throughout.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: any of ``#*$%&|<>``;
    ``n_marks``: ``!`` and ``?``; ``n_capitals``; ``n_lines``: lines with a word; ``n_dup_lines``:
    those equal to an earlier line; ``n_repeat_words``: words inside a run of ``window`` words that
    occurs twice or more in the text. A column of that name is replaced, the others stay.
    """
    docs, restore = set_aside(docs, ["__text", "__words", "__runs", "__placed", "__lines"], [text_column])
    text = F.coalesce(F.col(text_column), F.lit(""))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "stats"]
    trimmed = F.btrim(text, F.lit(WHITE))
    step = docs.select(*columns, text.alias("__text"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("__words"))
    runs = F.transform(F.sequence(F.lit(0), F.size("__words") - window), lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(window))))
    none = F.array().cast("array<bigint>")
    step = step.withColumn("__runs", F.when(F.size("__words") >= window, runs).otherwise(none))
    # Equal runs are neighbours after sorting; most texts have none and skip this.
    placed = F.array_sort(F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("__placed", F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), placed))
    again = F.expr("filter(__placed, (x, k) -> (k > 0 AND __placed[k - 1].h = x.h) OR (k < size(__placed) - 1 AND __placed[k + 1].h = x.h))")
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    step = step.withColumn("__lines", lines)
    without = lambda chars: F.length("__text") - F.length(F.translate("__text", chars, ""))
    stats = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": without("#*$%&|<>"),
        "n_marks": without("!?"),
        "n_capitals": F.regexp_count("__text", F.lit("\\p{Lu}")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return restore(step.select(*columns, F.struct(*(c.cast("long").alias(k) for k, c in stats.items())).alias("stats")))


def feature(name: str, stats: str = "stats") -> Column:
    """One statistic that rules test; 0 where the text has nothing to divide by."""
    parts = [F.col(f"{stats}.{p}") for p in FEATURES[name].split(" / ")]
    return (parts[0] if len(parts) == 1 else F.coalesce(F.try_divide(*parts), F.lit(0.0))).cast("double")


@dataclass(frozen=True)
class Rule:
    """All of ``(feature, above, threshold)`` must hold: over the threshold, or else at or under it."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(table.values()))), bool)
        for name, above, at in self.conditions:
            hit &= (table[name] > at) == above
        return hit

    def expression(self) -> Column:
        out = F.lit(True)
        for name, above, at in self.conditions:
            out = out & ((feature(name) > at) if above else (feature(name) <= at))
        return out

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {at:.4g}" for name, above, at in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """The first rule that covers a document rejects it; a document that none covers is kept."""

    rules: list[Rule] = field(default_factory=list)

    def verdict(self) -> Column:
        """The number of the rule that rejects a document with ``stats``, from 1; null if none does."""
        out = F.lit(None).cast("int")
        for i, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(rule.expression(), i).otherwise(out)
        return out


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, tuple[str, bool, float] | None]:
    """The condition with the highest information gain over the examples that a rule covers so far."""
    p, n = int((bad & inside).sum()), int(inside.sum())
    best, found = 1e-9, None
    for name, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        v, b = values[inside][order], np.cumsum(bad[inside][order])
        cuts = np.flatnonzero(np.diff(v) > 0)
        for above in (True, False):
            hits = p - b[cuts] if above else b[cuts]
            size = n - cuts - 1 if above else cuts + 1
            gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / size) - log2(p / n)), 0)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, found = float(gain[k]), (name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
    return best, found


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = rule.covers(table)
    return float((bad & hit).sum() - (~bad & hit).sum()) / max(1, hit.sum())


def learn_rules(docs: DataFrame, id_column: str = "doc_id", label_column: str = "quality", max_docs: int = 20_000, min_precision: float = 0.9, max_rules: int = 12) -> DecisionList:
    """Learn which ``stats`` mark low quality (label 0 against 1), by sequential covering.

    Only the statistics of about ``max_docs`` labelled rows, chosen by a hash of their id, reach the
    driver. Without examples of either label the list is empty and keeps every document.
    """
    rows = docs.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    share = max_docs / max(1, rows.select(label_column).count())
    rows = rows.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < min(1.0, share) * 1_000_000)
    sample = rows.select((F.pmod(F.xxhash64(F.lit(3), id_column), F.lit(3)) == 0).alias("test"), (F.col(label_column) == 0).alias("bad"), *(feature(f).alias(f) for f in FEATURES)).collect()
    if not sample:
        return DecisionList()
    table = {f: np.array([r[f] for r in sample]) for f in FEATURES}
    bad, test = np.array([r["bad"] for r in sample]), np.array([r["test"] for r in sample])
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules:
        grow, prune = left & ~test, left & test
        inside, conditions = grow.copy(), []
        while (bad & inside).any() and (~bad & inside).any():
            _, condition = _best_condition(table, bad, inside)
            if condition is None:
                break
            conditions.append(condition)
            inside &= Rule((condition,)).covers(table)
        held = {k: v[prune] for k, v in table.items()}
        options = [Rule(tuple(conditions[:k])) for k in range(1, len(conditions) + 1)]
        if not options or not prune.any():
            break
        rule = max(options, key=lambda r: _worth(r, held, bad[prune]))
        hit = rule.covers(table) & left
        if not hit.any() or (bad & hit & test).sum() < max(1, min_precision * (hit & test).sum()):
            break
        rules.append(rule)
        left &= ~hit
    return DecisionList(rules)
