"""Repeated text: results against counting every window."""

from collections import Counter

from carelake.llm import repeats
from carelake.llm.suffix_dedup import compare_fragments, remove_repeated_bytes
from carelake.llm.substring_dedup import remove_repeated_words


def made_up_docs(rng):
    base = [" ".join(rng.choice(["ab", "c", "de", "fgh", "é", "i"]) for _ in range(rng.randint(0, 80))) for _ in range(40)]
    docs = [rng.choice([b, b[10:] + " zz " + rng.choice(base), rng.choice(base)[:60] + b]) for b in base * 2]
    return list(enumerate([*docs, None, "", "a " * 50, docs[0]]))


def left_over(symbols, window):
    return lambda times: [s for i, s in enumerate(symbols) if not any(times[tuple(symbols[k : k + window])] > 1 for k in range(max(0, i - window + 1), min(i, len(symbols) - window) + 1))]


def expected(texts, window):
    times = Counter(tuple(t[i : i + window]) for t in texts.values() for i in range(len(t) - window + 1))
    return {k: left_over(t, window)(times) for k, t in texts.items()}


def test_fragments_against_counts(rng):
    for _ in range(40):
        pieces = ["".join(rng.choice("ab c") for _ in range(rng.randint(9, 60))).encode() for _ in range(rng.randint(1, 9))]
        times = Counter(p[i : i + 9] for p in pieces for i in range(len(p) - 8))
        found = compare_fragments(pieces, [len(p) - 8 for p in pieces], 9)
        assert [f.tolist() for f in found] == [[times[p[i : i + 9]] > 1 for i in range(len(p) - 8)] for p in pieces]


def test_repeated_bytes(spark, rng):
    docs = made_up_docs(rng)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, id string")
    for window in (30, 90):
        got = {r.doc_id: list(bytes(r.kept)) for r in remove_repeated_bytes(spark, df, min_length=window).collect()}
        assert got == expected({i: list((t or "").encode()) for i, t in docs}, window)


def test_repeated_words(spark, rng):
    docs = made_up_docs(rng)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.kept.split() for r in remove_repeated_words(spark, df, window=8).collect()}
    assert got == expected({i: (t or "").split() for i, t in docs}, 8)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(spark, empty).count() == remove_repeated_words(spark, empty).count() == 0


def test_large_groups_are_counted_instead(spark, rng, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", 1)
    docs = made_up_docs(rng)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: list(bytes(r.kept)) for r in remove_repeated_bytes(spark, df, min_length=90).collect()}
    assert got == expected({i: list((t or "").encode()) for i, t in docs}, 90)
