"""Near duplicates of documents and lines: results against comparing every pair."""

from carelake.llm import minhash
from carelake.llm.line_dedup import remove_repeated_lines, repeated_lines
from carelake.llm.minhash import near_duplicates


def shingles(text, n):
    w = (text or "").split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
    return " ".join(words)


def check_groups(spark, texts):
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, centre long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, df, shingle=3, percent=85).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_against_all_pairs(spark, rng):
    texts = []
    for copies in (1, 3, 60, 60, 2):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 80, 150]))]
        texts += [edited(rng, base, rng.randint(0, len(base) // 14)) for _ in range(copies)]
    texts += [None, "", "a b", "a  b", "x", texts[0]]
    check_groups(spark, texts)


def test_loosely_related_texts_are_not_all_compared(spark, rng):
    base = [f"w{rng.randrange(3000)}" for _ in range(120)]
    texts = [edited(rng, base, rng.randint(12, 30)) for _ in range(200)]
    texts += [edited(rng, t.split(), 2) for t in texts[:20]] + [" ".join(base[:n]) for n in (95, 97, 98)]
    check_groups(spark, texts)
    rows = [(i, 200, t, " ".join(base)) for i, t in enumerate(texts[:200])]
    df = spark.createDataFrame(rows, "id long, centre long, text string, other string")
    compared = df.select("id", "centre", minhash._comparer(3, 85)("text", "other").alias("r")).select("id", "centre", "r.*").localCheckpoint()
    assert compared.where("linked").count() == 0
    assert minhash._possible_links(compared, 85).count() < 200


def test_repeated_lines_against_all_pairs(spark, rng):
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (3, 5, 6, 12, 40, 90, 90)]
    docs = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2])) for _ in range(rng.randint(0, 5)))) for i in range(100)]
    docs += [(900, None), (901, ""), (902, " a  b c d e "), (903, "a b c d e"), (904, "a b\n\nc\n a \tb\nb a"), (905, "a b\n \nd")]
    lines = [((i, k), shingles(line, 5)) for i, t in docs if t is not None for k, line in enumerate(t.split("\n")) if line.split()]
    want = {key for n, (key, s) in enumerate(lines) if any(100 * len(s & o) >= 80 * len(s | o) for _, o in lines[:n])}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(spark, df).collect()} == want
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark, df).collect()}
    for i, t in docs:
        kept = None if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if (i, k) not in want)
        assert left.get(i, "") == kept if i in left else not kept.split()


def test_repeated_lines_in_scripts_without_spaces(spark):
    docs = [(0, "今天天气很好我们一起去公园散步吧\n你好"), (1, "你好\n今天天气很好我们一起去公园散步吗"), (2, "我喜欢在周末读书和听音乐\nสวัสดีครับ"), (3, "สวัสดีครับ\n好你")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(spark, df).collect()} == {(1, 0), (1, 1), (3, 0)}
