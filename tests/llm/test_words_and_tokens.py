"""Spelling variants, shards and aligned tokens: results against plain computations of the same."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.llm import sharding, token_alignment
from carelake.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_against_all_pairs(spark, rng):
    words = {"aaaaaaa": 5, "aaaaaaaa": 50, "éaaaaaaa": 50, "a": 3, "b": 40, "": 900}
    for base in ("recapture", "assessments", "ÿxyzzyxyzzy", "abababab"):
        words[base] = 1000
        for n in (100, 10, 9, 2):
            word = list(rng.choice([w for w in words if len(w) > 6]))
            i = rng.randrange(len(word))
            word[i : i + rng.randint(0, 1)] = rng.choice(["", "e", "z", "é"])
            words.setdefault("".join(word), n)
    near = {w: sorted((-words[x], x) for x in words if one_edit(w, x)) for w in words}
    form = {w: next((x for n, x in near[w][:1] if -n >= 10 * words[w]), None) for w in words}

    def root(w):
        return w if form[w] is None else root(form[w])

    rows = [*words.items(), (None, 7)]
    got = {r.word: tuple(r[1:]) for r in spelling_variants(spark, spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
    assert len({root(w) for w in words}) < len(words)
    assert not spelling_variants(spark, spark.createDataFrame([], "word string, n long")).collect()


def test_letter_runs(spark):
    df = spark.createDataFrame([(1, "Élan ÀB-cdEf1ghi", "x"), (2, None, "y")], "doc_id int, text string, run string")
    assert [tuple(r) for r in letter_runs(df, 3).collect()] == [(1, "Élan"), (1, "cdef"), (1, "ghi")]


def least_capacity(sizes, shards):
    """The smallest capacity for shards filled in order, found by trying every one."""
    capacity = max(sizes)
    while True:
        filled, used = 0, 1
        for n in sizes:
            filled, used = (filled + n, used) if filled + n <= capacity else (n, used + 1)
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("case", ["even", "mixed", "one large", "few"])
def test_shards_against_every_capacity(spark, rng, case, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 4)
    monkeypatch.setattr(sharding, "FINER_BITS", 3)
    spread = {"even": (8, 12), "mixed": (8, 200), "one large": (8, 60), "few": (8, 9)}[case]
    sizes = {rng.randrange(1 << sharding.KEY_BITS): rng.randint(*spread) for _ in range(3 if case == "few" else 300)}
    if case == "one large":
        sizes[5] = 9000
    rows = [(k, part) for k, n in sizes.items() for part in (n - 4, 4)]
    plan = sharding.plan_shards(spark, spark.createDataFrame(rows, "key long, size long"), 7)
    keys = spark.createDataFrame([(k,) for k in sizes], "key long")
    shard = {r.key: r.shard for r in keys.select("key", plan.shard_of_key(F.col("key")).alias("shard")).collect()}
    filled = Counter()
    for key, i in shard.items():
        filled[i] += sizes[key]
    assert set(filled) <= set(range(7))
    alone = {shard[k] for k, n in sizes.items() if filled[shard[k]] == n and 7 * n >= sum(sizes.values())}
    # Large groups stand at the start of their block.
    width, bound = sharding.KEY_BITS - 4, sum(sizes.values()) >> 4
    order = sorted((k for k in sizes if shard[k] not in alone), key=lambda k: (k >> width, sizes[k] <= bound, k))
    assert [shard[k] for k in order] == sorted(shard[k] for k in order)
    if order:
        assert max(filled[i] for i in filled if i not in alone) == least_capacity([sizes[k] for k in order], 7 - len(alone))


def test_written_shards_keep_rows_and_equal_texts_together(spark, rng, tmp_path):
    texts = ["x" * rng.randint(1, 50) for _ in range(200)] + [None, "", None]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    sharding.write_shards(spark, df, str(tmp_path / "out"), 5)
    back = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.doc_id, r.text or "") for r in back) == [(i, t or "") for i, t in enumerate(texts)]
    assert len({(r.text or "", r.shard) for r in back}) == len({t or "" for t in texts})


def test_slots_have_no_gaps(spark):
    df = spark.range(1000).select(F.when(F.col("id") > 20, F.col("id")).alias("doc_id"), (F.col("id") % 7 * F.col("id") % 3).cast("int").alias("shard"))
    rows = sharding.number_slots(df.union(df)).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((s, i) for s, n in Counter(r.shard for r in rows).items() for i in range(n))


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        return f.read(), g.read()


def test_aligned_tokens_against_the_tokenizers_own_libraries(spark, rng, vocabularies, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    tokenizer.encode_special_tokens = True
    parts = ["a", "th", "ing", "Hello", " ", "  ", "\n", "\t", "é", "é", "中文", "😀", "▁", "<s>", ".", "12", "​", "ไทย", "=" * 50, "<|endoftext|>", "ＡＢ", "\r", "\x00"]
    texts = [None, "", " ", "the same", "the same", "antidisestablishmentarianism " * 40, "=-" * 500, " x "]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    spelled = [token_alignment.ByteVocabulary(vocabularies[0]).bytes_of, token_alignment.PieceVocabulary(vocabularies[1]).bytes_of]

    want, held = [], Counter()
    for text in texts:
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if not text or any(b"".join(s[i] for i in side) != b" " + text.encode() for side, s in zip(ids, spelled, strict=True)):
            want.append(([], [], [], Counter()))
            continue
        ends = [[sum(len(s[i]) for i in side[: n + 1]) for n in range(len(side))] for side, s in zip(ids, spelled, strict=True)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for i, e in zip(side, end, strict=True) if low < e <= high] for side, end in zip(ids, ends, strict=True)) for low, high in zip([0, *shared], shared, strict=False)]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        want.append((*ids, groups, links))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)

    align = token_alignment.aligner(spark, *vocabularies)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = df.select("doc_id", align("text").alias("t")).select("doc_id", "t.*")
    for shared_pairs in (1 << 18, 40):
        monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared_pairs)
        got = {r.doc_id: r for r in token_alignment.link_support(spark, aligned).collect()}
        assert len(got) == len(texts)
        for i, (a, b, groups, links) in enumerate(want):
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            best = sum(n for (x, y), n in links.items() if held[x, y] == most[x])
            total = sum(n * held[p] for p, n in links.items())
            assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) == (len(a), len(b), len(groups), links.total(), text, best, total), texts[i]
    assert sum(bool(w[0]) for w in want) > 100
