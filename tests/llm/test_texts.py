"""Operators that judge or change one text at a time."""

import os
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from carelake.llm import decontamination, language, licenses, quality_rules, toxicity
from carelake.llm.bpe import BytePairCoder, recoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(rng):
    with open(VOCABULARY, encoding="utf-8") as f:
        coder = BytePairCoder(f.read())
    library = Tokenizer.from_file(VOCABULARY)
    texts = ["", " ", "a", "x<|endoftext|> y\n\n z   ", "a \nb", "it's  we'll  q", "Ünï 漢字 🙂 1234"]
    for letters in ("abcdefghijklmnopqrstuvwxyz", "aeinrst", "ab", "=-", "éèa", "a b\n'."):
        texts += ["".join(rng.choice(letters) for _ in range(n)) for n in (9, 300, 3000)]
    for t in texts:
        want = library.encode(t, add_special_tokens=False).ids
        packed = coder.encode(t)
        assert np.frombuffer(packed, "<u4").tolist() == want
        assert coder.decode(packed) == library.decode(want, skip_special_tokens=False) == t


@pytest.mark.parametrize("block", [10**6, 15])
def test_leaks_against_every_window(spark, rng, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    items = [(i, " ".join(rng.choice("abcde") for _ in range(rng.choice([0, 3, 5, 9])))) for i in range(12)] + [(99, None)]
    docs = [(i, " ".join(rng.choice("abcdeF") for _ in range(rng.randint(0, 30)))) for i in range(100)] + [(900, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(spark, df, spark.createDataFrame(items, "item_id long, text string"), window=4)
    for r in found.collect():
        words, hit, names = decontamination.normal_words(r.text), set(), set()
        for item, text in items:
            own = decontamination.normal_words(text)
            size = min(4, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names.add(str(item))
        assert {i for s in r.leaks.spans for i in range(s.first, s.past)} == hit
        assert r.leaks["items"] == sorted(names)


def test_statistics_against_plain_python(spark, rng):
    texts = [None, "", " \n", "a", "\x1fa b\x0bc\xa0d  e\n a\n a\n", "x " * 30, *(" ".join(rng.choice("abC#!") for _ in range(60)) for _ in range(30))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(df).collect():
        words = (r.text or "").encode().split()
        times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (r.stats.n_words, r.stats.n_repeat_words) == (len(words), len(again))


def test_learned_rules_separate_symbols(spark):
    rows = [(i, ("word " * 3 + "### ") * 5 if i % 3 == 0 else f"plain text number {i} with a few words", int(i % 3 > 0)) for i in range(300)]
    docs = quality_rules.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = quality_rules.learn_rules(docs)
    assert rules.rules and docs.where(rules.verdict().isNull() != (docs.quality == 1)).count() == 0


def held_out(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet"))


def test_language_accuracy_on_held_out_rows(spark):
    docs = held_out(spark, "documents")
    model = language.train_language_model(docs.where("doc_id % 4 != 0"), max_docs=2_000)
    test = docs.where("doc_id % 4 = 0 AND length(text) > 40")
    right = language.predict_language(spark, test, model).join(test.select("doc_id", "lang"), "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * test.where("lang IS NOT NULL").count()
    odd = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_language(spark, odd, model).collect()} == {"und"}


def test_toxicity_accuracy_on_held_out_rows(spark):
    docs, labels = held_out(spark, "documents"), held_out(spark, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id % 3 != 0"))
    test = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", toxicity.toxicity_score(spark, model)("text").alias("score")).collect()
    # The table has under 300 toxic documents to learn from; with 2,000 accuracy is above 0.99.
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in test) >= 0.95 * len(test)


def test_licence_notices(spark):
    texts = [None, "", "plain", "One.\nReleased under the MIT License.\nTwo.", "Licensed under CC BY-NC 4.0.", "You need a driving licence to rent a car here."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.licence) for n in r.notices] for r in licenses.find_licences(df).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [(1, "MIT")], 4: [(0, "CC-BY-NC-4.0")], 5: []}


def test_licence_notices_inside_a_line(spark):
    texts = [
        "The tool reads tables. It was written last year by two people. Released under the MIT License. It has no other parts.",
        "We like it. Licensed under CC BY-SA 4.0. Copy it. Some more words stand here, and then a few others. Licensed under the Apache License, Version 2.0. The end.",
        "Released under the MIT License. Released under the MIT License.",
        "The data are licensed under the Harbour License, Version 2.0, and we hold a licence for the boat.",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.licence, n.differences) for n in r.notices] for r in licenses.find_licences(df).collect()}
    assert found == {0: [(0, "MIT", [])], 1: [(0, "CC-BY-SA-4.0", []), (0, "Apache-2.0", [])], 2: [(0, "MIT", [])] * 2, 3: []}


def test_whole_licences_and_their_notices_on_one_line():
    templates = licenses.licence_templates()
    matcher = licenses.LicenceMatcher(templates)
    for name, texts in templates.items():
        for text in texts:
            line = f"Some words come first. {' '.join(text.split())} And others follow."
            assert [(n[1], n[3]) for n in matcher.find(line, 0.25)] == [(name, [])]
    heading = "Copyright 2020 Someone. All rights reserved.\n\n"
    assert [n[1] for n in matcher.find(heading + templates["BSD-3-Clause"][-1], 0.25)] == ["BSD-3-Clause"]


def test_changed_notices_against_all_templates(rng):
    templates = licenses.licence_templates()
    matcher = licenses.LicenceMatcher(templates)
    every = [(name, text) for name, texts in templates.items() for text in texts]

    def reduction(data, text):
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        size = lambda **options: len(zstandard.ZstdCompressor(level=3, write_content_size=False, **options).compress(data))
        return 1 - size(dict_data=known) / size()

    for name, text in every:
        words = text.split()
        if len(words) < licenses.NOTICE:
            continue
        # Made-up words stand in for one word in twenty, but not for those at the ends.
        changed = sorted(rng.sample(range(4, len(words) - 4), len(words) // 20))
        for i in changed:
            words[i] = f"zz{i}"
        passage = " ".join(words)
        found = matcher.find(f"Some words come first. {passage} And others follow.", 0.25)
        assert {n[1] for n in found} == {name}
        added = [d for n in found for d in n[3] if d.startswith("+")]
        # In a long wording that repeats itself, the passage may be laid beside it a few words off.
        assert set(added) >= {f"+zz{i}" for i in changed} and len(added) <= len(changed) + len(words) // 100
        if len(found) == 1:
            assert found[0][2] >= max(reduction(passage.encode(), t) for _, t in every) - licenses.CLOSE


def test_long_texts_of_licence_phrases_are_searched_whole(rng):
    templates = licenses.licence_templates()
    matcher = licenses.LicenceMatcher(templates)
    phrases = [text.split() for texts in templates.values() for text in texts]
    words = []
    while len(words) < 50_000:
        source = rng.choice(phrases)
        at = rng.randrange(len(source))
        words += source[at : at + rng.randint(3, 7)]
    text = " ".join(words) + "\n" + templates["MIT"][-1]
    last = matcher.find(text, 0.25)[-1]
    assert last[1] == "MIT" and last[0] >= text.index("\n") - 200


def test_recoding_a_column_gives_ids_and_the_same_text(spark):
    with open(VOCABULARY, encoding="utf-8") as f:
        vocabulary = f.read()
    texts = [None, "", "plain words", "Ünï 漢字 🙂\n\n  x", "plain words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coder = BytePairCoder(vocabulary)
    for r in df.select("text", recoder(spark, vocabulary)("text").alias("r")).collect():
        assert bytes(r.r.ids) == coder.encode(r.text or "")
        assert r.r.decoded == (r.text or "")
