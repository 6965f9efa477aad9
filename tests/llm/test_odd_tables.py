"""Tables without rows or labels, and columns named like those that operators use themselves."""

from carelake.llm import decontamination, language, line_dedup, quality_rules, toxicity

NAMES = "doc_id long, text string, leaks int, __gone int, __id int, __words int, __runs int"


def test_columns_with_clashing_names_stay(spark):
    line = "one two three four five six seven eight nine ten eleven"
    df = spark.createDataFrame([(1, f"{line}\nkept", 2, 3, 4, 5, 6), (2, f"more\n{line}", 7, 8, 9, 10, 11)], NAMES)
    items = spark.createDataFrame([("a", line)], "item_id string, text string")
    clean = decontamination.remove_leaks(spark, df, items, max_coverage=1.0)
    once = line_dedup.remove_repeated_lines(spark, df)
    for out in (clean, once, quality_rules.text_statistics(df).drop("stats")):
        assert out.columns == df.columns
        assert sorted(tuple(r)[2:] for r in out.collect()) == [(2, 3, 4, 5, 6), (7, 8, 9, 10, 11)]
    assert {r.doc_id: r.text.split() for r in clean.collect()} == {1: ["kept"], 2: ["more"]}
    assert {r.doc_id: r.text for r in once.collect()} == {1: f"{line}\nkept", 2: "more"}


def test_documents_mostly_made_of_benchmark_text_go(spark):
    item = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(1, f"{item} a b c"), (2, f"{item} " + "x " * 12), (3, None), (4, "")], "doc_id long, text string")
    left = decontamination.remove_leaks(spark, df, spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert {r.doc_id: (r.text or "").split() for r in left.collect()} == {2: ["x"] * 12, 3: [], 4: []}


def test_models_without_labels(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = language.predict_language(spark, df, language.train_language_model(df)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0), ("und", 0)]
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    score = toxicity.toxicity_score(spark, toxicity.train_toxicity_model(df, labels))
    assert [r.s for r in df.select(score("text").alias("s")).collect()] == [0.5, 0.5]
