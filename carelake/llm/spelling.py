"""Grouping the spelling variants of words: which words lie one edit apart, and which of them is the usual form.

A word is cut into two disjoint chunks, and the other word offers what it has at the same places,
moved by one letter at most. One edit leaves one of the chunks whole. The rest of both words lies one
edit apart in turn, so one half of it is whole as well and narrows the search. Words thus meet only
if they agree in about three quarters of their letters, and every pair that meets is then verified.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import stored
from carelake.session import new_run_dir

#: The quarters of a word, one of which holds the edit.
QUARTERS = 4


def letter_runs(docs: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """``docs`` once for each longest run of Latin letters (A-Z, a-z, U+00C0 to U+00FF), as ``run``.

    Runs of fewer than ``shortest`` letters are left out. Only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(text_column, F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(*(c for c in docs.columns if c not in (text_column, "run")), F.explode(runs).alias("run")).withColumn(
        "run", F.translate("run", ascii_uppercase, ascii_lowercase)
    )


def _places(word: Column, length: Column, longer: int) -> Column:
    """A hash of ``word`` without each quarter in turn; the quarters are those of a word of ``length``.

    ``word`` has ``longer`` letters more than that, which lie in the quarter left out.
    """
    cut = [F.floor(length * i / QUARTERS).cast("int") for i in range(QUARTERS + 1)]
    size = length + longer
    around = [(F.substring(word, F.lit(1), a), F.substring(word, b + longer + 1, size)) for a, b in zip(cut, cut[1:])]
    return F.array(*(F.xxhash64(length, F.lit(i), before, behind) for i, (before, behind) in enumerate(around)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, n)``: all pairs of different words in ``words(word, n)`` that lie one edit apart.

    An edit inserts, deletes or replaces one character. ``n`` is that of ``near``. Words must be distinct.
    """
    length = F.char_length("word")
    own = words.select("word", F.explode(_places(F.col("word"), length, 0)).alias("place"))
    others = F.concat(*(_places(F.col("word"), length - longer, longer) for longer in (-1, 0, 1)))
    other = words.select(F.col("word").alias("near"), "n", F.explode(others).alias("place"))
    # Two letters of the same kind in a row can put one edit into two quarters.
    return own.join(other, "place").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "n").distinct()


def spelling_variants(spark: SparkSession, words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each word of ``words(word, n)``, the usual form that it is a variant of.

    ``form`` is the most frequent word one edit away (ties: the first in the order of code points),
    if it is at least ``ratio`` times as frequent, else null. ``root`` is where following the forms
    ends, the word itself if it has none. ``n_near`` counts the words one edit away, and ``form_n``
    is the frequency of the form. Rows without a word are ignored; ``n`` is added up over repeated words.
    """
    work = new_run_dir(spark, "spelling")
    words = stored(spark, words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n")), f"{work}/words")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    found = stored(spark, found, f"{work}/found")

    # Forms get more frequent at every step, so there are no circles. Each turn doubles the steps taken.
    roots, turn, open_ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, True
    while open_ends:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{work}/roots-{turn}")
        open_ends, roots, turn = not roots.where("moved").isEmpty(), roots.drop("moved"), turn + 1
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
