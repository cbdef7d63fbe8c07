"""Word classes by lexicon and word endings."""

from pyspark.sql import functions as F
import pytest
from tessera_support import assert_same, data_root

from tessera.operators import text as tx
from tessera.plans import essays


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_equal_reference_sql(spark, folder):
    data = f"{data_root()}/{folder}"
    assert_same(essays.essay_word_classes(spark, data), data, essays.ESSAY_WORD_CLASSES_SQL)
    assert_same(essays.essay_style_features(spark, data), data, essays.ESSAY_STYLE_FEATURES_SQL)


def test_held_out_words_are_guessed_no_worse_than_by_the_commonest_class(spark, sf001):
    tagged = spark.read.parquet(f"{sf001}/word_tags.parquet").where(F.col("word").rlike(r"^\p{L}"))
    held_out = tagged.where(F.xxhash64("word") % 10 == 0)
    truth = held_out.select("word", tx.tag_class("tag").alias("true")).where("true is not null")
    rows = tx.word_classes(truth, tagged.join(held_out, "word", "left_anti")).join(truth, "word").collect()
    assert len(rows) > 500
    right = sum(r["class"] == r.true for r in rows)
    assert right > 0.97 * max(sum(r.true == c for r in rows) for c in tx.WORD_CLASSES)


def test_regular_endings_are_learnt(spark):
    endings = {"ing": "VBG", "ly": "RB", "ous": "JJ", "ness": "NN"}
    lexicon = [(f"w{i}{e}", tag) for i in range(60) for e, tag in endings.items()]
    words = spark.createDataFrame([(f"new{e}",) for e in endings], "word string")
    found = tx.word_classes(words, spark.createDataFrame(lexicon, "word string, tag string")).collect()
    assert dict(map(tuple, found)) == {"newing": "verb", "newly": "adv", "newous": "adj", "newness": "noun"}


def test_lexicon_decides_and_longest_ending_guesses(spark):
    lexicon = spark.createDataFrame([("Run", "VB"), ("run", "VB"), ("run", "NN"), ("to", "TO"), ("hazily", "RB"), ("lazily", "RB"),
                                     ("lily", "NN"), (".", "."), (None, "NN"), ("odd", None)], "word string, tag string")
    words = spark.createDataFrame([(w,) for w in ("RUN", "to", "odd", "crazily", "fly", "xyz", "12", ".", ",", "")], "word string")
    found = {r.word: r["class"] for r in tx.word_classes(words, lexicon, 2).collect()}
    assert found == {"run": "verb", "to": None, "odd": None, "crazily": "adv", "fly": "adv", "xyz": "noun", "12": None,
                     ".": "punct", ",": None, "": None}
    nothing = spark.createDataFrame([(1, None), (2, "")], "id long, text string")
    assert {tuple(r) for r in tx.word_class_counts(nothing, "id", "text", lexicon).collect()} == {
        (i, *[0] * 9) for i in (1, 2)}
