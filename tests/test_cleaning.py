"""Cleaning rules on small invented texts, one per rule they pin."""

import pytest
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.operators.cleaning import clean_text, drop_empty

# Invented example posts; the handles and addresses are made up for the test.
CASES = [
    ("@sam_k I looove this!!!", ["love"], 1, 1, 1),
    ("fish &amp; chips &lt;3 &nbsp; &;", ["fish", "chips", "3", "nbsp"], 0, 0, 0),
    ("&amp;lt;", ["lt"], 0, 0, 0),
    ("a&amp;aa", [], 0, 1, 0),
    ("see http://a.io/x!y now", ["see"], 0, 0, 0),
    ("see https://a.io/my-page_2?q=1", ["see", "page_2", "q", "1"], 0, 0, 0),
    ("www.site.com HTTP://X.IO", ["w", "site", "com", "http", "x", "io"], 0, 1, 0),
    ("mail bob@site.org", ["mail", "bob", "org"], 1, 0, 0),
    ("@aaa hi", ["hi"], 1, 0, 0),
    ("NOOOO way", ["noooo", "way"], 0, 0, 0),
    ("goood good", ["god", "good"], 0, 1, 0),
    ("I didn't like it, not good", ["didn", "like", "good"], 0, 0, 0),
    ("café naïve", ["caf", "na", "ve"], 0, 0, 0),
    ("good good bad", ["good", "good", "bad"], 0, 0, 0),
    ("the and of", [], 0, 0, 0),
    ("", [], 0, 0, 0),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    return {r["i"]: r for r in clean_text(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_clean_text(cleaned, i):
    _, filtered, alias, repetition, exclamation = CASES[i]
    row = cleaned[i]
    assert row["filtered"] == filtered
    assert (row["alias"], row["repetition"], row["exclamation"]) == (alias, repetition, exclamation)


def test_stop_word_list_is_the_engine_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert T.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(T.ENGLISH_STOP_WORDS) == 181


def test_tokens_and_stop_words_match_the_ml_transformers(spark):
    from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
    texts = [r[0] for r in CASES if r[0] is not None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ml = StopWordsRemover(inputCol="words", outputCol="filtered").transform(
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\w+", gaps=False).transform(df))
    ours = df.select("text", T.remove_stop_words(T.tokenize(F.col("text"))).alias("ours"))
    got = {r["text"]: r["ours"] for r in ours.collect()}
    for r in ml.collect():
        assert got[r["text"]] == r["filtered"]


def test_drop_empty_keeps_whitespace_and_is_idempotent(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("  ",), ("\t\n",), ("a",)], "value string")
    once = drop_empty(df)
    assert sorted(r[0] for r in once.collect()) == ["\t\n", "  ", "a", "a"]
    assert drop_empty(once).count() == once.count()


def test_cleaning_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "text string")
    plan = clean_text(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
