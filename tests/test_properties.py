"""Generated texts: the Spark cleaning equals a plain-Python rendering of the same rules,
and the token laws hold."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tweetlens.functions.text import ENGLISH_STOP_WORDS
from tweetlens.operators.cleaning import clean_text

PIECES = st.sampled_from([
    "&amp;", "&lt;", "&gt;", "&quot;", "&;", "&nbsp;", "&amp;lt;", "http://a.io/x!y", "https://b.co/p-q_r?s=1",
    "HTTP://X.IO", "www.z.org", "@user_1", "@", "a@b.com", "goood", "NOOOO", "aaa", "!", "!!", "?", " ", "\t",
    "\n", "café", "naïve", "didn't", "the", "not", "very", "good", "bad", "😀", "x", "1234", "_", "-",
])

STOP = set(ENGLISH_STOP_WORDS)


def python_clean(text):
    t = re.sub(r"&(lt)?(gt)?(amp)?(quot)?;", "", text)
    t = re.sub(r"https?:[/.,!?a-zA-Z0-9]*", "", t)
    alias = int("@" in t)
    t = re.sub(r"@[a-zA-Z0-9_-]*", "", t)
    repetition = int(re.search(r"([a-z])\1{2,}", t) is not None)
    t = re.sub(r"([a-z])\1{2,}", r"\1", t)
    exclamation = int("!" in t)
    words = re.findall(r"[A-Za-z0-9_]+", t.lower())
    return [w for w in words if w not in STOP], alias, repetition, exclamation


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=150, max_size=150))
def test_cleaning_matches_python_rules(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r["i"]: (r["filtered"], r["alias"], r["repetition"], r["exclamation"])
           for r in clean_text(df).collect()}
    for i, text in enumerate(texts):
        filtered, alias, repetition, exclamation = python_clean(text)
        assert got[i] == (filtered, alias, repetition, exclamation), text
        assert all(re.fullmatch(r"[a-z0-9_]+", w) for w in got[i][0])
