"""All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import lower
from tweetlens.llm.phrases import collocations, frequent_phrases, key_filter, passes

SCHEMA = "text string, lang string, phrase string, count int, n int"


def plain(rows, least, longest, kept):
    """Count every phrase of every length."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    out = set()
    for lang, found in counts.items():
        n, frequent = totals[lang], {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:kept], 1)}
    return out


def made_up(n=400):
    rng = random.Random(4)
    words = ["a", "The", "sea", "é", "ß", "x\x00", "to", "be", "Or", "not", " ", " b", "\x1c"] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(n):
        parts = [rng.choice(words) if rng.random() < 0.7 else rng.choice(["to be or not to be", "a a a a", "the  open\tsea"]) for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x0b", "?!"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "de", None, "", "und"]), "x", 1, 2))
    return rows + [(None, "en", None, None, None), ("", None, None, None, None), ("alone", "rare", None, None, None), ("to be " * 9000, "en", None, None, None)]


@pytest.mark.parametrize("words_per_shard, least, kept", [(40, 12, 2000), (900, 20, 30), (10**6, 5, 100)])
def test_equals_counting_all_phrases(spark, words_per_shard, least, kept):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(docs, F.col("lang"), least, kept=kept, words_per_shard=words_per_shard).collect()
    assert {tuple(r) for r in found} == plain(rows, least, 5, kept)
    assert len(found) > 30


def test_missing_rows(spark):
    docs = spark.createDataFrame(made_up(0), SCHEMA)
    assert collocations(docs.where("false"), F.col("lang")).count() == 0
    assert collocations(docs.where("lang = 'rare' or lang is null"), F.col("lang")).count() == 0


def test_phrases_of_many_shards_are_spelt_once(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(text, "en")] * 60, "text string, lang string").coalesce(1)
    spelt, in_tasks = [], type(docs).mapInArrow

    def counted(df, function, schema, *more):
        rows = in_tasks(df, function, schema, *more)
        if "phrase" in str(schema):
            spelt.append(rows.count())
        return rows

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    found = frequent_phrases(docs, F.col("lang"), 50, words_per_shard=100)
    assert found.count() == 100 + 99 + 98 + 97 + 96
    assert {r["count"] for r in found.select("count").collect()} == {60}
    assert 490 <= sum(spelt) < 2 * 490


def test_few_other_keys_pass_the_filter(spark):
    keys = np.random.default_rng(5).integers(0, 2**64, 220_000, np.uint64)
    known, others = keys[:20_000], keys[20_000:]
    bits = key_filter(spark.createDataFrame([(k,) for k in known.view(np.int64).tolist()], "key bigint"))
    assert passes(bits, known).all()
    assert passes(bits, others).mean() < 0.01
