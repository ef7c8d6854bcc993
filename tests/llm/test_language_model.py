import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.plain import words
from tweetlens.llm.language_model import score_texts


def expected(texts, learn, order, prior):
    """Scores by the smoothing formula, n-gram by n-gram."""
    tokens = {k: words(t) + [None] for k, t in texts.items()}
    counts = Counter()
    for k in texts:
        if learn(k):
            for n in range(order):
                for i in range(n, len(tokens[k])):
                    counts[tuple(tokens[k][i - n:i + 1])] += 1
    single = {k: v for k, v in counts.items() if len(k) == 1}
    total, kinds = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + kinds + 1)
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    out = {}
    for k, found in tokens.items():
        base = sum(math.log10(chance((w,))) for w in found)
        score = sum(math.log10(chance(tuple(found[max(0, i - order + 1):i + 1]))) for i in range(len(found)))
        out[k] = (len(found), sum(counts[(w,)] > 0 for w in found), total, base, score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_formula(docs, order):
    texts = {r.doc_id: r.text for r in docs.collect()}
    wanted = expected(texts, lambda k: k % 3 > 0, order, 4.0)
    found = score_texts(docs, F.col("doc_id") % 3 > 0, order=order, prior=4.0, ngrams_per_bucket=2000).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.held_out == (r.doc_id % 3 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens) == wanted[r.doc_id][:3]
        assert r.base_score == pytest.approx(wanted[r.doc_id][3], rel=1e-9)
        assert r.score == pytest.approx(wanted[r.doc_id][4], rel=1e-9)


def test_odd_and_missing_rows(odd_docs, no_docs):
    assert score_texts(odd_docs, F.col("doc_id") % 2 == 0).count() == 8
    assert score_texts(odd_docs, F.lit(False)).where("score = 0 and base_score = 0").count() == 8
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_only_empty_texts(spark):
    texts = spark.createDataFrame([(n, [None, "", " \n"][n % 3]) for n in range(9)], "doc_id bigint, text string")
    found = score_texts(texts, F.col("doc_id") > 2).collect()
    assert len(found) == 9
    assert all((r.n_tokens, r.n_known, r.train_tokens) == (1, 1, 6) for r in found)
    assert all(r.score == pytest.approx(math.log10(7 / 8)) for r in found)
