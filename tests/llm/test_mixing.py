import math

import pytest

from tweetlens.llm.mixing import find_exponent, mix_sources, repeat_to_weights

SHARES = [0.6, 0.3, 0.08, 0.02]


def weights(exponent):
    powers = [s ** exponent for s in SHARES]
    return [p / sum(powers) for p in powers]


def test_exponent_meets_its_target(spark):
    sources = spark.createDataFrame([(s,) for s in SHARES], "share double")
    found = find_exponent(sources, target_entropy=1.2)
    assert -sum(w * math.log(w) for w in weights(found)) == pytest.approx(1.2, abs=1e-5)
    found = find_exponent(sources, most_passes=3.0)
    repeats = [w / s for w, s in zip(weights(found), SHARES)]
    assert max(repeats) / min(repeats) == pytest.approx(3.0, abs=1e-4)
    assert find_exponent(sources, target_entropy=9.0) == 0 and find_exponent(sources, most_passes=1.0) == 1
    with pytest.raises(ValueError):
        find_exponent(sources)


def test_mixture_has_the_weights_and_keeps_all(spark):
    rows = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('w ', int(id % 7)) as text", "if(id % 10 < 8, 'large', if(id % 10 = 8, 'small', null)) as source")
    draws = mix_sources(rows, most_passes=2.0, block_documents=50).toPandas()
    assert draws.doc_id.nunique() == 3000 and draws["pass"].max() == 2
    assert draws.progress.between(0, 1, inclusive="left").all()
    drawn, wanted = draws.groupby("source", dropna=False).tokens.sum(), draws.groupby("source", dropna=False).weight.first()
    assert ((drawn / drawn.sum() - wanted).abs() < 0.002).all()
    early = draws[draws.progress < 0.3].groupby("source", dropna=False).tokens.sum()
    assert ((early / early.sum() - wanted).abs() < 0.02).all()


def test_rows_are_repeated_with_their_columns(docs, odd_docs, no_docs):
    mixed = repeat_to_weights(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}
    assert repeat_to_weights(odd_docs).count() >= 8
    assert mix_sources(no_docs, most_passes=2.0).count() == repeat_to_weights(no_docs).count() == 0


def test_rows_are_repeated_as_often_as_they_are_drawn(spark):
    rows = spark.range(5000).selectExpr(
        "id as doc_id", "repeat('w ', int(id % 7)) as text", "if(id % 10 < 7, 'large', if(id % 10 < 9, 'small', null)) as source",
        "id as key", "id as last")
    drawn = {r.doc_id: r["count"] for r in mix_sources(rows, most_passes=2.0).groupBy("doc_id").count().collect()}
    mixed = {r.doc_id: r["count"] for r in repeat_to_weights(rows).groupBy("doc_id").count().collect()}
    assert mixed == drawn and set(mixed.values()) == {1, 2}
