"""Models on a separable invented corpus: accuracy, repeatability, store behaviour."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tweetlens.operators.features import embed, fit_word2vec, word_vectors
from tweetlens.operators.models import fit_or_load, with_forest_scores
from tweetlens.operators.split import train_test_split

POSITIVE = "love great happy awesome wonderful".split()
NEGATIVE = "hate awful sad terrible horrible".split()
FILLER = "today work home friend coffee weather phone music".split()


def corpus_rows(n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        words = rnd.choices(POSITIVE if label else NEGATIVE, k=3) + rnd.choices(FILLER, k=4)
        rnd.shuffle(words)
        rows.append((i, label, words))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(corpus_rows(), "id long, label int, filtered array<string>").coalesce(1)


@pytest.fixture(scope="module")
def store(spark, corpus):
    folder = tempfile.mkdtemp(prefix="tweetlens-models-")
    train, test = train_test_split(corpus, "id", 0.3, seed=1)
    small = dict(logreg_grid=[(0.0, True), (0.01, True)], forest_grid=[(5, 10)])
    first = fit_or_load(spark, folder, train, parallelism=2, **small)
    second = fit_or_load(spark, folder, train, parallelism=2, **small)
    return folder, train, test, first, second, small


def test_vocabulary_and_vectors(spark, corpus):
    model = fit_word2vec(corpus, min_count=10, seed=3)
    words = {r["word"] for r in word_vectors(model).collect()}
    assert words == set(POSITIVE + NEGATIVE + FILLER)
    again = fit_word2vec(corpus, min_count=10, seed=3)
    a = {r["word"]: r["vector"] for r in word_vectors(model).collect()}
    b = {r["word"]: r["vector"] for r in word_vectors(again).collect()}
    assert a == b and all(len(v) == 30 for v in a.values())


def test_no_word_reaching_min_count_is_an_error(spark):
    df = spark.createDataFrame([(["a", "b"],)], "filtered array<string>")
    with pytest.raises(Exception):
        fit_word2vec(df, min_count=10)


def test_features_are_the_mean_over_all_tokens(spark, corpus):
    model = fit_word2vec(corpus, min_count=10, seed=3)
    vecs = {r["word"]: np.array(r["vector"]) for r in word_vectors(model).collect()}
    df = spark.createDataFrame([(["love", "unknownword"],), ([],)], "filtered array<string>")
    got = [np.array(r[0]) for r in embed(model, df).select(vector_to_array("features")).collect()]
    assert np.allclose(got[0], vecs["love"] / 2, rtol=1e-9, atol=1e-12)
    assert np.allclose(got[1], np.zeros(30))


def test_held_out_accuracy(store):
    _, _, test, models, _, _ = store
    scored = models.score(test).collect()
    for col in ("lr_score", "rf_score"):
        acc = np.mean([(r[col] > 0.5) == (r["label"] == 1) for r in scored])
        assert acc >= 0.9, (col, acc)


def test_second_run_trains_nothing_and_predicts_the_same(store):
    _, _, test, first, second, _ = store
    assert all(first.trained.values())
    assert not any(second.trained.values())
    assert second.embedding_ids == first.embedding_ids
    a = sorted((r["id"], r["lr_score"], r["rf_score"]) for r in first.score(test).collect())
    b = sorted((r["id"], r["lr_score"], r["rf_score"]) for r in second.score(test).collect())
    assert a == b


def test_new_embedding_retrains_classifiers(spark, store):
    folder, train, _, _, _, small = store
    from tweetlens.session import delete_path
    delete_path(spark, f"{folder}/word2vec")
    third = fit_or_load(spark, folder, train, parallelism=2, **small)
    assert all(third.trained.values())


def test_only_the_named_models_are_trained(spark, corpus):
    folder = tempfile.mkdtemp(prefix="tweetlens-models-")
    vectors = fit_or_load(spark, folder, corpus, classifiers=())
    assert vectors.trained == {"word2vec": True} and vectors.logreg is None and vectors.forest is None
    linear = fit_or_load(spark, folder, corpus, logreg_grid=[(0.01, True)], classifiers=("logreg",))
    assert linear.trained == {"word2vec": False, "logreg": True} and linear.forest is None
    assert linear.word2vec.uid == vectors.word2vec.uid


def test_cut_forests_score_like_forests_grown_that_small(spark):
    rows = spark.range(0, 600, numPartitions=2).select(
        "id", (F.rand(3) + F.col("id") % 2 > 0.9).cast("double").alias("label"),
        array_to_vector(F.array(F.rand(1) + F.col("id") % 2, F.rand(2), F.rand(4))).alias("features")).persist()
    grid = [(2, 6), (6, 6), (6, 2)]
    grow = RandomForestClassifier(seed=7, numTrees=6)
    deep, flat = (grow.fit(rows, {grow.maxDepth: depth}) for depth in (6, 2))
    got = np.array([r["scores"] for r in with_forest_scores(deep, rows, grid).orderBy("id").collect()])

    def by_mllib(model):
        return np.array([r[0] for r in model.transform(rows).orderBy("id").select(vector_to_array("probability")[1]).collect()])

    assert np.allclose(got[:, 0], by_mllib(flat)) and np.allclose(got[:, 1], by_mllib(deep))
    assert np.allclose(got[:, 2], (by_mllib(deep.trees[0]) + by_mllib(deep.trees[1])) / 2)
