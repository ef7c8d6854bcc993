"""Laws that the learned jobs' results keep, whatever the models have learnt from the tables."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tweetlens.plans import training
from tweetlens.session import read_table

SCORES = {"logreg": "lr_score", "forest": "rf_score"}


@pytest.fixture(scope="module")
def data_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def holdout(spark, data_dir):
    """Per model, the hold-out scores of positive and of negative rows."""
    rows = training.score_holdout_job(spark, data_dir).collect()
    return {model: tuple([r[score] for r in rows if r["label"] == label] for label in (1, 0))
            for model, score in SCORES.items()}


def test_grid_search_has_one_best_point_per_model(spark, data_dir):
    rows = training.grid_search_job(spark, data_dir).collect()
    for model, points in (("logreg", 6), ("forest", 8)):
        own = [r for r in rows if r["model"] == model]
        best = [r for r in own if r["best"]]
        assert len(own) == points and len(best) == 1
        assert best[0]["mean_auc"] == max(r["mean_auc"] for r in own)


def test_holdout_areas_equal_the_share_of_ordered_pairs(spark, data_dir, holdout):
    areas = {r["model"]: r["auc"] for r in training.holdout_areas_by_model_job(spark, data_dir).collect()}
    assert set(areas) == set(SCORES)
    for model, (positives, negatives) in holdout.items():
        wins = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        assert areas[model] == pytest.approx(wins / (len(positives) * len(negatives)))


def test_holdout_roc_points_equal_recounted_rates(spark, data_dir, holdout):
    rows = training.holdout_roc_points_by_model_job(spark, data_dir).collect()
    for model, (positives, negatives) in holdout.items():
        own = {r["threshold"]: (r["fpr"], r["tpr"]) for r in rows if r["model"] == model}
        assert set(own) == set(positives + negatives)
        for threshold, rates in own.items():
            want = tuple(sum(s >= threshold for s in part) / len(part) for part in (negatives, positives))
            assert rates == pytest.approx(want)


def test_validation_threshold_gives_consistent_metrics(spark, data_dir):
    rows = training.evaluate_with_validation_threshold_job(spark, data_dir).collect()
    assert {r["model"] for r in rows} == set(SCORES) and len(rows) == 2
    for r in rows:
        assert 0 < r["threshold"] <= 1
        if r["precision"] and r["recall"]:
            assert r["f1"] == pytest.approx(2 / (1 / r["precision"] + 1 / r["recall"]))


def test_every_text_to_classify_is_scored_unless_null(spark, data_dir):
    texts = read_table(spark, data_dir, "unlabeled_tweets")
    scored = training.score_unlabeled_batch_job(spark, data_dir)
    assert scored.count() == texts.count()
    assert scored.where("lr_score is null").count() == texts.where("text is null").count()
    for score, predicted in (("lr_score", "lr_pred"), ("rf_score", "rf_pred")):
        assert scored.where(~F.col(predicted).eqNullSafe((F.col(score) > 0.5).cast("int"))).isEmpty()


def test_neighbour_vote_counts_each_test_row_at_most_once(spark, data_dir):
    row = training.knn_holdout_on_corpus_job(spark, data_dir).first()
    _, test = training.train_test_split(
        training.binary_rows(training.cleaned_corpus(spark, data_dir)), "id", training.KNN_TEST_WEIGHT, training.SPLIT_SEED)
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] <= test.count()
    if row["tp"]:
        assert row["precision"] == pytest.approx(row["tp"] / (row["tp"] + row["fp"]))
        assert row["recall"] == pytest.approx(row["tp"] / (row["tp"] + row["fn"]))
