"""Approximate queries against exact brute-force answers on the sf0.01 tables."""

import bisect

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tweetlens.plans import feed, training


def test_approx_score_quantiles_ranks(spark):
    d = sf_dir("sf0.01")
    scores = training.score_holdout_job(spark, d).collect()
    quantiles = training.approx_score_quantiles_job(spark, d).collect()
    assert len(quantiles) == 2 * 99
    for model, col in (("logreg", "lr_score"), ("forest", "rf_score")):
        values = sorted(r[col] for r in scores)
        n = len(values)
        for r in (q for q in quantiles if q["model"] == model):
            assert r["value"] in set(values)
            low, high = bisect.bisect_left(values, r["value"]), bisect.bisect_right(values, r["value"])
            target = r["p"] * n
            assert low - 0.001 * n - 1 <= target <= high + 0.001 * n + 1, (model, r["p"])


@pytest.mark.parametrize("name", ["stream_sentiment_by_track_day", "stream_sentiment_by_topic",
                                  "stream_sentiment_by_track_hour"])
def test_sentiment_shares_are_consistent(spark, name):
    d = sf_dir("sf0.01")
    df = getattr(feed, f"{name}_job")(spark, d)
    rows = df.collect()
    lines = spark.read.parquet(f"{d}/tweet_stream.parquet").where(F.col("value") != "").count()
    assert sum(r["lines"] for r in rows) == lines
    for r in rows:
        assert 0 <= r["positives"] <= r["lines"]
        assert r["positive_share"] == pytest.approx(r["positives"] / r["lines"])


def test_calibration_bins_cover_the_holdout(spark):
    d = sf_dir("sf0.01")
    rows = training.holdout_calibration_by_model_job(spark, d).collect()
    scores = training.score_holdout_job(spark, d).count()
    for model in ("logreg", "forest"):
        mine = [r for r in rows if r["model"] == model]
        assert sum(r["rows"] for r in mine) == scores
        for r in mine:
            assert 0 <= r["bin"] <= 9
            assert r["bin"] / 10 <= r["mean_score"] <= (r["bin"] + 1) / 10
            assert 0.0 <= r["positive_rate"] <= 1.0
