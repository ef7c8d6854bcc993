"""Evaluation operators on small tables: the judged-log recount and the six-row sweep."""

import pytest

from tweetlens.operators import metrics as M

# Label patterns of a hand-judged log of 273 rows: (log_reg, rand_forest, knn, label, rows).
PATTERNS = [(1, 1, 1, 1, 176), (1, 1, 0, 1, 78), (1, 1, 1, 0, 14), (1, 1, 0, 0, 3), (1, 0, 1, 0, 2)]

EXPECTED = {
    "log_reg": (254, 19, 0, 0, 0.9304, 1.0, 0.9639),
    "rand_forest": (254, 17, 0, 2, 0.9373, 1.0, 0.9676),
    "knn": (176, 16, 78, 3, 0.9167, 0.6929, 0.7892),
}

SIX = [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 1), (0.4, 0), (0.2, 0)]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [("", a, b, c, d) for a, b, c, d, n in PATTERNS for _ in range(n)]
    return spark.createDataFrame(
        rows, "tweet_text string, log_reg int, rand_forest int, knn int, true_label int")


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "score double, label int")


def test_confusion_counts_empty_input_gives_zeros(spark):
    empty = spark.createDataFrame([], "p int, l int")
    assert tuple(M.confusion_counts(empty, "p", "l").first()) == (0, 0, 0, 0)
    row = M.precision_recall_f1(empty, "p", "l").first()
    assert (row["precision"], row["recall"], row["f1"]) == (None, None, None)


def test_f1_by_threshold(six):
    got = {r["threshold"]: r["f1"] for r in M.f1_by_threshold(six).collect()}
    want = {0.9: 0.5, 0.8: 0.4, 0.7: 0.6667, 0.6: 0.8571, 0.4: 0.75, 0.2: 0.6667}
    assert set(got) == set(want)
    for t, f in want.items():
        assert got[t] == pytest.approx(f, abs=5e-5)


def test_best_threshold_and_areas(six):
    best = M.threshold_sweep(six).first()
    assert best["threshold"] == 0.6 and best["f1"] == pytest.approx(0.8571, abs=5e-5)
    assert M.area_under_roc(six).first()["auc"] == pytest.approx(0.7778, abs=5e-5)
    assert M.area_under_pr(six).first()["auc_pr"] == pytest.approx(0.7639, abs=5e-5)


def test_areas_match_the_ml_evaluator(spark, six):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    df = six.select(F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(df)
    assert M.area_under_roc(six).first()["auc"] == pytest.approx(roc, abs=1e-9)


def test_evaluate_holdout_strict_and_inclusive(six):
    strict = M.evaluate_holdout(six).first()
    assert (strict["tp"], strict["fp"], strict["fn"], strict["tn"]) == (2, 1, 1, 2)
    assert strict["f1"] == pytest.approx(0.6667, abs=5e-5)
    inclusive = M.evaluate_holdout(six, inclusive=True).first()
    assert inclusive["f1"] == pytest.approx(0.8571, abs=5e-5)


def test_bucket_rounding_half_to_even_and_zero_bucket(spark):
    sweep = spark.createDataFrame([(0.125, 0.5), (0.005, 0.9), (0.12, 0.7)], "threshold double, f1 double")
    got = {r["threshold"]: r["f1"] for r in M.bucket_thresholds(sweep).collect()}
    assert got == {0.12: pytest.approx(0.6)}


def test_no_positive_rows_give_null_areas(spark):
    df = spark.createDataFrame([(0.3, 0), (0.2, 0)], "score double, label int")
    assert M.area_under_roc(df).first()["auc"] is None
    assert M.area_under_pr(df).first()["auc_pr"] is None
    empty = spark.createDataFrame([], "score double, label int")
    assert M.area_under_roc(empty).count() == 1
    assert M.evaluate_holdout(empty).count() == 0


def test_sweep_across_many_buckets_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 3), rnd.randint(0, 1)) for _ in range(400)] + [(None, 1), (0.5, None)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = {r["threshold"]: r["f1"] for r in M.f1_by_threshold(df).collect()}
    clean = [(s, l) for s, l in rows if s is not None and l is not None]
    pos = sum(1 for _, l in clean if l == 1)
    for t in {s for s, _ in clean}:
        tp = sum(1 for s, l in clean if s >= t and l == 1)
        fp = sum(1 for s, l in clean if s >= t and l != 1)
        assert got[t] == pytest.approx(2 * tp / (2 * tp + fp + pos - tp), abs=1e-12)


def _curve_areas(rows):
    """Plain-Python trapezoid areas over distinct thresholds, highest first."""
    pos = sum(1 for _, l in rows if l == 1)
    neg = len(rows) - pos
    roc, pr = [(0.0, 0.0)], []
    for t in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for s, l in rows if s >= t and l == 1)
        fp = sum(1 for s, l in rows if s >= t and l != 1)
        roc.append((fp / neg, tp / pos))
        pr.append((tp / pos, tp / (tp + fp)))
    roc.append((1.0, 1.0))
    pr = [(0.0, pr[0][1])] + pr
    return _trapezoids(roc), _trapezoids(pr)


def _trapezoids(points):
    return sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))


def test_areas_match_brute_force_with_ties(spark):
    import random
    rnd = random.Random(8)
    rows = [(rnd.choice([0.1, 0.25, 0.5, 0.5, 0.75, 0.9, rnd.random()]), rnd.choice([0, 1, 1, 2]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int")
    roc, pr = _curve_areas(rows)
    assert M.area_under_roc(df).first()["auc"] == pytest.approx(roc, abs=1e-12)
    assert M.area_under_pr(df).first()["auc_pr"] == pytest.approx(pr, abs=1e-12)
