"""All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tweetlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, vector string, block int"


def plain(rows, positives=5, negatives=5, least=80):
    """Every anchor against every row, one by one."""
    once = {}
    for i, label, v, *_ in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            once[i] = min(once.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in once.items()}
    out = set()
    for a, (label, v) in whole.items():
        if a % 3:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            found = [(s, i) for s, i, same in scored if not same and -least * p <= -100 * s <= -100 * p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(found[:negatives], 1)}
    return out


def made_up(kind, n=260, size=19):
    rng = random.Random(kind)
    if kind == "levels":  # Even vectors of different heights: summaries tell them apart.
        return [(i, i % 4, [i % 23 / 9 + rng.random() / 50] * size, "x", i) for i in range(n)]
    if kind == "ties":
        return [(i, i % 3, [rng.choice([0.0, 0.5]) for _ in range(3)], "x", i) for i in range(n)]
    if kind == "large":
        return [(i, i % 3, [rng.uniform(-1e5, 1e5) for _ in range(size)], "x", i) for i in range(n)]
    return [(i, rng.randrange(5), [rng.gauss(0, 0.2) for _ in range(size)], "x", i) for i in range(n)]


@pytest.mark.parametrize("kind", ["spread", "levels", "ties", "large"])
def test_equals_the_comparison_of_all_pairs(spark, kind):
    rows = made_up(kind, n=2000 if kind == "levels" else 260)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0,
                                rows_per_block=900 if kind == "levels" else 70, anchors_per_group=60 if kind != "levels" else 500).collect()
    assert len(found) > 100
    assert {tuple(r) for r in found} == plain(rows) and len(found) == len(plain(rows))


def test_odd_and_missing_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = made_up("odd", 40) + [
        (None, 1, [1.0], None, None), (900, None, [1.0], None, None), (903, 1, None, None, None), (906, 1, [1.0, None], None, None),
        (909, 1, [nan], None, None), (912, 1, [inf], None, None), (915, 2, [], None, None), (918, 1, [0.5], None, None),
        (0, 4, [1.0, 2.0], None, None), (0, 4, [1.0, 2.0], None, None), (3, 0, [1.0, 2.0], None, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()} == plain(rows)
    assert mine_hard_negatives(vectors.where("false"), F.col("vec_id") % 3 == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0
