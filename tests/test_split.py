"""The seeded id split: repeatable, partition-independent, and near its weight."""

from pyspark.sql import functions as F

from tweetlens.operators.split import split_assignment, train_test_split


def test_side_depends_only_on_id(spark):
    df = spark.range(20000).select((F.col("id") * 7919).alias("id"))
    a = {r["id"]: r["side"] for r in split_assignment(df.repartition(3)).collect()}
    b = {r["id"]: r["side"] for r in split_assignment(df.repartition(11).orderBy(F.rand(1))).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(share - 0.3) <= 0.02


def test_repeats_stay_together_and_weight_is_respected(spark):
    df = spark.range(12000).select((F.col("id") % 4000).alias("id"), F.col("id").alias("row"))
    train, test = train_test_split(df, "id", 0.005, seed=9)
    overlap = train.select("id").intersect(test.select("id")).count()
    assert overlap == 0
    assert train.count() + test.count() == 12000
    assert test.select("id").distinct().count() < 60
