"""Line breaks, labels, times and empty logs at the edges of their definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tweetlens.operators.validation import is_integer_literal
from tweetlens.plans.feed import neighbour_agreement_by_day


def test_a_line_break_is_no_part_of_an_integer(spark):
    rows = spark.createDataFrame([("1\n",), ("1",), ("-2",), (" 1",)], "v string")
    assert [r[0] for r in rows.select(is_integer_literal(F.col("v"))).collect()] == [False, True, True, False]


def test_agreement_counts_every_copy_of_a_line(spark):
    lines = spark.createDataFrame([(0, "a"), (5, "a"), (9, "b"), (86400, "c"), (86401, "a")], "s long, value string").select(
        F.timestamp_seconds("s").alias("received_at"), "value")
    log = spark.createDataFrame([("a", 1, 0, 1), ("a", 1, 0, 1), ("b", 0, 0, 0), ("c", 1, 1, None)],
                                "text string, lr int, rf int, knn int")
    rows = [tuple(r)[1:] for r in neighbour_agreement_by_day(lines, log).orderBy("day").collect()]
    assert rows == [(3, 3, 3, 1, 1, 1.0, 1 / 3), (2, 1, 1, 0, 0, 1.0, 0.0)]
