"""Seeded, repeatable train/test split keyed on the row id.

The side of a row depends only on its id, the test weight and the seed: the first
eight hex digits of ``md5("<seed>:<id>")`` give a bucket in [0, 10000), and buckets
below ``test_weight * 10000`` are the test side. Repeats of an id therefore always
fall on the same side, whatever the row order, partitioning or other rows, and the
split needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
DEFAULT_SEED = 42


def split_bucket(id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """Bucket in [0, 10000) from the seeded md5 of the id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))


def split_side(id_col: Column, test_weight: float = 0.3, seed: int = DEFAULT_SEED) -> Column:
    """'test' or 'train' for an id."""
    cut = int(round(test_weight * BUCKETS))
    return F.when(split_bucket(id_col, seed) < cut, F.lit("test")).otherwise(F.lit("train"))


def with_side(df: DataFrame, id_col: str = "id", test_weight: float = 0.3,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``side`` column to every row."""
    return df.withColumn("side", split_side(F.col(id_col), test_weight, seed))


def train_test_split(df: DataFrame, id_col: str = "id", test_weight: float = 0.3,
                     seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """The (train, test) parts of ``df``; repeats of an id stay together."""
    sided = with_side(df, id_col, test_weight, seed)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def split_assignment(df: DataFrame, id_col: str = "id", test_weight: float = 0.3,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per distinct id with its ``side``."""
    ids = df.select(F.col(id_col).alias("id")).distinct()
    return with_side(ids, "id", test_weight, seed)
