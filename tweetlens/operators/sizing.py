"""Size checks that decide between a broadcast and a shuffle join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a small side that is broadcast to every executor. Sides
# above it are joined by a shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       counted: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The count runs as its own small job; a side above the bound is returned
    unchanged and Spark (with adaptive execution) chooses a shuffle join. Where ``df``
    is costly, ``counted`` is a written table with as many rows to count in its place.
    """
    n = (df if counted is None else counted).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster only when it has too few partitions.

    A small file read by one task (one row group) would leave the CPU-bound regex
    and embedding work on one core; a large input already has enough splits and is
    passed through without a shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
