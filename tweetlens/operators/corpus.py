"""Profiling operators over the labelled export and its cleaned corpus.

All are grouped aggregates with map-side partial aggregation, so a hot key (one
id, one label, one token) is pre-combined in every task before the shuffle, and
per-group rankings use ``row_number`` with a rank filter, which Spark turns into a
per-partition top-k (``WindowGroupLimit``) ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.operators.sizing import broadcast_if_small


def binary_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows usable for training: label 0 or 1 and a non-null token list."""
    return cleaned.where(F.col("label").isin(0, 1) & F.col("filtered").isNotNull())


def label_distribution(df: DataFrame, sentiment_col: str = "sentiment",
                       id_col: str = "item_id") -> DataFrame:
    """Rows and distinct ids per raw sentiment value; ``valid`` marks '0' and '1'."""
    return (
        df.groupBy(F.col(sentiment_col).alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(id_col).alias("distinct_items"))
        .withColumn("valid", F.coalesce(F.col("sentiment").isin("0", "1"), F.lit(False)))
    )


def duplicate_item_report(df: DataFrame, id_col: str = "item_id",
                          compare_cols=("sentiment", "text")) -> DataFrame:
    """Ids seen in two or more rows, with their count of distinct (sentiment, text) pairs.

    Pairs are compared exactly and two nulls are equal, hence the struct: a struct
    of nulls is itself not null, so ``count(distinct ...)`` keeps it.
    """
    return (
        df.groupBy(F.col(id_col).alias("item_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct(*compare_cols)).alias("distinct_rows"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def token_occurrences(cleaned: DataFrame, keep=()) -> DataFrame:
    """One row per token occurrence (``token``), with the ``keep`` columns."""
    return cleaned.select(*keep, F.explode("filtered").alias("token"))


def vocabulary_counts(cleaned: DataFrame, min_count: int = 10) -> DataFrame:
    """Tokens with at least ``min_count`` occurrences: ``word, count``."""
    return (
        token_occurrences(binary_rows(cleaned))
        .groupBy(F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def flag_rates_by_label(cleaned: DataFrame) -> DataFrame:
    """Row count and mean of each cleaning flag, per label."""
    return (
        binary_rows(cleaned)
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("alias").alias("alias_rate"),
            F.avg("repetition").alias("repetition_rate"),
            F.avg("exclamation").alias("exclamation_rate"),
        )
    )


def conflicting_labels(cleaned: DataFrame) -> DataFrame:
    """Non-empty token lists that occur with label 1 and with label 0."""
    return (
        binary_rows(cleaned)
        .where(F.size("filtered") > 0)
        .groupBy("filtered")
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
        .where((F.col("positives") > 0) & (F.col("negatives") > 0))
        .select(F.array_join("filtered", " ").alias("tokens"), "positives", "negatives")
    )


def token_count_stats(cleaned: DataFrame) -> DataFrame:
    """Rows, empty lists and mean/max token count per label."""
    n = F.size("filtered")
    return (
        binary_rows(cleaned)
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(n == 0).alias("empty_rows"),
            F.avg(n).cast("double").alias("mean_tokens"),
            F.max(n).alias("max_tokens"),
        )
    )


def top_tokens_by_label(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens per label, ties by token in code-point order."""
    counts = (
        token_occurrences(binary_rows(cleaned), keep=["label"])
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("label").orderBy(F.desc("count"), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", "rank", "token", "count")
    )


def zero_vector_rows(cleaned: DataFrame, vocabulary: DataFrame,
                     row_key: str = "row_key") -> DataFrame:
    """Rows none of whose tokens is in ``vocabulary`` (column ``word``).

    ``row_key`` must identify each row of ``cleaned`` (repeats included), as in the
    written corpus table. Tokens are semi-joined with the vocabulary, which is
    broadcast only when its size is checked to be small.
    """
    rows = binary_rows(cleaned)
    vocab = broadcast_if_small(vocabulary.select(F.col("word").alias("token")))
    known = (
        token_occurrences(rows, keep=[row_key])
        .join(vocab, "token", "left_semi")
        .select(row_key)
        .distinct()
    )
    return (
        rows.join(known, row_key, "left_anti")
        .select("id", "label", F.size("filtered").alias("n_tokens"))
    )
