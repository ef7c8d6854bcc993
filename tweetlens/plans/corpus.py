"""Jobs that clean and profile the labelled export.

Tables read: ``labeled_tweets`` (item_id, sentiment, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.operators import corpus as C
from tweetlens.operators.cleaning import clean_unlabeled
from tweetlens.operators.split import split_assignment
from tweetlens.operators.validation import quarantine
from tweetlens.plans.common import CLEANED_COLUMNS, cleaned_corpus, tables_dir
from tweetlens.session import read_table


def _labeled(spark, data_dir):
    return read_table(spark, data_dir, "labeled_tweets")


def clean_labeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled corpus (rows with an integer label), written as a table."""
    return cleaned_corpus(spark, data_dir).select(*CLEANED_COLUMNS)


def clean_unlabeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts to classify, one row per input row."""
    rows = read_table(spark, data_dir, "unlabeled_tweets")
    return clean_unlabeled(rows, id_col="item_id", text_col="text")


def strip_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts with the four character entities deleted."""
    df = _labeled(spark, data_dir)
    return df.select("item_id", T.strip_entities(F.col("text")).alias("text"))


def strip_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts with http/https links deleted."""
    df = _labeled(spark, data_dir)
    return df.select("item_id", T.strip_urls(F.col("text")).alias("text"))


def strip_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts with @mentions deleted, and the mention flag."""
    df = _labeled(spark, data_dir)
    return df.select(
        "item_id",
        T.strip_mentions(F.col("text")).alias("text"),
        T.has_mention(F.col("text")).alias("alias"),
    )


def collapse_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts with letter runs shrunk, and the repetition flag."""
    df = _labeled(spark, data_dir)
    return df.select(
        "item_id",
        T.collapse_repeats(F.col("text")).alias("text"),
        T.has_repeat(F.col("text")).alias("repetition"),
    )


def flag_exclamation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclamation flag of each raw text."""
    df = _labeled(spark, data_dir)
    return df.select("item_id", T.has_exclamation(F.col("text")).alias("exclamation"))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased ASCII word tokens of each raw text."""
    df = _labeled(spark, data_dir)
    return df.select("item_id", T.tokenize(F.col("text")).alias("words"))


def remove_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each raw text without English stop words."""
    df = _labeled(spark, data_dir)
    return df.select("item_id", T.remove_stop_words(T.tokenize(F.col("text"))).alias("filtered"))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per raw sentiment value."""
    return C.label_distribution(_labeled(spark, data_dir))


def quarantine_bad_labeled_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sentiment cannot train a binary model, written as a table."""
    bad = quarantine(_labeled(spark, data_dir)).select("item_id", "sentiment", "text", "reason")
    path = tables_dir(spark, data_dir) + "/quarantined_rows"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_item_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with two or more rows and whether their copies disagree, written as a table."""
    report = C.duplicate_item_report(_labeled(spark, data_dir))
    path = tables_dir(spark, data_dir) + "/duplicate_items"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vocabulary_counts_job(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Token counts of the cleaned corpus, kept from ``min_count`` on."""
    return C.vocabulary_counts(cleaned_corpus(spark, data_dir), min_count)


def flag_rates_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each cleaning flag per label."""
    return C.flag_rates_by_label(cleaned_corpus(spark, data_dir))


def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists seen with both labels."""
    return C.conflicting_labels(cleaned_corpus(spark, data_dir))


def token_count_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-count summary per label."""
    return C.token_count_stats(cleaned_corpus(spark, data_dir))


def top_tokens_by_label_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens per label."""
    return C.top_tokens_by_label(cleaned_corpus(spark, data_dir), k)


def zero_vector_rows_job(spark: SparkSession, data_dir: str, min_count: int = 10) -> DataFrame:
    """Training rows without any vocabulary token."""
    cleaned = cleaned_corpus(spark, data_dir)
    return C.zero_vector_rows(cleaned, C.vocabulary_counts(cleaned, min_count))


def train_test_split_job(spark: SparkSession, data_dir: str, test_weight: float = 0.3,
                         seed: int = 42) -> DataFrame:
    """Side ('train' or 'test') of every distinct id of the trainable corpus."""
    rows = C.binary_rows(cleaned_corpus(spark, data_dir))
    return split_assignment(rows, "id", test_weight, seed)
