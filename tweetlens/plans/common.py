"""Shared inputs of the jobs: the tables and the written cleaned corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.cleaning import clean_labeled
from tweetlens.operators.sizing import spread
from tweetlens.operators.validation import valid_labeled
from tweetlens.session import read_table, run_dir

CLEANED_COLUMNS = ["id", "label", "filtered", "alias", "repetition", "exclamation"]

_written: dict[tuple[str, str], str] = {}


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """This run's folder for the tables the jobs write."""
    return run_dir(spark, "tables", data_dir)


def cleaned_corpus_path(spark: SparkSession, data_dir: str) -> str:
    return tables_dir(spark, data_dir) + "/cleaned_corpus"


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned labelled corpus, written once as a Parquet table and read back.

    The table is written once per run, in this run's folder. Besides the six
    cleaned columns it holds ``row_key``, a unique id per
    row fixed at write time, so later jobs can tell repeated rows apart. Writing
    the table also cuts the lineage: later jobs restart from it, not from the regex
    work, when an executor is lost.
    """
    path = cleaned_corpus_path(spark, data_dir)
    key = (spark.sparkContext.applicationId, path)
    if key not in _written:
        raw = read_table(spark, data_dir, "labeled_tweets")
        rows = valid_labeled(raw).select(F.col("item_id").alias("id"), "label", "text")
        rows = spread(rows)
        cleaned = clean_labeled(rows).withColumn("row_key", F.monotonically_increasing_id())
        cleaned.write.mode("overwrite").parquet(path)
        _written[key] = path
    return spark.read.parquet(path)
