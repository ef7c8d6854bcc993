"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, and writes a Parquet table that the next one
reads. Apart from packing, every stage returns the columns it was given.

Run it with ``python corpus_pipeline.py <folder of tables>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tweetlens.llm import exact_dedup, mixing, ngram_join, packing, quality
from tweetlens.llm.tables import staged
from tweetlens.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model, trained on the ``labels`` table, rejects."""
    return quality.keep_good_job(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that are equal apart from white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group connected by 80 % common five-word shingles."""
    return ngram_join.keep_one_of_similar(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, to even out the sources' shares."""
    return mixing.repeat_to_weights(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens into sequences of 4096; one row per piece of a document."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).groupBy().count().show()
