"""Cleaning operators: drop empty lines and turn raw text into tokens plus flags.

The cleaning order is fixed: entities, links, mentions (flag ``alias``), repeated
letters (flag ``repetition``), exclamation mark (flag ``exclamation``), tokens, stop
words. Each step reads the result of the one before, so each is projected as its
own column and evaluated once per row. All steps are native expressions; they work
unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlens.functions import text as T

CLEAN_FLAGS = ("alias", "repetition", "exclamation")


def drop_empty(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Drop rows whose text is null or the empty string; whitespace-only rows stay."""
    return df.where(F.col(text_col) != "")


def clean_text(df: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``filtered`` (array<string>) and the three 0/1 flags to ``df``.

    Input columns are kept; ``text_col`` itself is kept only with ``keep_text``.
    Null text gives a null token list and null flags.
    """
    c = F.col
    step = (
        df.withColumn("__t1", T.strip_entities(c(text_col)))
        .withColumn("__t2", T.strip_urls(c("__t1")))
        .withColumn("alias", T.has_mention(c("__t2")))
        .withColumn("__t3", T.strip_mentions(c("__t2")))
        .withColumn("repetition", T.has_repeat(c("__t3")))
        .withColumn("__t4", T.collapse_repeats(c("__t3")))
        .withColumn("exclamation", T.has_exclamation(c("__t4")))
        .withColumn("filtered", T.remove_stop_words(T.tokenize(c("__t4"))))
    )
    dropped = ["__t1", "__t2", "__t3", "__t4"]
    if not keep_text:
        dropped.append(text_col)
    return step.drop(*dropped)


def clean_labeled(df: DataFrame, id_col: str = "id", label_col: str = "label",
                  text_col: str = "text") -> DataFrame:
    """Cleaned labelled corpus: ``id, label, filtered, alias, repetition, exclamation``."""
    cleaned = clean_text(df.select(_as(id_col, "id"), _as(label_col, "label"), _as(text_col, "text")))
    return cleaned.select("id", "label", "filtered", *CLEAN_FLAGS)


def clean_unlabeled(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Cleaned texts to classify: ``id, filtered, alias, repetition, exclamation``."""
    cleaned = clean_text(df.select(_as(id_col, "id"), _as(text_col, "text")))
    return cleaned.select("id", "filtered", *CLEAN_FLAGS)


def _as(name: str, alias: str) -> Column:
    return F.col(name).alias(alias)
