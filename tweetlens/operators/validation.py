"""Label validation for the labelled export.

Raw sentiment values are text. A usable label is an integer literal: an optional
'-' then ASCII digits, with no blanks, signs or decimal point. Rows that cannot
train a binary model are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_LITERAL = r"\A-?[0-9]+\z"
ZERO_LITERAL = r"\A-?0+\z"
ONE_LITERAL = r"\A0*1\z"


def is_integer_literal(value: Column) -> Column:
    """True when ``value`` is an integer literal, false for anything else or null."""
    return F.coalesce(value.rlike(INTEGER_LITERAL), F.lit(False))


def parse_integer(value: Column, type_name: str = "int") -> Column:
    """The integer a literal denotes, or null when it is not a literal or out of range."""
    return F.when(is_integer_literal(value), value.try_cast(type_name))


def is_binary_literal(value: Column) -> Column:
    """True for literals denoting 0 or 1 (so '00' and '-0' count as 0)."""
    return F.coalesce(value.rlike(ZERO_LITERAL) | value.rlike(ONE_LITERAL), F.lit(False))


def quarantine_reason(value: Column) -> Column:
    """'not_integer', 'not_binary', or null for a usable 0/1 label."""
    return (
        F.when(~is_integer_literal(value), F.lit("not_integer"))
        .when(~is_binary_literal(value), F.lit("not_binary"))
    )


def valid_labeled(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows whose sentiment is an integer literal within int range, with ``label`` added."""
    return (
        df.withColumn("label", parse_integer(F.col(sentiment_col), "int"))
        .where(F.col("label").isNotNull())
    )


def quarantine(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows that cannot train a binary model, with a ``reason`` column."""
    return (
        df.withColumn("reason", quarantine_reason(F.col(sentiment_col)))
        .where(F.col("reason").isNotNull())
    )
