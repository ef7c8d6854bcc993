"""Work tables and row decisions that several operators share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tweetlens.session import scratch_path

_FEWEST_BITS, _MOST_BITS = 16, 29
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-computation, and
    the planner knows the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Bound the bytes that a task hands to Python at a time, unless the session sets a bound.

    Spark otherwise cuts batches by rows only, so long texts would make them very large.
    """
    if _BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def texts_as_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that the text operators read, named ``doc_id`` and ``text``, with
    null texts as empty ones and other columns left behind."""
    limit_batches(docs.sparkSession)
    return docs.select(
        docs[id_column].cast("bigint").alias("doc_id"),
        F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"),
    )


def key_bits(keys: DataFrame) -> np.ndarray:
    """A map with one bit set for each 64-bit integer in the only column of ``keys``.

    The map has at least 16 bits a key, so few other keys find their bit set. It never takes
    more than 64 MB; beyond 34 million keys it fills up, and lets more of the others pass.
    ``keys`` is read twice.
    """
    key = keys[keys.columns[0]]
    size = 1 << min(max((16 * keys.count()).bit_length(), _FEWEST_BITS), _MOST_BITS)
    words = keys.select(key.bitwiseAND(F.lit(size - 1)).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` have their bit set in a map of :func:`key_bits`."""
    where = keys.view(np.int64) & (64 * len(bits) - 1)
    return (bits[where >> 6] >> (where & 63) & 1).astype(bool)


def maybe_in(doc_id: Column, ids: DataFrame) -> Column:
    """A condition that holds for every doc_id in ``ids`` and for few others.

    It lets most rows skip a join with ``ids``, so that their texts are not shuffled.
    """
    shared = ids.sparkSession.sparkContext.broadcast(key_bits(ids.select(F.xxhash64(ids["doc_id"]))))

    @F.pandas_udf("boolean")
    def is_set(hashes: pd.Series) -> pd.Series:
        return pd.Series(has_bit(shared.value, hashes.to_numpy()))

    return is_set(F.xxhash64(doc_id))


def without_documents(docs: DataFrame, dropped: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``, with all their columns.

    ``repeated`` lists doc_ids that several rows share; of such rows one stays. It is
    read first, and when it is empty, as it should be, no row is compared for it.
    """
    suspect = maybe_in(docs["doc_id"], dropped)
    kept = docs.where(~suspect).union(
        docs.where(suspect).join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns))
    if repeated is None or repeated.isEmpty():
        return kept
    once = kept.join(repeated.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    several = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(several.dropDuplicates(["doc_id"]))
