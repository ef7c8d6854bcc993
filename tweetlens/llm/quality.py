"""Scoring the quality of texts with an additive model of simple text features.

The features are counts and shares that one pass over a text's bytes gives: how long it is,
what its characters, words and lines look like, and how much of it repeats. The model is
trained on the driver from a bounded sample of labelled documents (``MOST_LABELS``); every
document is then scored inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tweetlens.llm.additive_model import AdditiveModel, fit
from tweetlens.llm.arrays import row_blocks, runs_of_equal, text_bytes, word_hashes
from tweetlens.llm.tables import limit_batches, texts_as_bytes
from tweetlens.session import read_table

MOST_LABELS = 20_000
KEEP_FROM = 0.3
_BLOCK_BYTES = 1 << 19

# Kinds of bytes that are counted in each text.
_KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "stop": b".", "comma": b",;:", "shout": b"!?", "quote": b"\"'()-", "break": b"\n",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "wide": bytes(range(0xC0, 0x100)),
}


def _of_kind(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


_TABLES = {name: _of_kind(members) for name, members in _KINDS.items()}


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text. Texts without words have only zeros."""
    blocks = [_block_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
              for a, b in row_blocks(offsets, _BLOCK_BYTES)]
    return np.concatenate(blocks) if blocks else np.zeros((0, 16))


def _block_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    size = np.diff(offsets)
    counts = {}
    for name, table in _TABLES.items():
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=sums[1:])
        counts[name] = np.diff(sums[offsets])
    hashes, bounds = word_hashes(data, offsets)
    words = np.diff(bounds)
    distinct, common = np.zeros(len(words)), np.zeros(len(words))
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            runs = np.diff(np.append(runs_of_equal(np.sort(hashes[a:b])), b - a))
            distinct[row], common[row] = len(runs), runs.max()
    letters = counts["capital"] + counts["small"] + counts["wide"]
    per_word, per_letter = 1 / np.maximum(words, 1), 1 / np.maximum(letters, 1)
    rows = np.stack([
        np.log1p(words), letters * per_word, size * per_word, counts["capital"] * per_letter,
        counts["wide"] * per_letter, *(counts[k] * per_word for k in ("digit", "stop", "comma", "shout", "quote", "symbol")),
        counts["break"] * per_word, np.log1p(words / (counts["break"] + 1)), distinct * per_word,
        common * per_word, distinct / np.sqrt(np.maximum(words, 1)),
    ], axis=1)
    return np.where(words[:, None] > 0, rows, 0.0)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], names=["doc_id", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> AdditiveModel:
    """Train on ``labels`` (doc_id, quality 0 or 1) and the texts they belong to.

    At most about ``most_labels`` labels are used, chosen by a hash of the doc_id. Labels that
    are null or of another value, or without a document, are left out. Without any, the
    model scores every text 0.5.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, most_labels / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (
        texts_as_bytes(docs).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text").mapInArrow(_feature_batches, "doc_id bigint, features array<double>")
        .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality").collect()
    )
    if not rows:
        return AdditiveModel()
    return fit(np.array([r["features"] for r in rows]), np.array([r["quality"] for r in rows], float))


def _score_batches(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(*text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and ``score``, the chance that the text is of good quality, for every document.

    Reads ``doc_id`` and ``text``; only the text decides. Null texts count as empty, and all
    texts without words score alike. An empty table gives an empty one.
    """
    return texts_as_bytes(docs).mapInArrow(_score_batches(model), "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``keep_from`` or more.

    Null texts score as empty ones. Each row is judged by its own text, so repeated rows stay or
    go alike. An empty table gives an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).fill_null("")
            yield batch.filter(pa.array(model.score(text_features(*text_bytes(texts))) >= keep_from))

    limit_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score all ``docs`` with a model of the ``labels`` for which ``held_out`` is false.

    Returns doc_id, held_out, score and predicted (1 for a score of 0.3 or more)."""
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def _one_in_five() -> Column:
    """Documents held out from training, chosen by a checksum of their doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from the ``labels`` table."""
    return quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), _one_in_five())


def keep_good_job(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model of the labels in training rejects."""
    return keep_good(docs, fit_quality(docs, labels.where(~_one_in_five())))
