"""Exact de-duplication by a tree merge of sorted digest runs.

Every partition first reduces its own documents to a sorted run: one row per distinct
text with the best document and the number of copies. The partitions then exchange runs
in rounds. In a round, partitions that agree on all but one digit of their number (in
base ``fan_in``) form a team, and each member takes over the part of the team's digests
that carries its own digit. After all rounds each text has met all its copies in one
place. A text held by a third of all documents adds one row per run to a round, never one
per document, and no partition ever holds more than its share of the distinct texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetlens.llm.arrays import WHITE_SPACE
from tweetlens.llm.tables import staged, texts_as_bytes, without_documents
from tweetlens.session import read_table

FAN_IN = 8
ROWS_PER_RUN = 1_000_000


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, lengths = [], [], []
        for text in batch.column("text"):
            raw = text.as_py()
            bare = raw.translate(None, WHITE_SPACE)
            digests.append(hashlib.sha256(bare).digest())
            sizes.append(len(bare))
            lengths.append(len(raw.decode("utf-8", "replace")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(lengths, pa.int64())],
            names=["doc_id", "digest", "bare_bytes", "n_chars"])


def _first_of_equal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each run of equal digests in a sorted batch, the first row and the run's length."""
    for batch in batches:
        digests = np.stack([np.frombuffer(d.as_py(), np.uint8) for d in batch.column("digest")])
        starts = np.concatenate(([0], np.flatnonzero((digests[1:] != digests[:-1]).any(axis=1)) + 1))
        sizes = pa.array(np.diff(np.append(starts, len(digests))), pa.int64())
        yield batch.take(pa.array(starts)).append_column("group_size", sizes)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 ``digest`` and size of the text without white space, and the
    original length in code points, one row per document."""
    return texts_as_bytes(docs).mapInArrow(
        _digest_batches, "doc_id bigint, digest binary, bare_bytes bigint, n_chars bigint")


def merge_runs(digests: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: digest, bare_bytes, ``keep_id`` and ``group_size``.

    ``runs`` is rounded up to a power of ``fan_in``. Two texts only count as equal when
    their sizes agree as well as their digests; this is verified at every level.
    """
    levels = max(1, math.ceil(round(math.log(max(runs, 2), fan_in), 9)))
    runs = fan_in ** levels
    merged = (
        digests.sortWithinPartitions("digest", "bare_bytes", F.desc("n_chars"), F.asc_nulls_last("doc_id"))
        .mapInArrow(_first_of_equal_batches, digests.schema.simpleString()[7:-1] + ",group_size:bigint")
        .select(F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"), "digest", "bare_bytes",
                F.struct((-F.col("n_chars")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id").alias("best"), "group_size")
    )
    place = F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("bigint")
    for level in range(levels):
        step = fan_in ** level
        digit = (F.col("run") / step).cast("bigint") % fan_in
        wanted = (place / step).cast("bigint") % fan_in
        merged = merged.withColumn("run", (F.col("run") + (wanted - digit) * step).cast("int"))
        merged = _best_of(merged.repartitionById(runs, "run"))
    return merged.select("digest", "bare_bytes", F.col("best.doc_id").alias("keep_id"), "group_size")


def _best_of(run: DataFrame) -> DataFrame:
    """Merge equal texts inside each run; the sort this needs leaves the run sorted."""
    return run.groupBy("run", "digest", "bare_bytes").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size"))


def find_duplicates(docs: DataFrame, fan_in: int = FAN_IN, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Reads ``doc_id`` and ``text``; other columns may have any name. Of equal texts, the
    document with the most code points stays, then the one with the smallest doc_id.
    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Null texts count as empty, and all empty texts are equal. Rows that repeat a doc_id
    are counted one by one; all rows with the doc_id that stays are marked as kept. A null
    doc_id comes after all others. An empty table gives an empty one.
    """
    digests = staged(text_digests(docs), "digests")
    runs = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               math.ceil(digests.count() / rows_per_run))
    groups = merge_runs(digests, runs, fan_in).where("group_size > 1")
    # Only texts with copies are looked up. Spark splits the rows of a very common text.
    return (
        digests.join(groups, ["digest", "bare_bytes"], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"))
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that :func:`find_duplicates` keeps, with all their columns. Rows that
    repeat a doc_id leave one row."""
    found = staged(find_duplicates(docs), "duplicates")
    repeated = found.where("kept and group_size > 1").groupBy("doc_id").count().where("count > 1")
    return without_documents(docs, found.where("not kept"), repeated)


def find_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole ``documents`` table."""
    return find_duplicates(read_table(spark, data_dir, "documents"))
