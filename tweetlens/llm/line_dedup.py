"""Dropping lines that many documents share.

Two Bloom filters find the suspects: a line's hash goes into the first filter when it is seen
in a document, and into the second when the first already holds it. Hashes are dealt out by
ranges, a few bytes each, and every range has its own part of the first filter. Both filters
are sized by what they hold. Only lines in the second filter may occur in several documents,
and only their digests are shuffled, to count their documents exactly and to choose the one that keeps the
line. A false alarm of a filter costs time, never a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetlens.llm.arrays import WHITE_SPACE, mix, pack_integers, unpack_integers
from tweetlens.llm.tables import has_bit, key_bits, maybe_in, staged, texts_as_bytes
from tweetlens.session import read_table

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
DOCUMENTS_PER_RANGE = 500_000


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: stripped of white space, A-Z lower-cased."""
    return line.strip(WHITE_SPACE).lower()


def _line_digests(text: bytes, least_chars: int) -> dict[bytes, None]:
    """128-bit digests of the distinct keys of a text's long lines."""
    found = {}
    for line in text.split(b"\n"):
        if len(line) >= least_chars:
            key = line_key(line)
            if len(key) >= least_chars and len(key.decode("utf-8", "replace")) >= least_chars:
                found[hashlib.blake2b(key, digest_size=16).digest()] = None
    return found


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8")[::2]


def _deal_hashes(least_chars: int, ranges: int):
    """The line hashes of each batch by range. Hashes that several of its documents share come
    twice, and no more often, so a very common line does not fill its range."""
    limits = np.array([-(-(k << 64) // ranges) for k in range(ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(_hashes([d for text in batch.column("text") for d in _line_digests(text.as_py(), least_chars)]),
                                       return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            cuts = np.append(np.searchsorted(hashes, limits), len(hashes))
            parts = [(k, int(b - a), pack_integers(np.diff(hashes[a:b], prepend=np.uint64(0))))
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.int64(), pa.binary()))],
                                                 names=["range", "size", "hashes"])

    return run


class BloomFilter:
    """Sixteen bits per expected hash and two places for each, taken from its two halves."""

    def __init__(self, expected: int):
        self.bits = np.zeros(2 << max(3, expected.bit_length()), np.uint8)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix(np.stack((hashes, hashes + np.uint64(1))))
        return (mixed >> np.uint64(3)) & np.uint64(len(self.bits) - 1), np.left_shift(1, mixed & np.uint64(7)).astype(np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places, masks = self._places(hashes)
        return (self.bits[places] & masks != 0).all(axis=0)

    def put(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.bits, *self._places(hashes))


def _seen_twice(parts: pa.Table) -> pa.Table:
    """The hashes of one range that documents seem to share."""
    sizes = parts["size"].to_pylist()
    once, found = BloomFilter(sum(sizes)), [np.zeros(0, np.uint64)]
    for size, packed in zip(sizes, parts["hashes"]):
        hashes, counts = np.unique(np.cumsum(unpack_integers(packed.as_py(), size), dtype=np.uint64), return_counts=True)
        found.append(hashes[(counts > 1) | once.holds(hashes)])
        once.put(hashes)
    return pa.table({"hash": np.unique(np.concatenate(found)).view(np.int64)})


def _suspects(least_chars: int, twice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = list(_line_digests(text.as_py(), least_chars))
                ids += [doc_id] * len(found)
                digests += found
            if digests:
                chosen = pa.array(np.flatnonzero(has_bit(twice.value, _hashes(digests))))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(chosen), pa.array(digests, pa.binary()).take(chosen)],
                                                 names=["doc_id", "line"])

    return run


def shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                 documents_per_range: int = DOCUMENTS_PER_RANGE) -> DataFrame:
    """The lines each document must drop: doc_id and ``lines``, an array of line digests."""
    spark, texts = docs.sparkSession, texts_as_bytes(docs)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // documents_per_range)
    repeated = staged(
        texts.mapInArrow(_deal_hashes(least_chars, ranges), "range int, size bigint, hashes binary")
        .groupBy("range").applyInArrow(_seen_twice, "hash bigint"), "repeated")
    twice = spark.sparkContext.broadcast(key_bits(repeated))
    suspects = staged(texts.mapInArrow(_suspects(least_chars, twice), "doc_id bigint, line binary"), "suspects")
    confirmed = suspects.groupBy("line").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= least_documents)
    return (suspects.join(confirmed, "line").where("not doc_id <=> keeper")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, drops = [], [], []
        for text, lines in zip(batch.column("text"), batch.column("lines").to_pylist()):
            given = text.as_py().split(b"\n")
            kept = given
            if lines:
                unwanted = set(lines)
                kept = [x for x in given if hashlib.blake2b(line_key(x), digest_size=16).digest() not in unwanted]
            texts.append(b"\n".join(kept))
            totals.append(len(given))
            drops.append(len(given) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
            names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                      documents_per_range: int = DOCUMENTS_PER_RANGE) -> DataFrame:
    """Every document without the long lines that many documents share.

    Lines are equal when they are so without white space at their ends and with A-Z
    lower-cased. Lines of at least ``least_chars`` code points that occur in at least
    ``least_documents`` documents stay only in the document with the largest doc_id that
    holds them, there as often as they occur. Returns doc_id, text, n_lines (before
    dropping) and n_dropped.

    Null and empty texts are one empty line. Rows that repeat a doc_id count as documents of
    their own but keep and lose the same lines. A null doc_id never keeps a shared line
    unless all its holders lack an id. An empty table gives an empty one.
    """
    texts = texts_as_bytes(docs)
    drops = staged(shared_lines(docs, least_chars, least_documents, documents_per_range), "drops")
    # Texts without a shared line, which are most, need no join.
    suspect = maybe_in(texts["doc_id"], drops)
    both = texts.where(~suspect).withColumn("lines", F.lit(None).cast("array<binary>")).union(
        texts.where(suspect).alias("t").join(drops.alias("d"), F.expr("t.doc_id <=> d.doc_id"), "left")
        .select("t.doc_id", "text", "lines"))
    return both.mapInArrow(_drop_lines, "doc_id bigint, text binary, n_lines bigint, n_dropped bigint").select(
        "doc_id", F.col("text").cast("string").alias("text"), "n_lines", "n_dropped")


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is kept."""
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop shared lines from all ``documents``."""
    return line_report(read_table(spark, data_dir, "documents"))
