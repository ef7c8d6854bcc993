"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. The high bits of the hash choose one of ``BINS``
bins, and each bin keeps its smallest hash. An empty bin borrows from the first filled bin
in a random order of its own (optimal densification), so that two fingerprints agree in
every bin with the probability of the sets' Jaccard similarity. Only ``BITS`` low-order
bits per bin are stored; the chance agreement this causes is taken out of the estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetlens.llm.arrays import join_texts, mix, shingle_sets, text_bytes
from tweetlens.llm.tables import texts_as_bytes
from tweetlens.session import read_table

BINS = 512
BITS = 4
_CHUNK_BYTES = 4 << 20
_FEW = 32

_rng = np.random.default_rng(20)
_ORDERS = np.argsort(_rng.random((BINS, BINS)), axis=1).astype(np.int16)
_RANKS = np.argsort(_ORDERS, axis=1).astype(np.int16)
_SALTS = _rng.integers(1, 1 << 63, BINS, dtype=np.uint64)


def fingerprint(shingles: np.ndarray) -> bytes:
    """The packed fingerprint of a sorted array of shingle hashes; empty for an empty set."""
    if not len(shingles):
        return b""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    source = np.full(BINS, -1)
    source[filled] = first
    empty = np.flatnonzero(source < 0)
    if len(filled) <= _FEW:
        source[empty] = first[_RANKS[empty][:, filled].argmin(axis=1)]
    else:
        own, attempt = source.copy(), 0
        while len(empty):
            source[empty] = own[_ORDERS[empty, attempt]]
            empty = empty[source[empty] < 0]
            attempt += 1
    codes = (mix(shingles[source] ^ _SALTS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (codes[0::2] << BITS | codes[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of the texts behind two fingerprints, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    if not a or not b:
        return float(a == b)
    differing = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    equal = np.count_nonzero(differing >> BITS == 0) + np.count_nonzero(differing & ((1 << BITS) - 1) == 0)
    chance = 0.5 ** BITS
    return float(min(1.0, max(0.0, (equal / BINS - chance) / (1 - chance))))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([fingerprint(s) for s in shingle_sets(data, offsets)], pa.binary())],
            names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and packed ``fingerprint`` of every document's whole text.

    Null texts count as empty and have an empty fingerprint. Equal texts have equal ones.
    """
    return texts_as_bytes(docs).mapInArrow(_fingerprint_batches, "doc_id bigint, fingerprint binary")


def _range_starts(docs: DataFrame, ranges: int) -> list[int]:
    """Sorted doc_ids, the smallest included, that cut the documents into even ranges."""
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    row = docs.agg(F.min("doc_id").alias("least"),
                   F.percentile_approx("doc_id", shares, 100 * ranges).alias("cuts")).first()
    return sorted({row["least"], *row["cuts"]}) if row["least"] is not None else []


def _with_successors(docs: DataFrame) -> DataFrame:
    """Range-partition (doc_id, text) by doc_id so that each document's successor is in the
    same partition: the first document of every range is also sent, compressed and marked as
    a guest, to the range before it, and that of the first range to the last."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = np.array(_range_starts(docs, ranges), np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            home = np.searchsorted(starts, ids, "right") - 1
            packed = pa.array([pa.compress(t.as_py(), "zstd", asbytes=True) for t in batch.column("text")],
                              pa.binary())
            sizes = pa.array(np.diff(text_bytes(batch.column("text"))[1]))
            guests = np.flatnonzero(starts[home] == ids)
            for rows, where, guest in ((np.arange(len(ids)), home, False),
                                       (guests, (home[guests] - 1) % len(starts), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where, pa.int32()), pa.array(np.full(len(rows), guest)),
                     pa.array(ids[rows], pa.int64()), sizes.take(pa.array(rows)), packed.take(pa.array(rows))],
                    names=["range", "guest", "doc_id", "size", "packed"])

    routed = docs.mapInArrow(route, "range int, guest boolean, doc_id bigint, size bigint, packed binary")
    return (routed.repartitionById(max(1, len(starts)), "range")
            .sortWithinPartitions("guest", "doc_id", "packed").select("guest", "doc_id", "size", "packed"))


def _compare(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """Rows for all documents but the last, which only serves as the successor."""
    plain = [t.decode("utf-8", "replace") for t in texts]
    halves = [len(t) // 2 for t in plain]
    edited = [(t[:len(t) - half] + after[:half]).encode()
              for t, half, after in zip(plain, halves, plain[1:])]
    own = [fingerprint(s) for s in shingle_sets(*join_texts(texts))]
    changed = [fingerprint(s) for s in shingle_sets(*join_texts(edited))]
    n = len(edited)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[:n], pa.int64()), pa.array([len(t) for t in plain[:n]], pa.int64()),
         pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
         pa.array([f.hex() for f in own[:n]]), pa.array([f.hex() for f in changed]),
         pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
         pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64())],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
               "near_edited", "near_next"])


def _compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    texts: list[bytes] = []
    size, done = 0, False
    for batch in batches:
        for row in [] if done else batch.to_pylist():
            ids.append(row["doc_id"])
            texts.append(pa.decompress(row["packed"], row["size"], "zstd", asbytes=True))
            size += row["size"]
            if row["guest"]:
                yield _compare(ids, texts)
                done = True
                break
            if size > _CHUNK_BYTES and len(ids) > 1:
                yield _compare(ids, texts)
                ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell a half-overwritten text from the original.

    Every text is compared with an edited form, in which the last floor(n_chars / 2) code
    points are replaced by as many (or all) from the start of the next document in doc_id
    order, and with that next document; the last document is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex),
    near_edited and near_next (estimated similarities).

    Null texts count as empty. Rows without doc_id take no part. Rows that repeat a doc_id
    follow one another. A lone document is its own successor; an empty table gives an
    empty one.
    """
    rows = texts_as_bytes(docs).where("doc_id is not null")
    return _with_successors(rows).mapInArrow(
        _compare_partition,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def edit_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and how they react to an edit of half the text."""
    return edit_sensitivity(read_table(spark, data_dir, "documents"))
