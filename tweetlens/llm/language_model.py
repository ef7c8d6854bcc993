"""Scoring texts with an n-gram language model, run as a weighted backoff automaton.

The model is as large as the corpus makes it, so no task holds it whole:

1. Texts are written once as chunks of word hashes.
2. Every chunk asks for the training counts of the n-grams in it. Requests are dealt out by
   n-gram, summed over all chunks, and answered with the corpus-wide counts.
3. From the answers each chunk builds the part of the automaton that its texts can reach. A
   state is a seen history; its arcs carry the smoothed log-probabilities of the words seen
   after it. Any other word follows the state's failure arc, at a cost, to the next shorter
   history. Each text is then read once from left to right.

Smoothing gives every history ``PRIOR`` extra observations, spread as the next shorter
history predicts; without history, every known word and one unknown word have one extra
observation. So the probabilities of all words after a history sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tweetlens.llm.arrays import mix, pack_integers, row_blocks, text_bytes, unpack_integers, word_hashes
from tweetlens.llm.tables import staged
from tweetlens.session import read_table

ORDER = 2
PRIOR = 16.0
NGRAMS_PER_BUCKET = 4_000_000
_CHUNK_BYTES = 8 << 20
_PASS_TOKENS = 400_000
_END = np.uint64(0x5851F42D4C957F2D)
_U = np.uint64


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of whole texts: their ids, roles, lengths, and all their tokens."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in row_blocks(offsets, _CHUNK_BYTES):
            words, bounds = word_hashes(data, offsets[first:last + 1])
            vocabulary, tokens = np.unique(np.insert(words, bounds[1:], _END), return_inverse=True)
            rows = slice(first, last)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([batch.column("doc_id")[rows].to_pylist()], pa.list_(pa.int64())),
                 pa.array([batch.column("learn")[rows].to_pylist()], pa.list_(pa.bool_())),
                 pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
                 pa.array([vocabulary.tobytes()]), pa.array([pack_integers(tokens, 4)])],
                names=["chunk", "doc_ids", "learn", "sizes", "vocabulary", "tokens"])
            number += 1


class _Chunk:
    """The texts of a chunk row and their n-grams."""

    def __init__(self, row: dict, order: int):
        self.sizes = np.array(row["sizes"], np.int64)
        self.tokens = np.frombuffer(row["vocabulary"], np.uint64)[
            unpack_integers(row["tokens"], int(self.sizes.sum()), 4).astype(np.int64)]
        self.learn = np.repeat(np.array(row["learn"], bool), self.sizes)
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        # For n-grams of each length: distinct hashes, where each ends, and which one ends at a
        # token (-1 where the text has not enough words yet).
        self.distinct, self.at = [], []
        grams = self.tokens
        for k in range(order):
            if k:
                grams = np.concatenate((grams[:1], mix(grams[:-1] * _U(0xD1342543DE82EF95) + self.tokens[1:])))
            whole = place >= k
            distinct, which = np.unique(grams[whole], return_inverse=True)
            at = np.full(len(grams), -1)
            at[whole] = which
            self.distinct.append(distinct)
            self.at.append(at)


def _buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted 64-bit keys pass from one of ``buckets`` even ranges to the next."""
    limits = np.array([-(-(k << 64) // buckets) for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, limits), len(keys))


def _request_batches(order: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row, order)
                for k, (keys, at) in enumerate(zip(chunk.distinct, chunk.at), 1):
                    counts = np.bincount(at[chunk.learn & (at >= 0)], minlength=len(keys))
                    # Longer n-grams are told apart by 5 bytes within their bucket.
                    short = (keys * _U(buckets)) >> _U(24) if k > 1 else keys
                    cuts = _buckets_of(keys, buckets)
                    parts = [(k * buckets + b, row["chunk"], int(y - x),
                              pack_integers(np.diff(short[x:y], prepend=_U(0)), 5 if k > 1 else 8), pack_integers(counts[x:y], 4))
                             for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if x < y]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*parts) if parts else [[]] * 5, (pa.int32(), *[pa.int64()] * 2, *[pa.binary()] * 2))],
                        names=["bucket", "chunk", "size", "keys", "counts"])

    return run


def _answer(buckets: int):
    """Sum a bucket's counts over all chunks; answer each in the order it asked."""

    def run(requests: pa.Table) -> pa.Table:
        rows = requests.to_pylist()
        bucket = rows[0]["bucket"]
        width = 8 if bucket < 2 * buckets else 5
        keys = np.concatenate([np.cumsum(unpack_integers(r["keys"], r["size"], width), dtype=np.uint64) for r in rows])
        counts = np.concatenate([unpack_integers(r["counts"], r["size"], 4) for r in rows])
        distinct, which = np.unique(keys, return_inverse=True)
        totals = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
        answers = np.split(totals[which], np.cumsum([r["size"] for r in rows])[:-1])
        return pa.table({
            "bucket": pa.array([bucket] * (len(rows) + 1), pa.int32()),
            "chunk": pa.array([r["chunk"] for r in rows] + [-1], pa.int64()),
            "size": pa.array([r["size"] for r in rows] + [int((totals > 0).sum())], pa.int64()),
            "total": pa.array([0] * len(rows) + [int(totals.sum())], pa.int64()),
            "totals": pa.array([pack_integers(a) for a in answers] + [None], pa.binary()),
        })

    return run


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams that end at the given tokens.

    ``at[k]`` tells which (k + 1)-gram ends at each token, ``counts[k]`` their training counts.
    """

    def __init__(self, at: list[np.ndarray], counts: list[np.ndarray], base: np.ndarray, prior: float):
        self.words = at[0]
        n = len(at)
        # Place -1, for tokens that end no such n-gram, reads the zero at the end.
        seen = [np.append(c, 0)[a] for a, c in zip(at, counts)]
        # State 0 has no history. The state after a token is its longest seen history.
        first = np.cumsum([1] + [len(c) for c in counts[:n - 1]])
        state = np.zeros(len(self.words), np.int64)
        for k in range(n - 1):
            state = np.where(seen[k] > 0, at[k] + first[k], state)
        width = int(self.words.max(initial=0)) + 1
        self.width = width
        self.fail = {0: (0.0, 0)}
        chance = base[self.words]
        unique, where = np.unique(self.words, return_index=True)
        self.arcs = dict(zip(unique.tolist(), zip(np.log10(chance[where]).tolist(), (
            np.where(seen[0] > 0, at[0] + 1, 0) if n > 1 else state)[where].tolist())))
        for k in range(1, n):
            history = np.concatenate(([-1], at[k - 1][:-1]))
            known = np.concatenate(([0], seen[k - 1][:-1]))
            after = at[k] >= 0
            chance = np.where(after, (seen[k] + prior * chance) / (known + prior), chance)
            unique, where = np.unique(np.where(after & (seen[k] > 0), at[k], -1), return_index=True)
            where = where[unique >= 0]
            source = history[where] + first[k - 1]
            target = (at[k] + first[k] if k < n - 1 else at[k - 1] + first[k - 1])[where]
            self.arcs.update(zip((source * width + self.words[where]).tolist(),
                                 zip(np.log10(chance[where]).tolist(), target.tolist())))
            unique, where = np.unique(np.where(seen[k - 1] > 0, at[k - 1], -1), return_index=True)
            where = where[unique >= 0]
            shorter = at[k - 2][where] + first[k - 2] if k > 1 else np.zeros(len(where), np.int64)
            cost = np.log10(prior / (seen[k - 1][where] + prior))
            self.fail.update(zip((at[k - 1][where] + first[k - 1]).tolist(), zip(cost.tolist(), shorter.tolist())))

    def score(self, words: list[int]) -> float:
        """Log10-probability of one text, read from left to right."""
        arcs, fail, width, state, total = self.arcs, self.fail, self.width, 0, 0.0
        for word in words:
            while (arc := arcs.get(state * width + word)) is None:
                cost, state = fail[state]
                total += cost
            total += arc[0]
            state = arc[1]
        return total


def _score_chunk(order: int, buckets: int, prior: float, tokens_in_all: int, distinct_in_all: int):
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk = _Chunk(row, order)
        given = sorted(answers.to_pylist(), key=lambda a: a["bucket"])
        counts = [np.concatenate([unpack_integers(a["totals"], a["size"]) for a in given if a["bucket"] // buckets == k]
                                 or [np.zeros(0, np.uint64)]).astype(np.int64) for k in range(1, order + 1)]
        base = (counts[0] + 1) / (tokens_in_all + distinct_in_all + 1)
        ends = np.cumsum(chunk.sizes)
        starts = ends - chunk.sizes
        logs = np.concatenate(([0.0], np.cumsum(np.log10(base)[chunk.at[0]])))
        known = np.concatenate(([0], np.cumsum(counts[0][chunk.at[0]] > 0)))
        scores = []
        for first, last in row_blocks(np.append(0, ends), _PASS_TOKENS):
            part = slice(starts[first], ends[last - 1])
            automaton = BackoffAutomaton([a[part] for a in chunk.at], counts, base, prior)
            words = automaton.words.tolist()
            scores += [automaton.score(words[a - part.start:b - part.start]) for a, b in zip(starts[first:last], ends[first:last])]
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array([not x for x in row["learn"]]),
            "n_tokens": chunk.sizes, "n_known": (known[ends] - known[starts]).astype(np.int64),
            "train_tokens": np.full(len(ends), tokens_in_all, np.int64),
            "base_score": logs[ends] - logs[starts], "score": np.array(scores, np.float64),
        })

    return run


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, prior: float = PRIOR,
                ngrams_per_bucket: int = NGRAMS_PER_BUCKET) -> DataFrame:
    """Log10-probability of every document under a model of those for which ``learn`` is true.

    Reads ``doc_id``, ``text`` and what ``learn`` needs; other columns may have any name.
    Tokens are the words, A-Z lower-cased, and one end mark per text. Returns doc_id,
    held_out (not learnt from), n_tokens, n_known (tokens that occur in the training texts),
    train_tokens (of all training texts), base_score (without histories) and score.

    Null and empty texts consist of the end mark. A null ``learn`` counts as true. Repeated
    rows are learnt and scored one by one. Without training texts, every token has
    probability one. An empty table gives an empty one.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce(learn, F.lit(True)).alias("learn"),
                        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    chunks = staged(texts.mapInArrow(
        _chunk_batches, "chunk bigint, doc_ids array<bigint>, learn array<boolean>, sizes array<bigint>, "
                        "vocabulary binary, tokens binary"), "chunks")
    total = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // ngrams_per_bucket + 1)
    answers = staged(
        chunks.mapInArrow(_request_batches(order, buckets),
                          "bucket int, chunk bigint, size bigint, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(
            _answer(buckets), "bucket int, chunk bigint, size bigint, total bigint, totals binary"), "answers")
    seen = answers.where((F.col("chunk") < 0) & (F.col("bucket") < 2 * buckets)).agg(F.sum("total"), F.sum("size")).first()
    return chunks.groupBy("chunk").cogroup(answers.where("chunk >= 0").groupBy("chunk")).applyInArrow(
        _score_chunk(order, buckets, prior, seen[0] or 0, seen[1] or 0),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``; one in seven, chosen by a checksum of its doc_id, is held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 != 2)
