"""Finding collocations: phrases whose words stand together far more often than by chance.

Frequent phrases are found by partitioning. The corpus is cut into shards, each small enough for
one task. A phrase that reaches the wanted count must, in at least one shard, reach the part of
it that falls to the shard's share of all words. So each shard is mined completely at that lower
support, the phrases found anywhere are united, and only they are counted exactly everywhere.

Two rounds keep this cheap when there are so many shards that the lower support is one. The
first round finds words and pairs. The second one mines longer phrases only where every pair in
them is frequent. The counts that shards report with their finds also bound each phrase's total
from above, which leaves out most phrases that are frequent in few shards only.

Most frequent phrases stand in most shards. So shards send their counts as packed hashes and
numbers, and only phrases that proved frequent are spelt out, each by one shard that holds it.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tweetlens.llm.arrays import join_texts, mix, pack_integers, unpack_integers, word_hashes
from tweetlens.llm.tables import has_bit, key_bits, limit_batches, staged
from tweetlens.session import read_table

LEAST_COUNT = 100
LONGEST = 5
KEPT_PER_LANGUAGE = 2000
WORDS_PER_SHARD = 4_000_000
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(_ENDS))
_U = np.uint64


def _shard_batches(words_per_shard: int):
    """Rows of one language's words: the distinct ones, and their order with 0 between pieces."""

    def rows(shard: dict) -> pa.RecordBatch:
        parts = []
        for lang, (vocabulary, words) in shard.items():
            numbers = np.frombuffer(words, np.uint32)
            counts = np.bincount(numbers, minlength=len(vocabulary) + 1)[1:]
            parts.append((lang, int(counts.sum()), list(vocabulary), counts, len(numbers), pack_integers(numbers, 4)))
        kinds = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), kinds)],
                                          names=["lang", "size", "vocabulary", "counts", "length", "words"])

    def new_language() -> tuple[dict, array]:
        vocabulary = defaultdict()
        vocabulary.default_factory = lambda: len(vocabulary) + 1
        return vocabulary, array("I", [0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = defaultdict(new_language), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                vocabulary, words = shard[lang]
                before = len(words)
                for piece in text.as_py().translate(_FOLD).split(b"\n"):
                    if found := piece.split():
                        words.extend(map(vocabulary.__getitem__, found))
                        words.append(0)
                size += len(words) - before
                if size >= words_per_shard:
                    yield rows(shard)
                    shard, size = defaultdict(new_language), 0
        if shard:
            yield rows(shard)

    return run


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit map in which each ``key`` sets two bits, one by each half, so that :func:`passes`
    lets hardly any other key through."""
    return key_bits(keys.select(F.explode(F.array("key", F.shiftrightunsigned("key", 32)))))


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` have both bits set in a map of :func:`key_filter`."""
    return has_bit(bits, keys) & has_bit(bits, keys >> _U(32))


class _Shard:
    """One shard's words, and the places and keys of its phrases of growing length."""

    def __init__(self, row: dict):
        self.vocabulary = [w.encode() for w in row["vocabulary"]]
        self.words = unpack_integers(row["words"], row["length"], 4).astype(np.int64)
        salt = _U(zlib.crc32(row["lang"].encode()))
        self.hashes = np.append(_U(0), mix(word_hashes(*join_texts(self.vocabulary))[0] + salt))

    def phrases(self, longest: int, pairs: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, places, keys) of all phrases; with ``pairs``, only of those whose pairs
        pass that filter."""
        places = np.flatnonzero(self.words)
        keys = self.hashes[self.words[places]]
        yield 1, places, keys
        for length in range(2, longest + 1):
            # A phrase goes on where the phrase one word further on has the same length.
            follows = np.flatnonzero(np.diff(places) == 1)
            keys = mix(keys[follows] * _U(0xD1342543DE82EF95) + self.hashes[self.words[places[follows] + length - 1]])
            places = places[follows]
            if length == 2 and pairs is not None:
                known = passes(pairs, keys)
                places, keys = places[known], keys[known]
            yield length, places, keys

    def distinct(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``places`` each phrase of one length comes first, and how often it occurs there."""
        codes = np.zeros(len(places), np.int64)
        for k in range(length - 1):
            _, codes = np.unique(codes << 32 | self.words[places + k], return_inverse=True)
        _, first, counts = np.unique(codes << 32 | self.words[places + length - 1], return_index=True, return_counts=True)
        return first, counts

    def checks(self, places: np.ndarray, length: int) -> np.ndarray:
        """A second hash, of 32 bits, that tells phrases apart should their keys be equal."""
        out = np.full(len(places), length, np.uint64)
        for k in range(length):
            out = mix((out + self.hashes[self.words[places + k]]) * _U(0xDA942042E4DD58B5))
        return out >> _U(32)

    def spelt(self, places: np.ndarray, length: int) -> list[str]:
        return [b" ".join([self.vocabulary[w - 1] for w in self.words[p:p + length]]).decode() for p in places.tolist()]


def _dealt(buckets: int, common: int, keys: np.ndarray, *others: tuple[np.ndarray, int]) -> list[tuple]:
    """Sorted keys, and numbers of some bytes each that belong to them, packed by even ranges of
    the keys: the range, ``common``, how many keys, the keys and the other numbers."""
    limits = np.array([-(-(k << 64) // buckets) for k in range(buckets)], np.uint64)
    cuts = np.append(np.searchsorted(keys, limits), len(keys))
    return [(k, common, int(b - a), pack_integers(np.diff(keys[a:b], prepend=_U(0))), *[pack_integers(x[a:b], w) for x, w in others])
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def _united(rows: list[dict], name: str, width: int = 8) -> np.ndarray:
    """One kind of numbers of all packed rows."""
    return np.concatenate([unpack_integers(r[name], r["size"], width) for r in rows])


def _united_keys(rows: list[dict]) -> np.ndarray:
    return np.concatenate([np.cumsum(unpack_integers(r["keys"], r["size"]), dtype=np.uint64) for r in rows])


def _mine(lengths: range, pairs, buckets: int):
    """Keys of the phrases that a shard alone makes candidates, each with what its count there
    exceeds the most that an unnamed phrase could have. Keys are dealt to even ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                named = []
                for length, _, keys in _Shard(row).phrases(lengths[-1], pairs and pairs.value):
                    if length in lengths:
                        keys, counts = np.unique(keys, return_counts=True)
                        found = counts >= row["support"]
                        named.append((keys[found], (counts[found] - row["support"] + 1).astype(np.uint64)))
                keys, over = (np.concatenate(part) for part in zip(*named))
                order = np.argsort(keys)
                if parts := _dealt(buckets, row["missed"], keys[order], (over[order], 8)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.int64()] * 2, *[pa.binary()] * 2))],
                        names=["bucket", "missed", "size", "keys", "over"])

    return run


def _unite(least_count: int):
    """The keys of one range that may reach ``least_count`` over all shards."""

    def run(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        keys, over = _united_keys(rows), _united(rows, "over")
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        missed = np.repeat([r["missed"] for r in rows], [r["size"] for r in rows])[first]
        return pa.table({"key": keys[np.bincount(which, weights=over) + missed >= least_count].view(np.int64)})

    return run


def _marks(keys: np.ndarray, shard) -> np.ndarray:
    """A key for each pair of a phrase's key and a shard."""
    return mix(keys ^ mix(np.atleast_1d(shard).astype(np.uint64) + _U(1)))


def _count(lengths: range, pairs, candidates, buckets: int):
    """Keys of the candidates that a shard holds, with their second hashes and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, held = _Shard(row), []
                for length, places, keys in shard.phrases(lengths[-1], pairs and pairs.value):
                    if length in lengths:
                        known = passes(candidates.value, keys)
                        places, keys = places[known], keys[known]
                        first, counts = shard.distinct(places, length)
                        held.append((keys[first], shard.checks(places[first], length), counts.astype(np.uint64)))
                keys, checks, counts = (np.concatenate(part) for part in zip(*held))
                order = np.argsort(keys)
                if parts := _dealt(buckets, row["shard"], keys[order], (checks[order], 4), (counts[order], 8)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), *[pa.int64()] * 2, *[pa.binary()] * 3))],
                        names=["bucket", "shard", "size", "keys", "checks", "counts"])

    return run


def _add_up(least_count: int):
    """The phrases of one range of keys that reach ``least_count`` over all shards, each with the
    mark of one shard that holds it."""

    def run(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        keys, checks, counts = _united_keys(rows), _united(rows, "checks", 4), _united(rows, "counts")
        order = np.lexsort((checks, keys))
        keys, checks = keys[order], checks[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(keys) != 0) | (np.diff(checks) != 0)])
        totals, holders = np.add.reduceat(counts[order], starts), np.diff(np.r_[starts, len(keys)])
        enough = totals >= least_count
        starts, totals, holders = starts[enough], totals[enough], holders[enough]
        # Any holder will do; the choice by key spreads the spelling over all shards.
        chosen = order[starts + (keys[starts] % holders.astype(np.uint64)).astype(np.int64)]
        shards = np.repeat([r["shard"] for r in rows], [r["size"] for r in rows])[chosen]
        return pa.table({"key": keys[starts].view(np.int64), "check": checks[starts].view(np.int64),
                         "count": totals.astype(np.int64), "mark": _marks(keys[starts], shards).view(np.int64)})

    return run


def _spell(longest: int, pairs, marks):
    """Spell out the phrases whose marks name this shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = _Shard(row)
                for length, places, keys in shard.phrases(longest, pairs.value):
                    own = passes(marks.value, _marks(keys, row["shard"]))
                    places, keys = places[own], keys[own]
                    first, _ = shard.distinct(places, length)
                    places, keys = places[first], keys[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(shard.checks(places, length).view(np.int64)),
                         pa.array([row["lang"]] * len(places), pa.string()), pa.array(shard.spelt(places, length), pa.string()),
                         pa.array([length] * len(places), pa.int32())],
                        names=["key", "check", "lang", "phrase", "length"])

    return run


def frequent_phrases(docs: DataFrame, lang: Column, least_count: int = LEAST_COUNT, longest: int = LONGEST,
                     words_per_shard: int = WORDS_PER_SHARD) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least_count`` times in their
    language: lang, phrase (words joined by spaces), length, count, and n, the language's words."""
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.coalesce(lang.cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    shards = staged(texts.mapInArrow(
        _shard_batches(words_per_shard),
        "lang string, size bigint, vocabulary array<string>, counts array<bigint>, length bigint, words binary",
    ).withColumn("shard", F.monotonically_increasing_id()), "shards")
    totals = staged(shards.groupBy("lang").agg(F.sum("size").alias("n")).where("n > 0"), "totals")
    support = F.greatest(F.ceil(F.lit(least_count) * F.col("size") / F.col("n")), F.lit(1))
    # What all shards together may hold of a phrase that none of them names.
    shares = staged(shards.join(totals, "lang").groupBy("lang", "n").agg(F.sum(support - 1).alias("missed")), "shares")
    mined = shards.join(shares, "lang").select(
        "shard", "lang", "vocabulary", "length", "words", "missed", support.alias("support"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                  (totals.agg(F.sum("n")).first()[0] or 0) // words_per_shard)

    def shared(keys: DataFrame):
        return spark.sparkContext.broadcast(key_filter(keys))

    def found(lengths: range, pairs) -> DataFrame:
        candidates = shared(staged(
            mined.mapInArrow(_mine(lengths, pairs, buckets), "bucket int, missed bigint, size bigint, keys binary, over binary")
            .groupBy("bucket").applyInArrow(_unite(least_count), "key bigint"), "candidates"))
        return staged(
            mined.mapInArrow(_count(lengths, pairs, candidates, buckets),
                             "bucket int, shard bigint, size bigint, keys binary, checks binary, counts binary")
            .groupBy("bucket").applyInArrow(_add_up(least_count), "key bigint, check bigint, count bigint, mark bigint"), "counts")

    counted = found(range(1, 3), None)
    pairs = shared(counted.select("key"))
    if longest > 2:
        counted = counted.unionByName(found(range(3, longest + 1), pairs))
    marks = shared(counted.select(F.col("mark").alias("key")))
    # A mark may let a second shard spell the same phrase.
    spelt = mined.mapInArrow(_spell(longest, pairs, marks), "key bigint, check bigint, lang string, phrase string, length int").distinct()
    return spelt.join(counted, ["key", "check"]).join(totals, "lang").select("lang", "phrase", "length", "count", "n")


def collocations(docs: DataFrame, lang: Column, least_count: int = LEAST_COUNT, longest: int = LONGEST,
                 kept: int = KEPT_PER_LANGUAGE, words_per_shard: int = WORDS_PER_SHARD) -> DataFrame:
    """The ``kept`` strongest phrases of two to ``longest`` words in each language.

    Reads ``text`` and what ``lang`` needs; other columns may have any name. A-Z are
    lower-cased; white space other than line ends parts words, and ``.,;:!?`` and line ends
    part pieces, which phrases do not cross. Cutting a phrase of count a in two parts of counts
    l and r gives floor(1000 * a * n / (l * r)), with n the words of the language; the cut with
    the lowest score counts, then the earliest. Phrases that always stand in the same longer
    one are left out. Returns lang, rank, phrase, a, l, r, n and score.

    Null texts count as empty, a null language as ``und``. Repeated rows count one by one. An
    empty table, or one without frequent phrases, gives an empty one.
    """
    all_phrases = staged(frequent_phrases(docs, lang, least_count, longest, words_per_shard)
                         .withColumn("words", F.split("phrase", " ")), "counted")
    candidates = all_phrases.where("length > 1")

    def some(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    one = F.lit(1)
    # A part one word shorter with the same count has no life of its own. What holds for longer
    # phrases follows, as counts never rise with length.
    inner = candidates.where("length > 2").select("lang", "count", F.explode(F.array(
        some(one, F.col("length") - 1), some(F.lit(2), F.col("length") - 1))).alias("phrase")).distinct()
    cuts = candidates.join(inner, ["lang", "phrase", "count"], "left_anti").select(
        "lang", "phrase", "length", "words", F.col("count").alias("a"), "n", F.explode(F.sequence(one, F.col("length") - 1)).alias("cut"))
    parts = all_phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    scored = (
        cuts.withColumn("first", some(one, F.col("cut"))).withColumn("rest", some(F.col("cut") + 1, F.col("length") - F.col("cut")))
        .join(parts.select("lang", F.col("part").alias("first"), F.col("part_count").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("part").alias("rest"), F.col("part_count").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(19)) * cast(n as decimal(15)) * 1000) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= kept).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return collocations(docs, docs["lang"])
