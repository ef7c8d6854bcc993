"""Mining hard negatives: rows of another class that look almost as near as the positives.

Vectors are compared by the inner product of their components as integers, so scores are exact
and do not depend on how rows are dealt out.

Comparing all anchors with all rows is spared by summaries. Each vector is cut into segments,
and each segment's mean and deviation are stored. In one segment of two vectors, the product of
the means plus or minus the product of the deviations, times the segment's width, bounds the
inner product from above and below. Pairs whose bounds cannot meet what is sought are left
out; for the others the segments are cut finer, and the last ones are scored exactly.

The work is done in cells: a block of rows meets a group of anchors. Each cell keeps the few
best rows per anchor, and these are ranked across cells. The first pass finds positives, the
second one negatives whose scores lie in the window below each positive's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tweetlens.llm.tables import staged

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256
SEGMENTS = (1, 4, 16)
ROWS_PER_BLOCK = 200_000
ANCHORS_PER_GROUP = 200_000
_ANCHORS_AT_A_TIME = 512
_ROWS_AT_A_TIME = 4096
_NOTHING = -(1 << 62)


class Vectors:
    """Ids, labels, integer vectors and their segment summaries, in order of id."""

    def __init__(self, rows: pa.Table, scale: int, width: int):
        rows = rows.sort_by("vec_id").combine_chunks()
        vectors = rows["vector"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.float64()))
        sizes = np.asarray(vectors.value_lengths(), np.int64)
        wide = -(-max(width, 1) // SEGMENTS[-1]) * SEGMENTS[-1]
        self.exact = np.zeros((len(sizes), wide), np.float64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.exact[owner, place] = np.floor(scale * np.asarray(vectors.flatten(), np.float64))
        self.ids = np.asarray(rows["vec_id"], np.int64)
        self.labels = np.asarray(rows["label"], np.int64)
        self.largest = float(np.sqrt((self.exact ** 2).sum(1).max(initial=0)))
        self.summaries = []
        for segments in SEGMENTS:
            parts = self.exact.reshape(len(sizes), segments, -1)
            root = np.sqrt(parts.shape[2])
            self.summaries.append(((root * parts.mean(2)).astype(np.float32), (root * parts.std(2)).astype(np.float32)))

    def part(self, which) -> Vectors:
        """The rows at the given places."""
        new = object.__new__(Vectors)
        new.exact, new.ids, new.labels, new.largest = self.exact[which], self.ids[which], self.labels[which], self.largest
        new.summaries = [(mean[which], deviation[which]) for mean, deviation in self.summaries]
        return new

    def in_numbers_for(self, other: Vectors) -> None:
        """Take the fastest numbers that hold every sum of products with ``other`` exactly."""
        largest = self.largest * other.largest
        if largest >= 1 << 62:
            raise OverflowError("inner products must fit into 64 bits")
        kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        self.exact, other.exact = self.exact.astype(kind), other.exact.astype(kind)


class Best:
    """For each request, its ``k`` best rows so far with scores from ``floor`` to ``ceiling``.

    Request r belongs to the anchor at place ``anchor[r]``; requests are in order of anchors.
    """

    def __init__(self, anchor: np.ndarray, ceiling: np.ndarray, floor: np.ndarray, k: int):
        self.anchor, self.ceiling, self.floor, self.k = anchor, ceiling, floor, k
        self.scores = np.full((len(anchor), k), _NOTHING)
        self.ids = np.full((len(anchor), k), -1)
        self.first = np.flatnonzero(np.diff(anchor, prepend=-1))

    def sought(self) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that can still change an anchor's requests."""
        return (np.minimum.reduceat(np.maximum(self.floor, self.scores[:, -1]), self.first),
                np.maximum.reduceat(self.ceiling, self.first))

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in scored pairs."""
        if not len(scores):
            return
        levels = np.unique(np.concatenate((scores, self.ceiling)))
        # One number orders pairs by anchor, then by falling score.
        order = anchor * len(levels) + len(levels) - 1 - np.searchsorted(levels, scores)
        by_rank = np.lexsort((ids, order))
        order, anchor, ids, scores = order[by_rank], anchor[by_rank], ids[by_rank], scores[by_rank]
        start = np.searchsorted(order, self.anchor * len(levels) + len(levels) - 1 - np.searchsorted(levels, self.ceiling))
        at = start[:, None] + np.arange(self.k)
        inside = at < len(scores)
        at[~inside] = 0
        inside &= (anchor[at] == self.anchor[:, None]) & (scores[at] >= self.floor[:, None])
        scores = np.concatenate((self.scores, np.where(inside, scores[at], _NOTHING)), 1)
        ids = np.concatenate((self.ids, np.where(inside, ids[at], -1)), 1)
        first = np.lexsort((ids, -scores))[:, :self.k]
        self.scores, self.ids = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def _bounds(one: np.ndarray, other: np.ndarray, product) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that the summaries allow, rounding errors included."""
    middle, spread = product(one[0], other[0]), product(one[1], other[1])
    spread += 1 + 1e-5 * (np.abs(middle) + spread)
    return middle - spread, middle + spread


def search(anchors: Vectors, rows: Vectors, best: Best, same_label: bool) -> None:
    """Find what ``best`` asks for among ``rows`` with the anchor's label, or with others."""
    levels, at, step = list(range(len(SEGMENTS))), 0, 256
    while at < len(rows.ids):
        part = rows.part(slice(at, at + step))
        low, high = (limit.astype(anchors.exact.dtype) for limit in best.sought())
        pairs = (anchors.labels[:, None] == part.labels) == same_label
        pairs &= anchors.ids[:, None] != part.ids
        chosen = None
        for level in levels[:]:
            mine, theirs = anchors.summaries[level], part.summaries[level]
            if chosen is None:
                least, most = _bounds(mine, theirs, lambda x, y: x @ y.T)
                open_pairs = pairs & (most >= low[:, None]) & (least <= high[:, None])
                if 4 * np.count_nonzero(open_pairs) > np.count_nonzero(pairs):
                    # A summary too coarse for these vectors: it would not pay for the next rows either.
                    if at:
                        levels.remove(level)
                    continue
                chosen = np.nonzero(open_pairs)
            else:
                a, r = chosen
                least, most = _bounds([x[a] for x in mine], [x[r] for x in theirs], lambda x, y: np.einsum("ij,ij->i", x, y))
                left = (most >= low[a]) & (least <= high[a])
                chosen = a[left], r[left]
        if chosen is None:
            scores = anchors.exact @ part.exact.T
            chosen = a, r = np.nonzero(pairs & (scores >= low[:, None]) & (scores <= high[:, None]))
            scores = scores[a, r]
        else:
            a, r = chosen
            scores = np.einsum("ij,ij->i", anchors.exact[a], part.exact[r])
        best.add(a, part.ids[r], scores.astype(np.int64))
        at, step = at + step, min(2 * step, _ROWS_AT_A_TIME)


def _once(rows: pa.Table) -> pa.Table:
    """One row per vec_id: that with the smallest label, then vector."""
    ids = np.asarray(rows["vec_id"])
    if len(np.unique(ids)) == len(ids):
        return rows
    order = sorted(range(len(ids)), key=lambda i: (ids[i], rows["label"][i].as_py(), rows["vector"][i].as_py()))
    rows = rows.take(order)
    return rows.filter(pa.array(np.diff(ids[order], prepend=ids[order[0]] - 1) != 0))


_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def _cell(scale: int, k: int, least_percent: int, positives_known: bool):
    """Search one block of rows for a group of anchors."""

    def chunks(rows: pa.Table, anchors: pa.Table) -> Iterator[pa.Table]:
        width = max(max((len(v) for v in t["vector"]), default=0) for t in (rows, anchors))
        every, block = Vectors(anchors, scale, width), Vectors(_once(rows), scale, width)
        every.in_numbers_for(block)
        asked = {r["vec_id"]: r["positives"] for r in anchors.select(["vec_id", "positives"]).to_pylist()} if positives_known else None
        # Positives have the anchor's label, so they are sought label by label.
        for label in [None] if positives_known else np.intersect1d(every.labels, block.labels):
            near = block if label is None else block.part(block.labels == label)
            mine = np.arange(len(every.ids)) if label is None else np.flatnonzero(every.labels == label)
            for first in range(0, len(mine), _ANCHORS_AT_A_TIME):
                some = every.part(mine[first:first + _ANCHORS_AT_A_TIME])
                if positives_known:
                    wanted = [(n, p["id"], p["score"]) for n, i in enumerate(some.ids.tolist()) for p in asked[i]]
                    place, positive, ceiling = (np.array(c, np.int64) for c in zip(*wanted))
                    floor = -(-least_percent * ceiling // 100)
                else:
                    place = np.arange(len(some.ids))
                    positive, ceiling, floor = np.full(len(place), -1), np.full(len(place), -_NOTHING), np.full(len(place), _NOTHING)
                best = Best(place, ceiling, floor, k)
                search(some, near, best, not positives_known)
                request, rank = np.nonzero(best.scores > _NOTHING)
                yield pa.table({"anchor_id": some.ids[place[request]], "positive_id": positive[request],
                                "positive_score": ceiling[request], "found_id": best.ids[request, rank],
                                "score": best.scores[request, rank]})

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        empty = pa.table({c.split()[0]: pa.array([], pa.int64()) for c in _FOUND.split(", ")})
        return pa.concat_tables([empty, *chunks(rows, anchors)]) if rows.num_rows and anchors.num_rows else empty

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of what all cells found for a request, with their rank."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE,
                        rows_per_block: int = ROWS_PER_BLOCK, anchors_per_group: int = ANCHORS_PER_GROUP) -> DataFrame:
    """For each anchor and each of its nearest positives, the hardest negatives.

    ``vectors`` has vec_id, label (an integer) and embedding (an array of numbers); other
    columns may have any name. Components count as floor(scale * x). An anchor's positives are
    the ``positives`` other rows of its label with the highest inner product. A positive's
    negatives are the ``negatives`` highest rows of other labels whose score is at most the
    positive's and at least ``least_percent`` of it. Ties go to the smaller vec_id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null vec_id, label or vector, or with a null or non-finite component take no
    part. Of rows with the same vec_id, the one with the smallest label, then vector takes
    part. Missing components of shorter vectors count as zero. Anchors without other rows of
    their label, and positives with negative scores, have no rows; an empty table gives an
    empty one. Scores must fit into 62 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(vectors.select(
        vectors["vec_id"].cast("bigint").alias("vec_id"), vectors["label"].cast("bigint").alias("label"),
        vectors["embedding"].alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite), "vectors")
    total, anchor_count = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(-(-total // rows_per_block), min(spark.sparkContext.defaultParallelism, -(-total // _ROWS_AT_A_TIME)), 1)
    groups = max(-(-anchor_count // anchors_per_group), 1)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    dealt = rows.select("vec_id", "label", "vector", part(blocks).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    anchors = staged(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("vec_id", "row.label", "row.vector"), "anchors")

    def compared(anchors: DataFrame, k: int, positives_known: bool) -> DataFrame:
        everywhere = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part(groups).alias("group"))
        return dealt.groupBy("block", "group").cogroup(everywhere.groupBy("block", "group")).applyInArrow(
            _cell(scale, k, least_percent, positives_known), _FOUND)

    nearest = _ranked(compared(anchors, positives, False), positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))).alias("positives"))
    asking = staged(anchors.join(nearest, "vec_id"), "anchors")
    return _ranked(compared(asking, negatives, True), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
