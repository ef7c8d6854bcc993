"""Exact cosine nearest neighbours between a query table and a labelled corpus.

The search for the best (``top_k``) never forms a cross join. Both sides are cut into hash
blocks; a query block meets a corpus block in one ``cogroup`` cell, keyed by (dimension,
query block, corpus block), where NumPy scores the two blocks as one matrix
product. A cell emits only each query's best candidates, so the shuffle after it carries at
most about k rows per query and corpus block. Rows of like direction are kept together, and
a query is not scored against a group whose angles rule out a better neighbour. A final ``row_number`` ranks those candidates
exactly. Block sizes bound the memory of a cell; the number of blocks grows with
the data, so the work spreads over the cluster.

Where every pair is wanted (``cosine_join``), both sides are written once as packed blocks, and
the blocks are cross joined. Tasks read the blocks they pair from there, so no row is copied
or shuffled for each block that it meets, and pairs leave a task a few at a time.

Cosine similarity is the dot product over the product of the two lengths, in
double precision. Vectors that are null, hold a null, or are all zeros have no
similarity and never pair; vectors of different lengths never pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.llm.tables import limit_batches, staged
from tweetlens.operators.sizing import broadcast_if_small, spread

# Vector components in a block, of queries or of corpus rows, when only the best are kept. A
# cell sends k rows per query, so the fewer blocks the corpus has, the less is shuffled.
BLOCK_VALUES = 8_000_000
# Cells aimed at per core, and the fewest queries worth a block of their own.
CELLS_PER_CORE = 4
MIN_QUERY_ROWS = 4_096
# Block rows of the approximate search, on both sides.
BUCKET_BLOCK_ROWS = 25_000
# Block rows on both sides when every pair is kept: two blocks then have a million pairs.
PAIR_BLOCK_ROWS = 1_000
# Most tasks that the cells of one search are dealt to; a task scores its cells one by one.
MOST_TASKS = 10_000
# Smallest corpus block worth its own cell when blocks are added for parallelism.
MIN_BLOCK_ROWS = 256
# Query and corpus rows scored at once inside a cell: their similarities fit a core's cache.
CHUNK = 2_048
TILE = 128
# Queries whose pairs are all kept that are scored at once.
PAIR_CHUNK = 256
# Pairs whose exact similarity is computed at once.
PAIRS = 1 << 16
# Most directions that a cell's corpus rows are grouped by.
MOST_PIVOTS = 300
# Screening keeps every candidate within a margin of a query's k-th best
# single-precision similarity: a dot product of unit vectors of d dimensions is off
# by at most about d units of 2^-24, and the margin is eight times that and a little more
# for the angles, so the exact ranking on similarities rounded to 9 decimals happens in Spark.
SCREEN_ULPS = 8

_PAIR_SCHEMA = "query_id long, neighbor_id long, row_key long, similarity double, label int"


def valid_vectors(df: DataFrame, vec_col: str) -> DataFrame:
    """Rows whose vector is usable: not null, no null element, not all zeros.

    Adds ``vec`` (array<double>), ``norm`` and ``dim``.
    """
    v = F.col(vec_col).cast("array<double>")
    sq = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        df.withColumn("vec", v)
        .where(F.col("vec").isNotNull() & ~F.exists("vec", lambda x: x.isNull()))
        .withColumn("norm", F.sqrt(sq.alias("sq")))
        .where(F.col("norm") > 0)
        .withColumn("dim", F.size("vec"))
    )


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two array<double> columns of the same length, as a column expression."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, x: s + x * x))
    return F.when((na > 0) & (nb > 0) & (F.size(a) == F.size(b)), dot / (na * nb))


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _cell_function(k: int, order: str):
    """The per-cell scorer.

    Candidates are screened on unit vectors in single precision, which
    halves the memory traffic of the large similarity block; only the candidates
    (about k per query) get their exact double-precision similarity, on which Spark
    ranks. The screening margin is far wider than single-precision error, so no
    true neighbour is lost. The helpers are nested so that the function ships to
    Python workers whole.
    """

    def exact_similarity(qmat, qnorm, cmat, cnorm, rows, cols) -> np.ndarray:
        """Double-precision cosine, clipped to [-1, 1], or distance of the selected pairs."""
        if order == "euclidean":
            return np.sqrt(((qmat[rows] - cmat[cols]) ** 2).sum(axis=1))
        dots = np.einsum("ij,ij->i", qmat[rows], cmat[cols])
        return np.clip(dots / (qnorm[rows] * cnorm[cols]), -1.0, 1.0)

    def best_k(rows, cols, sims, nids, keys):
        """Exact pruning of scored candidates before they leave the cell.

        A candidate more than 1e-9 below its query's k-th best value rounds lower and
        can never rank within k; among candidates with identical values only the k
        smallest ids can. Both cuts keep the final ranking in Spark exact while
        duplicates in the corpus (many rows with one vector) do not flood the shuffle.
        """
        value = {"desc": sims, "abs_asc": -np.abs(sims), "euclidean": -sims}[order]
        perm = np.lexsort((keys[cols], nids[cols], -value, rows))
        rows, cols, value = rows[perm], cols[perm], value[perm]
        starts = np.r_[0, np.nonzero(np.diff(rows))[0] + 1]
        counts = np.diff(np.r_[starts, len(rows)])
        kth = np.full(len(starts), -np.inf)
        full = counts >= k
        kth[full] = value[starts[full] + k - 1]
        first = np.r_[True, (np.diff(rows) != 0) | (np.diff(value) != 0)]
        group_starts = np.nonzero(first)[0]
        group_rank = np.arange(len(rows)) - np.repeat(group_starts, np.diff(np.r_[group_starts, len(rows)]))
        keep = (value >= np.repeat(kth, counts) - 1e-9) & (group_rank < k)
        return perm[keep]

    def closest(units, pivots) -> np.ndarray:
        """The pivot nearest in direction to each unit vector."""
        return np.concatenate([np.argmax(units[i:i + CHUNK] @ pivots.T, axis=1) for i in range(0, len(units), CHUNK)])

    def grouped(units, norms):
        """Pivots, an order of the corpus rows and its tiles: rows about equally far from one pivot.

        Of a tile are told its first and last place, its pivot, and the least and largest angle to
        the pivot and length of its rows.
        """
        rng, n = np.random.default_rng(0), max(1, min(MOST_PIVOTS, len(units) // TILE))
        some = units[rng.choice(len(units), min(len(units), 20 * n), replace=False)]
        pivots = some[:n]
        for _ in range(2):
            sums = np.zeros_like(pivots)
            np.add.at(sums, closest(some, pivots), some)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            pivots = np.where(length > 0, sums / np.where(length > 0, length, 1), pivots)
        own = closest(units, pivots)
        angles = np.arccos(np.clip(np.einsum("ij,ij->i", units, pivots[own]), -1, 1))
        placed = np.lexsort((angles, own))
        own, angles, norms = own[placed], angles[placed], norms[placed]
        ends = np.searchsorted(own, np.arange(n + 1))
        starts = np.concatenate([np.arange(a, b, TILE) for a, b in zip(ends[:-1], ends[1:])])
        stops = np.r_[starts[1:], len(own)]
        short, long = (f.reduceat(norms, starts) for f in (np.minimum, np.maximum))
        return pivots, placed, (starts, stops, own[starts], angles[starts], angles[stops - 1], short, long)

    def bounds(qunit, qlen, pivots, tiles) -> np.ndarray:
        """The best that any row of each tile (rows) can be to each query (columns)."""
        _, _, own, near, far, short, long = tiles
        near, far, short, long = (x.astype(np.float32)[:, None] for x in (near, far, short, long))
        angle = np.arccos(np.clip(pivots @ qunit.T, -1, 1)).astype(np.float32)[own]
        most = np.cos(np.maximum(np.maximum(angle - far, near - angle), 0))
        if order == "abs_asc":
            least = np.cos(np.minimum(angle + far, np.float32(np.pi)))
            return -np.maximum(np.maximum(least, -most), 0)
        if order == "euclidean":
            along = qlen.astype(np.float32) * most
            length = np.clip(along, short, long)
            return 2 * along * length - length ** 2
        return most

    def nearest(qmat, qnorm, cmat, cnorm, cview, longest, pivots, tiles, nids, keys):
        """(rows, columns, similarities) of the candidates of a few queries in the whole block.

        The tiles are screened in single precision, those that promise most first. A query skips
        the tiles that cannot hold anything as good as its k-th best so far.
        """
        slack = (SCREEN_ULPS * cmat.shape[1] + 64) * 2.0 ** -24
        if order == "euclidean":
            # Scaled to the longest vectors; distances that round to the same value are ties.
            slack = 4 * slack + 4e-9 / longest
        qview = (qmat / (longest if order == "euclidean" else qnorm[:, None])).astype(np.float32)
        ends = (cview.astype(np.float64) ** 2).sum(axis=1).astype(np.float32)[:, None] if order == "euclidean" else None
        promised = bounds(qmat / qnorm[:, None], qnorm / longest, pivots, tiles)
        top = np.full((k, len(qmat)), -np.inf, np.float32)
        cut = top[0].copy()
        rows, cols, sims = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        waiting, n_waiting = [], 0

        def settle():
            """Of all candidates so far, those that can still rank, with exact similarities."""
            r, j, key = (np.concatenate(part) for part in zip(*waiting))
            good = key >= cut[r]
            r, j = r[good], j[good]
            exact = [exact_similarity(qmat, qnorm, cmat, cnorm, r[i:i + PAIRS], j[i:i + PAIRS]) for i in range(0, len(r), PAIRS)]
            r, j, exact = np.r_[rows, r], np.r_[cols, j], np.concatenate([sims, *exact])
            kept = best_k(r, j, exact, nids, keys)
            return r[kept], j[kept], exact[kept]

        for tile in np.argsort(-promised.mean(axis=1)):
            hot = np.flatnonzero(promised[tile] >= cut)
            if not len(hot):
                continue
            start, stop = tiles[0][tile], tiles[1][tile]
            key = cview[start:stop] @ qview[hot].T
            if order == "euclidean":
                # The nearest rows have the largest 2qc - cc.
                key = 2 * key - ends[start:stop]
            elif order == "abs_asc":
                key = -np.abs(key)
            hit = np.flatnonzero(key.max(axis=0) >= cut[hot])
            if not len(hit):
                continue
            key, hot = key[:, hit], hot[hit]
            best = np.concatenate([top[:, hot], key])
            best = np.partition(best, len(best) - k, axis=0)[len(best) - k:]
            top[:, hot], cut[hot] = best, best[0] - np.float32(slack)
            j, r = np.nonzero(key >= cut[hot])
            waiting.append((hot[r], j + start, key[j, r]))
            n_waiting += len(r)
            if n_waiting > 32 * k * len(qmat):
                rows, cols, sims = settle()
                waiting, n_waiting = [], 0
        return settle() if waiting else (rows, cols, sims)

    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        # A vector that is not finite is like no other.
        q, c = q[np.isfinite(q["norm"])], c[np.isfinite(c["norm"])]
        if q.empty or c.empty:
            return pd.DataFrame(columns=["query_id", "neighbor_id", "row_key", "similarity", "label"])
        cmat, cnorm = np.stack(c["vec"].to_numpy()), c["norm"].to_numpy()
        longest = max(float(q["norm"].max()), float(cnorm.max()))
        pivots, placed, tiles = grouped(cmat / cnorm[:, None], cnorm / longest)
        c, cmat, cnorm = c.iloc[placed], cmat[placed], cnorm[placed]
        cview = (cmat / (longest if order == "euclidean" else cnorm[:, None])).astype(np.float32)
        # Queries of one direction are scored together, as they skip the same tiles.
        q = q.iloc[np.argsort(closest(np.stack(q["vec"].to_numpy()), pivots), kind="stable")]
        nids, keys, labels = (c[name].to_numpy() for name in ("neighbor_id", "row_key", "label"))
        out = []
        for start in range(0, len(q), CHUNK):
            qs = q.iloc[start:start + CHUNK]
            qmat = np.stack(qs["vec"].to_numpy())
            qnorm = qs["norm"].to_numpy()
            rows, cols, sims = nearest(qmat, qnorm, cmat, cnorm, cview, longest, pivots, tiles, nids, keys)
            out.append(pd.DataFrame({
                "query_id": qs["query_id"].to_numpy()[rows],
                "neighbor_id": nids[cols],
                "row_key": keys[cols],
                "similarity": sims,
                "label": labels[cols],
            }))
        return pd.concat(out, ignore_index=True)

    return score


class PreparedCorpus:
    """A corpus whose usable vectors, norms and row count are computed once and kept
    (persisted) for many searches, such as one per micro-batch of a stream."""

    def __init__(self, corpus: DataFrame):
        if "row_key" not in corpus.columns:
            corpus = corpus.withColumn("row_key", F.col("neighbor_id"))
        self.rows = valid_vectors(
            corpus.select("neighbor_id", "row_key", "label", "vec"), "vec").persist()
        self.count, self.widest = _size(self.rows)

    def release(self) -> None:
        self.rows.unpersist()


def _size(vectors: DataFrame) -> tuple[int, int]:
    """Number of rows and components of the widest vector, at least one."""
    n, widest = vectors.agg(F.count(F.lit(1)), F.max("dim")).first()
    return n, widest or 1


def _prepared(corpus) -> tuple[DataFrame, int, int]:
    if isinstance(corpus, PreparedCorpus):
        return corpus.rows, corpus.count, corpus.widest
    if "row_key" not in corpus.columns:
        corpus = corpus.withColumn("row_key", F.col("neighbor_id"))
    c = valid_vectors(corpus.select("neighbor_id", "row_key", "label", "vec"), "vec")
    return c, *_size(c)


def cells(queries: DataFrame, corpus, query_block_rows: int | None = None,
          corpus_block_rows: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Both sides dealt to cells (``dim``, ``qb``, ``cb``), and the number of block pairs.

    ``cell`` numbers the block pairs from 0.

    Without given rows, blocks hold about ``BLOCK_VALUES`` components.
    """
    c, n_c, widest = _prepared(corpus)
    q = valid_vectors(queries.select("query_id", "vec"), "vec")
    n_q, cores = q.count(), queries.sparkSession.sparkContext.defaultParallelism
    block_rows = max(MIN_BLOCK_ROWS, BLOCK_VALUES // widest)
    n_qb, n_cb = _blocks(n_q, query_block_rows or block_rows), _blocks(n_c, corpus_block_rows or block_rows)
    # Enough cells to keep every core busy even when the data fits in a few blocks: first
    # smaller query blocks, then, when queries are few, smaller corpus blocks.
    if query_block_rows is None:
        n_qb = max(n_qb, min(math.ceil(CELLS_PER_CORE * cores / n_cb), n_q // MIN_QUERY_ROWS))
    n_cb = max(n_cb,
               min(math.ceil(cores / n_qb), max(1, n_c // MIN_BLOCK_ROWS)))
    # Both sides carry (qb, cb) as ints so that equal cells hash alike.
    q = q.withColumn("qb", F.pmod(F.xxhash64("query_id"), F.lit(n_qb)).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1))))
    c = c.withColumn("cb", F.pmod(F.xxhash64("row_key"), F.lit(n_cb)).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))))
    cell = (F.col("qb") * F.lit(n_cb) + F.col("cb")).alias("cell")
    return q.select("*", cell), c.select("*", cell), n_qb * n_cb


def scored_pairs(queries: DataFrame, corpus: DataFrame, k: int,
                 order: str = "desc", query_block_rows: int | None = None,
                 corpus_block_rows: int | None = None) -> DataFrame:
    """Scored (query, corpus row) pairs: each query's best candidates.

    ``queries``: query_id, vec. ``corpus``: neighbor_id, vec, label and optionally
    ``row_key`` (unique per corpus row; defaults to neighbor_id), or a
    :class:`PreparedCorpus`. ``order`` is 'desc' (most similar first), 'abs_asc'
    (smallest absolute cosine first) or 'euclidean' (smallest distance first, which then
    stands in ``similarity``).
    """
    q, c, n_cells = cells(queries, corpus, query_block_rows, corpus_block_rows)
    keys = ["task", "dim", "qb", "cb"]
    # An explicit partition count per side: adaptive execution would otherwise merge
    # these small-but-expensive cells into a few tasks. They are dealt by number, so that no
    # task gets several cells while others get none.
    n_parts = min(n_cells, MOST_TASKS)
    task = F.pmod("cell", F.lit(n_parts)).cast("int")
    qside = q.withColumn("task", task).select(*keys, "query_id", "vec", "norm").repartitionById(n_parts, "task")
    cside = c.withColumn("task", task).select(*keys, "neighbor_id", "row_key", "label", "vec", "norm").repartitionById(n_parts, "task")
    return (
        qside.groupBy(*keys).cogroup(cside.groupBy(*keys))
        .applyInPandas(_cell_function(k, order), _PAIR_SCHEMA)
    )


def _pack(batches):
    """Rows of one vector length as blocks: the ids, and the vectors and norms as doubles."""
    for batch in batches:
        dims, parts = batch.column("dim").to_numpy(), []
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            for start in range(0, len(rows), PAIR_BLOCK_ROWS):
                block = batch.take(pa.array(rows[start:start + PAIR_BLOCK_ROWS]))
                parts.append((dim, block.column("id").to_pylist(), block.column("vec").flatten().to_numpy().tobytes(),
                              block.column("norm").to_numpy().tobytes()))
        if parts:
            kinds = (pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), kinds)], names=["dim", "ids", "vecs", "norms"])


def _score_blocks(batches):
    """Every pair of two blocks with its cosine, clipped to [-1, 1]."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            dim = row["q_dim"].as_py()
            if dim != row["c_dim"].as_py():
                continue
            (qids, qmat, qnorm), (cids, cmat, cnorm) = (
                (row[f"{side}_ids"].values, np.frombuffer(row[f"{side}_vecs"].as_buffer()).reshape(-1, dim),
                 np.frombuffer(row[f"{side}_norms"].as_buffer())) for side in "qc")
            for start in range(0, len(qmat), PAIR_CHUNK):
                part = slice(start, start + PAIR_CHUNK)
                cosines = np.einsum("ij,kj->ik", qmat[part], cmat) / (qnorm[part, None] * cnorm)
                rows, cols = np.indices(cosines.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays(
                    [qids[part].take(pa.array(rows)), cids.take(pa.array(cols)),
                     pa.array(np.clip(cosines, -1.0, 1.0).ravel(), from_pandas=True)],
                    names=["query_id", "neighbor_id", "similarity"])


def cosine_join(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Every (query, corpus row) pair with a similarity: query_id, neighbor_id, similarity.

    The result has queries times corpus rows; what is written and held for it grows with their sum.
    """
    limit_batches(queries.sparkSession)

    def blocks(rows: DataFrame, id_col: str, side: str) -> DataFrame:
        vectors = valid_vectors(rows.select(F.col(id_col).cast("long").alias("id"), "vec"), "vec")
        packed = staged(spread(vectors).mapInArrow(_pack, "dim int, ids array<long>, vecs binary, norms binary"), "vectors")
        return packed.select(*[F.col(name).alias(f"{side}_{name}") for name in packed.columns])

    pairs = blocks(queries, "query_id", "q").crossJoin(blocks(corpus, "neighbor_id", "c"))
    return pairs.mapInArrow(_score_blocks, "query_id long, neighbor_id long, similarity double")


def rank_key(order: str) -> list[Column]:
    sim9 = F.round("similarity", 9)
    first = sim9.desc() if order == "desc" else F.abs(sim9).asc()  # Distances are not negative.
    return [first, F.col("neighbor_id").asc(), F.col("row_key").asc()]


def top_k(queries: DataFrame, corpus: DataFrame, k: int = 10, order: str = "desc") -> DataFrame:
    """Each query's ``k`` best corpus rows: query_id, rank, neighbor_id, similarity, label.

    Ranks are by similarity rounded to 9 decimals (highest first, or smallest absolute
    value first with ``order='abs_asc'``, smallest distance first with 'euclidean'), then
    by smaller neighbor_id.
    """
    cands = scored_pairs(queries, corpus, k=k, order=order)
    w = Window.partitionBy("query_id").orderBy(*rank_key(order))
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", "similarity", "label", "row_key")
    )


def vote(neighbors: DataFrame, queries: DataFrame, rule: str = "majority", k: int = 10) -> DataFrame:
    """One row per query: found, positives and prediction.

    ``majority``: 1 when 2 x positives >= found (ties go to positive).
    ``half_k``: 1 when positives >= floor(k / 2) (integer division).
    Queries without neighbours get found 0, positives 0 and a null prediction.
    """
    votes = neighbors.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("found"),
        F.sum("label").cast("int").alias("positives"),
    )
    found, pos = F.coalesce(F.col("found"), F.lit(0)), F.coalesce(F.col("positives"), F.lit(0))
    wins = (2 * pos >= found) if rule == "majority" else (pos >= k // 2)
    return (
        queries.select("query_id").join(votes, "query_id", "left")
        .select(
            "query_id",
            found.alias("found"),
            pos.alias("positives"),
            F.when(found > 0, F.when(wins, 1).otherwise(0)).alias("prediction"),
        )
    )


# Approximate search: random-hyperplane locality-sensitive hashing.
LSH_RECALL = 0.95
LSH_SEED = 7
LSH_MOST_BITS = 20
LSH_MOST_TABLES = 4096
# Queries searched exactly to learn how similar true neighbours are.
LSH_SAMPLE = 100
# Copying a row into one more table costs about as much as scoring this many pairs.
LSH_COPY_PAIRS = 1_000
LSH_ROWS_PER_TASK = 50_000


def tables_for(similarities: np.ndarray, bits: int, recall: float) -> int | None:
    """Fewest hash tables of ``bits`` planes in which neighbours at these cosines share a
    bucket with their query, on average, with probability ``recall``; None if too many.

    One plane leaves two vectors on the same side with probability 1 - angle / pi.
    """
    apart = 1 - (1 - np.arccos(np.clip(similarities, -1, 1)) / np.pi) ** bits
    tables = np.arange(1, LSH_MOST_TABLES + 1)
    low, high = 0, len(tables)
    while low < high:
        middle = (low + high) // 2
        if 1 - np.mean(apart ** tables[middle]) >= recall:
            high = middle
        else:
            low = middle + 1
    return int(tables[low]) if low < len(tables) else None


def cheapest_hashing(similarities: np.ndarray, n_queries: int, n_corpus: int,
                     recall: float) -> tuple[int, int]:
    """(bits, tables) that reach ``recall`` with the least work; 0 bits is exact search."""
    copies = LSH_COPY_PAIRS * (n_queries + n_corpus)
    best = (n_queries * n_corpus + copies, 0, 1)
    for bits in range(1, LSH_MOST_BITS + 1):
        tables = tables_for(similarities, bits, recall)
        if tables is not None:
            best = min(best, (tables * (n_queries * n_corpus / 2 ** bits + copies), bits, tables))
    return best[1], best[2]


def _signature_function(seed: int, tables: int, bits: int, columns: list[str]):
    """mapInPandas body: one output row per (input row, table) with its bucket.

    The hyperplanes of a dimension come from a generator seeded by (seed, dim,
    tables, bits), so every task draws the same planes.
    """

    def planes(dim: int) -> np.ndarray:
        rng = np.random.default_rng([seed, dim, tables, bits])
        return rng.standard_normal((tables * bits, dim))

    def sign(batches):
        weights = (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(0, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for dim, grp in pdf.groupby("dim", sort=False):
                vecs = np.stack(grp["vec"].to_numpy())
                if bits:
                    above = (vecs @ planes(int(dim)).T) > 0
                    buckets = above.reshape(len(grp), tables, bits).astype(np.int64) @ weights
                else:
                    buckets = np.zeros((len(grp), tables), dtype=np.int64)
                rep = grp.loc[grp.index.repeat(tables), columns].reset_index(drop=True)
                rep["table"] = np.tile(np.arange(tables, dtype=np.int32), len(grp))
                rep["bucket"] = buckets.reshape(-1)
                parts.append(rep)
            yield pd.concat(parts, ignore_index=True)

    return sign


def _with_buckets(df: DataFrame, seed: int, tables: int, bits: int) -> DataFrame:
    columns = df.columns
    schema = df.schema.simpleString()[len("struct<"):-1] + ", table int, bucket long"
    return df.mapInPandas(_signature_function(seed, tables, bits, columns), schema)


def approx_top_k(queries: DataFrame, corpus: DataFrame, k: int = 10, tables: int | None = None,
                 bucket_rows: int | None = None, seed: int = LSH_SEED, recall: float = LSH_RECALL,
                 query_block_rows: int = BUCKET_BLOCK_ROWS,
                 corpus_block_rows: int = BUCKET_BLOCK_ROWS) -> DataFrame:
    """Each query's best ``k`` corpus rows among those sharing an LSH bucket with it.

    Vectors are hashed by the signs of their projections on random hyperplanes, in
    ``tables`` independent tables of some planes each. An exact search for a sample of
    queries shows how similar true neighbours are; from that follow the planes and tables
    that find the share ``recall`` of all neighbours with the least work. Where hashing
    saves nothing, as on small or widely scattered corpora, the search is exact.
    ``bucket_rows`` sets the planes instead, so that a bucket holds about so many rows.

    A query is scored only against the corpus rows of its own bucket in each table, in
    cogroup cells. Large buckets are split into blocks on both sides, so no cell grows
    with the data. Candidates from several tables are deduplicated and ranked as in
    :func:`top_k`.
    """
    c, n_c, _ = _prepared(corpus)
    c = c.select("neighbor_id", "row_key", "label", "vec", "norm", "dim")
    q = valid_vectors(queries.select("query_id", "vec"), "vec").select("query_id", "vec", "norm", "dim")
    n_q = q.count()
    bits = None
    if bucket_rows is not None:
        bits = max(0, min(LSH_MOST_BITS, math.floor(math.log2(max(1, n_c) / bucket_rows))))
    if bits is None or tables is None:
        sample = q.orderBy(F.xxhash64("query_id"), "query_id").limit(LSH_SAMPLE)
        near = top_k(sample, corpus, k).select("similarity").toPandas()["similarity"].to_numpy(float)
        if bits is None:
            bits, cheapest = cheapest_hashing(near, n_q, n_c, recall) if len(near) else (0, 1)
            tables = tables or cheapest
        else:
            tables = tables_for(near, bits, recall) if len(near) else 1
    if bits == 0 or tables is None:
        return top_k(queries, corpus, k)
    qs, cs = _with_buckets(q, seed, tables, bits), _with_buckets(c, seed, tables, bits)
    keys = ["dim", "table", "bucket"]

    def blocks(side: DataFrame, rows: int, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))

    sizes = broadcast_if_small(
        blocks(qs, query_block_rows, "qblocks").join(blocks(cs, corpus_block_rows, "cblocks"), keys))
    qs = qs.join(sizes, keys).withColumn(
        "qb", F.pmod(F.xxhash64("query_id"), F.col("qblocks")).cast("int")).withColumn(
        "cb", F.explode(F.sequence(F.lit(0), F.col("cblocks") - 1)))
    cs = cs.join(sizes, keys).withColumn(
        "cb", F.pmod(F.xxhash64("row_key"), F.col("cblocks")).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.col("qblocks") - 1)))
    cell_keys = [*keys, "qb", "cb"]
    n_parts = max(queries.sparkSession.sparkContext.defaultParallelism,
                  min(tables << bits, math.ceil(tables * (n_q + n_c) / LSH_ROWS_PER_TASK)))
    cands = (
        qs.select(*cell_keys, "query_id", "vec", "norm").repartition(n_parts, *cell_keys)
        .groupBy(*cell_keys)
        .cogroup(cs.select(*cell_keys, "neighbor_id", "row_key", "label", "vec", "norm")
                 .repartition(n_parts, *cell_keys).groupBy(*cell_keys))
        .applyInPandas(_cell_function(k, "desc"), _PAIR_SCHEMA)
    )
    once = Window.partitionBy("query_id", "row_key").orderBy(F.lit(0))
    unique = cands.withColumn("__n", F.row_number().over(once)).where(F.col("__n") == 1).drop("__n")
    w = Window.partitionBy("query_id").orderBy(*rank_key("desc"))
    return (
        unique.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", "similarity", "label", "row_key")
    )
