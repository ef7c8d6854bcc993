"""Nearest-neighbour search and votes on a small invented corpus."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tweetlens.operators import knn

CORPUS = [(1, [1.0, 0.0], 1), (2, [3.0, 1.0], 1), (3, [2.0, 1.0], 1), (4, [1.0, 3.0], 0),
          (5, [0.0, 1.0], 0), (6, [-1.0, 4.0], 0), (7, [-1.0, 0.0], 0), (8, [0.0, 0.0], 1)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(CORPUS, "neighbor_id long, vec array<double>, label int")


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(100, [1.0, 0.0]), (200, [0.0, 0.0]), (300, None)],
                                 "query_id long, vec array<double>")


def _ids(df, qid):
    return [r["neighbor_id"] for r in df.where(F.col("query_id") == qid).orderBy("rank").collect()]


def test_top_three_and_vote(corpus, queries):
    top = knn.top_k(queries, corpus, 3)
    assert _ids(top, 100) == [1, 2, 3]
    votes = {r["query_id"]: r for r in knn.vote(top, queries, "majority", 3).collect()}
    assert votes[100]["prediction"] == 1
    assert votes[200]["prediction"] is None and votes[200]["found"] == 0
    assert votes[300]["prediction"] is None


def test_least_similar_order_and_half_k_vote(corpus, queries):
    top = knn.top_k(queries, corpus, 3, order="abs_asc")
    assert _ids(top, 100) == [5, 6, 4]
    votes = {r["query_id"]: r for r in knn.vote(top, queries, "half_k", 3).collect()}
    assert votes[100]["prediction"] == 0


def test_tie_goes_to_positive(corpus, queries):
    votes = {r["query_id"]: r for r in knn.vote(knn.top_k(queries, corpus, 6), queries).collect()}
    assert (votes[100]["found"], votes[100]["positives"], votes[100]["prediction"]) == (6, 3, 1)


def test_cosine_join_skips_zero_vectors_and_is_scale_free(spark, corpus, queries):
    pairs = knn.cosine_join(queries, corpus)
    assert pairs.count() == 7
    sims = {r["neighbor_id"]: r["similarity"] for r in pairs.collect()}
    assert sims[2] == pytest.approx(0.9487, abs=5e-5) and sims[7] == pytest.approx(-1.0)
    scaled = queries.select("query_id", F.transform("vec", lambda x: x * 7.5).alias("vec"))
    again = {r["neighbor_id"]: r["similarity"] for r in knn.cosine_join(scaled, corpus).collect()}
    assert again == pytest.approx(sims)


def test_blocks_do_not_change_the_answer(spark):
    rows = spark.range(300).select(
        F.col("id").alias("neighbor_id"),
        F.array(*[F.randn(i) for i in range(8)]).alias("vec"),
        (F.col("id") % 2).cast("int").alias("label"))
    qs = spark.range(40).select(F.col("id").alias("query_id"),
                                F.array(*[F.randn(50 + i) for i in range(8)]).alias("vec"))
    one = knn.top_k(qs, rows, 5).select("query_id", "rank", "neighbor_id").collect()
    small = knn.scored_pairs(qs, rows, k=5, query_block_rows=7, corpus_block_rows=33)
    from pyspark.sql import Window
    w = Window.partitionBy("query_id").orderBy(*knn.rank_key("desc"))
    ranked = small.withColumn("rank", F.row_number().over(w)).where("rank <= 5").select(
        "query_id", "rank", "neighbor_id").collect()
    assert sorted(one) == sorted(ranked)


def test_approximate_search_finds_most_exact_neighbours(spark):
    rows = spark.range(600).select(
        F.col("id").alias("neighbor_id"),
        F.array(*[F.randn(i) for i in range(16)]).alias("vec"),
        (F.col("id") % 2).cast("int").alias("label"))
    qs = spark.range(50).select(F.col("id").alias("query_id"),
                                F.array(*[F.randn(70 + i) for i in range(16)]).alias("vec"))
    exact = knn.top_k(qs, rows, 10).select("query_id", "neighbor_id")
    approx = knn.approx_top_k(qs, rows, 10, bucket_rows=128, tables=12)
    assert approx.groupBy("query_id").count().where("count > 10").count() == 0
    hits = exact.join(approx.select("query_id", "neighbor_id"), ["query_id", "neighbor_id"]).count()
    assert hits / exact.count() >= 0.9


def _random_vectors(spark, n, id_col, seed):
    return spark.range(n).select(F.col("id").alias(id_col), F.array(*[F.randn(seed + i) for i in range(16)]).alias("vec"),
                                 (F.col("id") % 2).cast("int").alias("label"))


@pytest.mark.parametrize("bits", [5, 8])
def test_approximate_search_keeps_its_recall_with_small_buckets(spark, bits):
    rows, qs = _random_vectors(spark, 1800, "neighbor_id", 0), _random_vectors(spark, 60, "query_id", 70)
    exact = knn.top_k(qs, rows, 10).select("query_id", "neighbor_id")
    approx = knn.approx_top_k(qs, rows, 10, bucket_rows=1800 // 2 ** bits, query_block_rows=5)
    hits = exact.join(approx.select("query_id", "neighbor_id"), ["query_id", "neighbor_id"]).count()
    assert hits / exact.count() >= 0.9


def test_hashing_is_chosen_only_where_it_saves_work():
    assert knn.cheapest_hashing(np.full(10, 0.3), 200, 1800, 0.95) == (0, 1)
    bits, tables = knn.cheapest_hashing(np.full(10, 0.95), 10**7, 10**8, 0.95)
    assert bits > 5 and tables == knn.tables_for(np.full(10, 0.95), bits, 0.95)


def test_cells_of_all_pairs_stay_small(spark):
    rows, qs = _random_vectors(spark, 5000, "neighbor_id", 0), _random_vectors(spark, 3000, "query_id", 70)
    q, c, _ = knn.cells(qs, rows, knn.PAIR_BLOCK_ROWS, knn.PAIR_BLOCK_ROWS)
    keys = ["dim", "qb", "cb"]
    sizes = q.groupBy(*keys).agg(F.count("*").alias("nq")).join(c.groupBy(*keys).agg(F.count("*").alias("nc")), keys)
    found = sizes.agg(F.max(F.col("nq") * F.col("nc")), F.sum(F.col("nq") * F.col("nc"))).first()
    assert found[0] <= 1_300_000 and found[1] == 15_000_000


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_all_pairs_are_scored_without_copies_of_the_rows(spark, broadcast):
    rng = np.random.default_rng(8)
    qs, rows = rng.normal(size=(300, 5)), rng.normal(size=(1500, 5))
    queries = spark.createDataFrame(list(enumerate(qs.tolist())) + [(300, [1.0, 2.0])], "query_id long, vec array<double>")
    corpus = spark.createDataFrame(list(enumerate(rows.tolist())) + [(1500, [2.0, 4.0])], "neighbor_id long, vec array<double>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        pairs = knn.cosine_join(queries, corpus)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        found = pairs.toPandas().sort_values(["query_id", "neighbor_id"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Generate" not in plan and "partitioning(" not in plan
    assert len(found) == 300 * 1500 + 1 and found.iloc[-1].tolist() == [300, 1500, pytest.approx(1)]
    expected = qs @ rows.T / np.outer(np.linalg.norm(qs, axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(found["similarity"].to_numpy()[:-1].reshape(300, 1500), expected, rtol=0, atol=1e-12)


def _plain_best(query, rows, k, order):
    """The ids of a query's ``k`` best rows, by comparing it with every row."""
    values = []
    for i, row in enumerate(rows):
        cosine = query @ row / (np.linalg.norm(query) * np.linalg.norm(row))
        values.append((round({"desc": -cosine, "abs_asc": abs(cosine), "euclidean": np.linalg.norm(query - row)}[order], 9), i))
    return [i for _, i in sorted(values)[:k]]


@pytest.mark.parametrize("order", ["desc", "abs_asc", "euclidean"])
def test_skipped_groups_hold_no_neighbour_and_broken_vectors_hide_none(spark, order):
    rng = np.random.default_rng(6)
    directions = rng.normal(size=(12, 6))
    rows, qs = (directions[rng.integers(0, 12, n)] * rng.lognormal(size=(n, 1)) + rng.normal(size=(n, 6)) * 0.2 for n in (3000, 20))
    rows[:400] = rows[0]
    broken = [(3000, [float("nan")] * 6, 1), (3001, [float("inf")] + [1.0] * 5, 1)]
    corpus = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows.tolist())] + broken, "neighbor_id long, vec array<double>, label int")
    queries = spark.createDataFrame(list(enumerate(qs.tolist())), "query_id long, vec array<double>")
    found = sorted(r[:3] for r in knn.top_k(queries, corpus, 7, order).select("query_id", "rank", "neighbor_id").collect())
    assert found == [(i, rank, best) for i, query in enumerate(qs) for rank, best in enumerate(_plain_best(query, rows, 7, order), 1)]
