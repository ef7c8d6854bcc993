import random

import numpy as np
import pytest

from tests.llm.plain import components, shingles
from tweetlens.llm.components import connected_components
from tweetlens.llm.ngram_join import first_shingles, keep_one_of_similar, link_sets, similar_components


def test_components_equal_a_comparison_of_all_pairs(docs):
    rows = docs.collect()
    wanted = components({r.doc_id: r.text for r in rows})
    sizes = {r.doc_id: len(shingles(r.text)) for r in rows}
    found = similar_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == sizes


def near_copies(spark, n):
    """Many near copies of one text, each with a change of its own, and some further off."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for doc_id in range(n):
        words = list(base)
        for _ in range(rng.choice((1, 1, 2, 6, 7, 9))):
            words[rng.randrange(300)] = f"x{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string")


def test_a_group_that_needs_several_tiles(spark):
    rows, frame = near_copies(spark, 160)
    found = {r.doc_id: r.component_id for r in similar_components(frame, tile_sets=32, shingles_per_bucket=1000).collect()}
    assert found == components(dict(rows))


def test_a_group_of_many_sizes(spark):
    """Texts that share a passage: some families grow by a fifth at a time, others stay apart."""
    rng = random.Random(5)
    rows = []
    for family in range(12):
        passage = [f"p{k}" for k in range(40)]
        own = [f"f{family}w{k}" for k in range(400)]
        for step in range(16):
            words = passage + own[:int(20 * 1.2 ** step)]
            words[rng.randrange(len(words))] = f"x{family}y{step}"
            rows.append((len(rows), " ".join(words)))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in similar_components(frame, tile_sets=32, shingles_per_bucket=1000).collect()}
    wanted = components(dict(rows))
    assert found == wanted
    assert 12 < len(set(wanted.values())) < len(rows)


def test_components_of_a_hub_and_a_chain(spark):
    hub = [(500, k) for k in range(501, 900)]
    chain = [(k, k + 1) for k in range(30)]
    edges = spark.createDataFrame(hub + chain + [(7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 500 for k in range(500, 900)} | {k: 0 for k in range(31)}


@pytest.mark.parametrize("size", [1, 2, 5, 17, 128, 1000])
def test_linking_sets_share_a_first_shingle(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        a = np.arange(size)
        gone = int(rng.integers(0, size // 5 + 1))
        added = int((size - gone) / 0.8 - size + 1e-9)
        b = np.concatenate((rng.permutation(a)[gone:], np.arange(size, size + added)))
        common = len(np.intersect1d(a, b))
        assert 100 * common >= 80 * (len(a) + len(b) - common)
        place = rng.permutation(size + added)
        first = [set(x[np.argsort(place[x])][:first_shingles(len(x))]) for x in (a, b)]
        assert first[0] & first[1]


def test_bitmap_bound_loses_no_link():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1 << 63, 400, dtype=np.uint64))
    sets = sorted((np.sort(rng.permutation(base)[:size]) for size in rng.integers(300, 400, 30)), key=len)
    links = link_sets(sets, np.arange(len(sets)))
    reached = {0}
    while more := {y for x in links for y in x if set(x) & reached} - reached:
        reached |= more
    linked = {0}
    alike = lambda a, b: 100 * len(c := np.intersect1d(a, b)) >= 80 * (len(a) + len(b) - len(c))
    while more := {j for i in linked for j in range(30) if alike(sets[i], sets[j])} - linked:
        linked |= more
    assert reached == linked


def test_odd_and_missing_rows(odd_docs, no_docs):
    found = similar_components(odd_docs).collect()
    assert len(found) == 8
    assert {r.component_id for r in found if r.doc_id == 3} == {1}
    assert {r.component_id for r in found if r.doc_id is None} == {None, 1}
    assert similar_components(no_docs).count() == 0
    assert keep_one_of_similar(no_docs).columns == no_docs.columns


def test_one_of_each_group_stays(docs):
    wanted = components({r.doc_id: r.text for r in docs.collect()})
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(wanted.values())
