import hashlib
from collections import defaultdict

import pytest

from tests.llm.plain import SPACE
from tweetlens.llm.exact_dedup import drop_duplicates, find_duplicates


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[SPACE.sub("", r.text or "")].append(r)
    out = {}
    for bare, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id))
        for r in members:
            out[r.doc_id] = (best.doc_id, len(members), r.doc_id == best.doc_id, hashlib.sha256(bare.encode()).hexdigest())
    return out


@pytest.mark.parametrize("fan_in, rows_per_run", [(2, 1_000_000), (3, 4), (8, 1_000_000)])
def test_groups_equal_a_plain_grouping(docs, fan_in, rows_per_run):
    found = {r[0]: tuple(r[1:]) for r in find_duplicates(docs, fan_in, rows_per_run).collect()}
    assert found == expected(docs.collect())


def test_a_large_group_of_copies(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', string(id)) as text")
    found = find_duplicates(rows).where("group_size > 1").collect()
    assert len(found) == 1667 and {(r.keep_id, r.group_size) for r in found} == {(0, 1667)}


def test_repeated_rows_and_nulls(odd_docs):
    found = find_duplicates(odd_docs).collect()
    assert len(found) == 8
    assert sorted(r.group_size for r in found) == [1, 1, 3, 3, 3, 3, 3, 3]
    kept = drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 2, 3]


def test_empty_table(no_docs):
    assert find_duplicates(no_docs).count() == 0
    assert drop_duplicates(no_docs).columns == no_docs.columns
