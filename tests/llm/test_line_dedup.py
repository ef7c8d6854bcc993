import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.plain import lower
from tweetlens.llm.line_dedup import BloomFilter, drop_shared_lines, line_report

ENDS = " \t\n\x0b\x0c\r"


def expected(texts):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(ENDS))) >= 40:
                holders[key].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(lower(x.strip(ENDS)), ())) < 5 or doc_id == max(h)]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("documents_per_range", [500_000, 2])
def test_lines_equal_a_plain_count(docs, documents_per_range):
    wanted = expected({r.doc_id: r.text for r in docs.collect()})
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(docs, documents_per_range=documents_per_range).collect()}
    assert found == wanted
    assert sum(v[1] for v in wanted.values()) > 5


def test_report_and_odd_rows(spark, odd_docs, no_docs):
    assert line_report(odd_docs).count() == 8
    assert line_report(no_docs).count() == 0
    lone = line_report(spark.createDataFrame([(1, None)], "doc_id bigint, text string")).first()
    assert tuple(lone) == (1, 1, 0, hashlib.sha256(b"").hexdigest())


def test_full_filters_change_nothing(docs, monkeypatch):
    """With few bits, the first filter lets nearly all lines through."""
    given = BloomFilter.__init__
    monkeypatch.setattr(BloomFilter, "__init__", lambda self, expected: given(self, 1))
    wanted = expected({r.doc_id: r.text for r in docs.collect()})
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(docs).collect()} == wanted


def test_first_filter_forgets_nothing():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64)
    some = BloomFilter(10_000)
    some.put(hashes[:10_000])
    assert some.holds(hashes[:10_000]).all() and some.holds(hashes[10_000:]).mean() < 0.03
