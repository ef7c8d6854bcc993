import hashlib

import pytest

from tests.llm.plain import shingles
from tweetlens.llm.fingerprints import edit_sensitivity, fingerprints, likeness


def edited_texts(rows):
    ordered = sorted(rows)
    out = {}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        out[doc_id] = (text[:len(text) - half] + following[:half], following)
    return out


def test_edited_texts_and_estimates(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    wanted, texts = edited_texts(rows), dict(rows)
    found = edit_sensitivity(docs).collect()
    assert len(found) == len(rows)
    misses = []
    for r in found:
        edited, following = wanted[r.doc_id]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.n_chars == len(texts[r.doc_id])
        for estimate, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = shingles(texts[r.doc_id]), shingles(other)
            misses.append(abs(estimate - (len(a & b) / len(a | b) if a | b else 1.0)))
    assert max(misses) < 0.12 and sum(misses) / len(misses) < 0.015


def test_equal_texts_have_equal_fingerprints(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_text = {}
    for r in fingerprints(docs).collect():
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint


@pytest.mark.parametrize("shared", [0, 20, 50, 80, 95])
def test_estimates_are_unbiased(spark, shared):
    """Mean over many pairs of texts, the shorter ones with fewer shingles than bins."""
    rows = []
    for pair in range(60):
        a = [f"p{pair}w{k}" for k in range(104)]
        rows += [(2 * pair, " ".join(a)), (2 * pair + 1, " ".join(a[:shared + 4 * (shared > 0)] + [f"q{pair}w{k}" for k in range(100 - shared)]))]
    prints = {r.doc_id: bytes(r.fingerprint) for r in fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    texts = dict(rows)
    errors = []
    for pair in range(60):
        a, b = shingles(texts[2 * pair]), shingles(texts[2 * pair + 1])
        errors.append(likeness(prints[2 * pair], prints[2 * pair + 1]) - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.025


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    assert edit_sensitivity(odd_docs).count() == 6
    assert edit_sensitivity(no_docs).count() == 0
    alone = edit_sensitivity(spark.createDataFrame([(5, "one two")], "doc_id bigint, text string")).first()
    assert alone.near_next == 1.0
