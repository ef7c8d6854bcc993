import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tweetlens.llm.packing import WordTokenizer, best_fit, default_tokenizer, pack_documents, packing_report


def test_ids_equal_the_tokenizers(docs):
    with open(default_tokenizer(), encoding="utf-8") as source:
        definition = source.read()
    plain, own, rng = Tokenizer.from_str(definition), WordTokenizer(definition), random.Random(2)
    parts = ["The", "it's", "'", "ÉÀ", "x1y22", "a.b,", "\x00", " ", "é", " ", "\n", "***", "<|endoftext|>", "<", "|", "ß", "日本", "~", "\x7f", "İ", "ɐ", "\u0301", "Ñandú,",
             "".join(map(chr, range(0xC0, 0x250)))]
    texts = [r.text or "" for r in docs.collect()] + ["".join(rng.choice(parts) for _ in range(8)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("window", [1, 7, 64, 4096])
def test_best_fit_fills_without_gaps(window):
    rng = random.Random(window)
    lengths = [rng.randrange(1, 3 * window + 1) for _ in range(400)]
    pieces, used = best_fit(lengths, window)
    filled, read = defaultdict(int), defaultdict(int)
    for item, start, length, number, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert offset == filled[number]
        filled[number] += length
    for item, start, length, _, _ in sorted(pieces):
        assert start == read[item]
        read[item] += length
    assert [read[k] for k in range(400)] == lengths
    assert len(filled) == used and max(filled.values()) <= window
    assert used * window < 1.05 * sum(lengths) + window


def test_best_fit_takes_the_tightest_window():
    """The same number of windows, equally full, as when all open windows are compared."""
    rng = random.Random(5)
    lengths = [rng.randrange(1, 60) for _ in range(500)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    pieces, used = best_fit(lengths, 64)
    filled = defaultdict(int)
    for _, _, length, number, _ in pieces:
        filled[number] += length
    assert used == len(rooms)
    assert sorted(filled.values()) == sorted(64 - room for room in rooms)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("tweetlens.llm.packing._REMEMBERED", 20)
    with open(default_tokenizer(), encoding="utf-8") as source:
        definition = source.read()
    plain, own, rng = Tokenizer.from_str(definition), WordTokenizer(definition), random.Random(3)
    for _ in range(60):
        text = " ".join(f"word{rng.randrange(90)}" for _ in range(9))
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(own.words) + len(own.earlier) < 60


def test_all_tokens_are_packed_once(docs, odd_docs, no_docs):
    with open(default_tokenizer(), encoding="utf-8") as source:
        plain = Tokenizer.from_str(source.read())
    texts, found = {r.doc_id: r.text or "" for r in docs.collect()}, defaultdict(list)
    for r in pack_documents(docs, default_tokenizer(), group_tokens=5000).orderBy("doc_id", "start").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4 <= 4096
    assert found == {k: plain.encode(t, add_special_tokens=False).ids + [2] for k, t in texts.items()}
    assert packing_report(odd_docs, default_tokenizer()).count() == 8
    assert packing_report(no_docs, default_tokenizer()).count() == 0
