import hashlib
import random
import re

import pytest

from tweetlens.llm.secret_scan import RULES, Rule, Scanner, find_secrets, secret_report

def plain_spans(text):
    """Each rule's regular expression on its own."""
    found = []
    for order, rule in enumerate(RULES):
        flags = re.A | (re.I if rule.any_case else 0)
        # The least length applies to whole matches, so shorter ones still use up their text.
        pattern = {"access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}.get(rule.kind, rule.pattern)
        least = {"access": 18, "hex": 16}.get(rule.kind, rule.least)
        for m in re.finditer(pattern, text, flags):
            head = re.match(rule.head, m[0], flags)[0] if rule.head else ""
            if len(m[0]) - len(head) >= least:
                found.append((m.start(), order, m.end()))
    return [(RULES[order].kind, start, end) for start, order, end in sorted(found)]


# Made-up strings in the form of credentials; none of them opens anything.
PARTS = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "\"", "'", " ", "  ", ":", "=", "==", "abcdef0123456789",
         "AKIA", "AKIA0123456789ABCD", "x", "Zz9+/_.-=", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "eyJ", ".", "bearer ", "Bearer", "mysql", "http", "s", "://", "user:", "pa$$", "@", "host.example",
         "ghp_", "xoxb-", "AIza", "sk_live_", "rk_test_", "npm_", "SG.", "k3Y" * 7, "k3Y" * 14, "é", "\n", "0123456789abcdef0", "tok", "K", "ſecret", "abcdefabcdef"]


def test_spans_equal_those_of_regular_expressions():
    rng, scanner = random.Random(5), Scanner()
    for _ in range(12000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(14)))
        raw = text.encode()
        found = [(RULES[k].kind, len(raw[:a].decode()), len(raw[:b].decode())) for a, k, b in scanner.scan(raw)]
        assert found == plain_spans(text), text


def test_base_digest_leaves_out_added_kinds(spark):
    # Invented credentials.
    texts = ["hex 0123456789abcdef", "hex 0123456789abcdef Bearer zyxwvutsrqponmlkjihg", "-----BEGIN PRIVATE KEY-----\nQUJD\n"]
    rows = secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert rows[0].base_sha256 == rows[1].base_sha256 == hashlib.sha256(b"hex:4:20").hexdigest()
    assert rows[1].spans == "hex:4:20,bearer:21:48"
    assert (rows[2].spans, rows[2].base_sha256) == ("private_key:0:33", hashlib.sha256(b"").hexdigest())


def test_spans_count_code_points(spark):
    # Invented credential.
    rows = spark.createDataFrame([(1, "éé token = 'abcdefghijkl' 0123456789abcdef"), (2, None), (3, "")], "doc_id bigint, text string")
    report = {r.doc_id: r for r in secret_report(rows).collect()}
    assert report[1].spans == "assign:3:24,hex:26:42"
    assert (report[1].n_assign, report[1].n_access, report[1].n_hex) == (1, 0, 1)
    assert report[2].spans == report[3].spans == ""


def test_long_matches_and_long_texts():
    scanner = Scanner()
    text = b"x " * 100_000 + b"token" + b" " * 9000 + b"=" + b"k" * 20_000
    assert scanner.scan(text) == [(200_000, 0, len(text))]
    assert scanner.scan(b"a" * 50_000) == [(0, 2, 50_000)]


def test_other_rules():
    rules = (Rule("word", "(ab|cd){2,3}e?"), Rule("digits", "[0-9]{3}"))
    spans = Scanner(rules).scan(b"xababcdabe 1234567")
    assert spans == [(1, 0, 7), (11, 1, 14), (14, 1, 17)]
    with pytest.raises(ValueError):
        Scanner((Rule("start", "^a"),)).scan(b"a")


def test_odd_and_missing_rows(odd_docs, no_docs):
    assert find_secrets(odd_docs).count() == 8
    assert secret_report(no_docs).count() == 0
