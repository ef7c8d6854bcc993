"""Scanning texts for secrets with one automaton for all rules.

The rules' regular expressions are compiled together: an automaton with a state per place in
a pattern is made deterministic by subset construction, then minimised, and laid out as
transition arrays. One pass over a text's bytes finds where matches of any rule end. A second
small automaton, made from the reversed patterns, walks back from there to where the match
starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tweetlens.llm.tables import texts_as_bytes
from tweetlens.session import read_table

_parser, _codes = re._parser, re._constants


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` may use literals, sets, groups, alternatives and repeats.
    ``head`` matches what precedes the secret value in a match, and values of fewer than
    ``least`` bytes are no secrets; such a match still uses up its text. ``sign``, if any, is a
    short pattern that begins every match and always leads to one. The common automaton then
    looks for the sign only, which keeps it small with many rules."""

    kind: str
    pattern: str
    head: str = ""
    least: int = 0
    any_case: bool = False
    sign: str = ""

    @property
    def sought(self) -> str:
        return self.sign or self.pattern


_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_BEARER = r"bearer\x20+"
def _prefixed(kind: str, prefix: str, run: str, least: int) -> Rule:
    """A prefix and one or more characters of a set, ``least`` in all."""
    return Rule(kind, f"{prefix}{run}+", least=least, sign=prefix + run)


# An assigned password or key, a cloud access key and a long hexadecimal string.
BASE_RULES = (
    Rule("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", _ASSIGNED, 12, any_case=True, sign=_ASSIGNED + r"[A-Za-z0-9+/_.=-]"),
    _prefixed("access", "AKIA", "[A-Z0-9]", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
_KEY_BLOCK = r"-----BEGIN\x20((RSA|DSA|EC|OPENSSH|ENCRYPTED)\x20)?PRIVATE\x20KEY-----"
# Private key blocks, signed web tokens, bearer headers, and the keys that well-known services
# issue with a prefix of their own.
RULES = BASE_RULES + (
    Rule("private_key", _KEY_BLOCK + r"[A-Za-z0-9+/=\x0A\x0D]*", sign=_KEY_BLOCK),
    _prefixed("web_token", "eyJ", "[A-Za-z0-9_.-]", 40),
    Rule("bearer", _BEARER + r"[A-Za-z0-9._~+/=-]+", _BEARER, 16, any_case=True, sign=_BEARER + r"[A-Za-z0-9._~+/=-]"),
    _prefixed("code_host", "gh[pousr]_", "[A-Za-z0-9]", 40),
    _prefixed("chat", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    _prefixed("maps", "AIza", "[A-Za-z0-9_-]", 39),
    _prefixed("payment", "(sk|rk)_(live|test)_", "[A-Za-z0-9]", 24),
    _prefixed("package", "npm_", "[A-Za-z0-9]", 40),
    _prefixed("mail", r"SG\.", "[A-Za-z0-9_.-]", 60),
)


class _Places:
    """The places of all patterns and the steps between them, with empty steps apart."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def new(self) -> int:
        self.steps.append([])
        self.empty.append([])
        return len(self.steps) - 1

    def add(self, items, start: int, any_case: bool, backwards: bool) -> int:
        """Append a parsed pattern after place ``start``; return where it ends."""
        for op, value in reversed(list(items)) if backwards else items:
            if op is _codes.SUBPATTERN:
                start = self.add(value[3], start, any_case, backwards)
            elif op is _codes.BRANCH:
                end = self.new()
                for choice in value[1]:
                    self.empty[self.add(choice, start, any_case, backwards)].append(end)
                start = end
            elif op is _codes.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, any_case, backwards)
                if most is _codes.MAXREPEAT:
                    loop = self.new()
                    self.empty[start].append(loop)
                    self.empty[self.add(part, loop, any_case, backwards)].append(loop)
                    start = loop
                else:
                    end = self.new()
                    for _ in range(most - least):
                        self.empty[start].append(end)
                        start = self.add(part, start, any_case, backwards)
                    self.empty[start].append(end)
                    start = end
            else:
                end = self.new()
                self.steps[start].append((self._accepted(op, value, any_case), end))
                start = end
        return start

    @staticmethod
    def _accepted(op, value, any_case: bool) -> frozenset[int]:
        if op is _codes.LITERAL:
            found = {value}
        elif op is _codes.IN and value[0][0] is not _codes.NEGATE:
            found = set()
            for kind, what in value:
                found |= set(range(what[0], what[1] + 1)) if kind is _codes.RANGE else {what}
        else:
            raise ValueError(f"unsupported part of a pattern: {op}")
        if any_case:
            found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        return frozenset(found)

    def closure(self, places: set[int]) -> frozenset[int]:
        todo = list(places)
        while todo:
            for place in self.empty[todo.pop()]:
                if place not in places:
                    places.add(place)
                    todo.append(place)
        return frozenset(places)


class Automaton:
    """A minimal deterministic automaton for several patterns.

    ``classes`` maps a byte to its class: bytes that no pattern tells apart share one.
    ``steps`` maps a state and a class to the next state as ``steps[state | class]``. The
    start is state 0. States from ``first_final`` on end a match, and ``kinds`` tells of
    which patterns. With ``anywhere``, a match may start at any byte.
    """

    def __init__(self, patterns: list[tuple[str, bool]], anywhere: bool, backwards: bool = False):
        places = _Places()
        root = places.new()
        ends = {}
        for number, (pattern, any_case) in enumerate(patterns):
            start = places.new()
            places.empty[root].append(start)
            ends[places.add(_parser.parse(pattern), start, any_case, backwards)] = number
        sets = {accepted for steps in places.steps for accepted, _ in steps}
        members: dict[tuple[bool, ...], int] = {}
        self.classes = bytes(members.setdefault(tuple(byte in s for s in sets), len(members)) for byte in range(256))
        samples = [self.classes.index(k) for k in range(len(members))]
        # Only places with steps or an end tell states apart.
        useful = [frozenset(p for p in places.closure({k}) if places.steps[p] or p in ends) for k in range(len(places.steps))]
        reach = [{p: frozenset().union(*(useful[t] for accepted, t in steps if byte in accepted))
                  for p, steps in enumerate(places.steps) if any(byte in accepted for accepted, _ in steps)}
                 for byte in samples]
        begin = useful[root]
        again = begin if anywhere else frozenset()
        states, table = {begin: 0}, []
        for state in (todo := [begin]):
            row = []
            for targets in reach:
                closed = again.union(*(targets[p] for p in state if p in targets))
                if closed not in states:
                    states[closed] = len(states)
                    todo.append(closed)
                row.append(states[closed])
            table.append(row)
        self._lay_out(np.array(table), [tuple(sorted({ends[p] for p in state if p in ends})) for state in states])

    def _lay_out(self, table: np.ndarray, kinds: list[tuple[int, ...]]) -> None:
        """Merge states that no text can tell apart, then number them, final ones last."""
        block = np.unique([str(k) for k in kinds], return_inverse=True)[1]
        count = 0
        while block.max() + 1 != count:
            count = block.max() + 1
            block = np.unique(np.column_stack((block, block[table])), axis=0, return_inverse=True)[1].reshape(-1)
        sample = np.unique(block, return_index=True)[1]
        order = sorted(range(len(sample)), key=lambda b: (b != block[0], bool(kinds[sample[b]])))
        width = 1 << (table.shape[1] - 1).bit_length()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order)) * width
        steps = np.zeros((len(order), width), np.int64)
        steps[:, :table.shape[1]] = number[block[table[sample[order]]]]
        self.steps = steps.reshape(-1).tolist()
        self.kinds = {int(number[b]): kinds[sample[b]] for b in order if kinds[sample[b]]}
        self.first_final = min(self.kinds)
        # From a dead state no match can be reached.
        stuck = (steps[:, :table.shape[1]] == np.arange(len(order))[:, None] * width).all(axis=1)
        self.dead = next((int(k) * width for k in np.flatnonzero(stuck) if k * width not in self.kinds), -1)

    def longest(self, text: bytes, places: range) -> int:
        """How many bytes of ``text``, read at ``places``, the longest match takes, or -1."""
        state, size, classes = 0, -1, self.classes
        for count, at in enumerate(places, 1):
            state = self.steps[state | classes[text[at]]]
            if state == self.dead:
                break
            if state >= self.first_final:
                size = count
        return size


class Scanner:
    """All rules compiled together, with small automata to find where a match starts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self._search = Automaton([(r.sought, r.any_case) for r in rules], anywhere=True)
        self._single = [
            (Automaton([(r.sought, r.any_case)], anywhere=False, backwards=True),
             Automaton([(r.pattern, r.any_case)], anywhere=False),
             Automaton([(r.head, r.any_case)], anywhere=False) if r.head else None) for r in rules]

    def match_ends(self, text: bytes) -> list[tuple[int, int]]:
        """In one pass over ``text``: each place (exclusive) where a match can end, with the
        automaton's state there."""
        search = self._search
        steps, final, state, found = search.steps, search.first_final, 0, []
        for at, byte in enumerate(text.translate(search.classes), 1):
            state = steps[state | byte]
            if state >= final:
                found.append((at, state))
        return found

    def scan(self, text: bytes) -> list[tuple[int, int, int]]:
        """Leftmost, longest, non-overlapping matches of each rule: (start, rule number, end),
        ordered, as byte offsets."""
        spans, done = [], [0] * len(self.rules)
        for at, state in self.match_ends(text):
            for k in self._search.kinds[state]:
                if at <= done[k]:
                    continue
                back, forward, head = self._single[k]
                size = back.longest(text, range(at - 1, done[k] - 1, -1))
                if size < 0:
                    continue
                rest = range(at - size, len(text))
                done[k] = rest.start + forward.longest(text, rest)
                value = rest.start + (head.longest(text, rest) if head else 0)
                if done[k] - value >= self.rules[k].least:
                    spans.append((rest.start, k, done[k]))
        return sorted(spans)


@lru_cache
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules, made once; tasks receive the finished automata."""
    return Scanner(rules)


def _scan_batches(scanner: Scanner):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                raw, at, chars, spans = text.as_py(), 0, 0, []
                for start, k, end in scanner.scan(raw):
                    # Matches are ASCII, so only the text before a match needs counting.
                    chars += len(raw[at:start].decode("utf-8", "replace")) if start >= at else start - at
                    at = start
                    spans.append({"kind": scanner.rules[k].kind, "start": chars, "end": chars + end - start})
                found.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, _SPANS)], names=["doc_id", "spans"])

    return run


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` of secrets in each whole text: an array of (kind, start, end) in
    code points, end exclusive, by start and then in the order of ``rules``.

    Matches of one rule don't overlap; those of different rules may. Null and empty texts
    have no spans. Repeated rows and rows without doc_id are scanned like all others. An
    empty table gives an empty one.
    """
    return texts_as_bytes(docs).mapInArrow(
        _scan_batches(scanner_for(rules)), "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of the three base kinds, their SHA-256 as text, and the
    spans of all kinds."""
    base = ", ".join(f"'{rule.kind}'" for rule in BASE_RULES)

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, string(s.start), string(s.end))), ',')"

    count = "cast(size(filter(spans, s -> s.kind = '{0}')) as bigint) as n_{0}"
    return find_secrets(docs).selectExpr(
        "doc_id", *[count.format(rule.kind) for rule in BASE_RULES],
        f"sha2({listed(f'filter(spans, s -> s.kind in ({base}))')}, 256) as base_sha256", f"{listed('spans')} as spans")


def secret_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return secret_report(read_table(spark, data_dir, "documents"))
