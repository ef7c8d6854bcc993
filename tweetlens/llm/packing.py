"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window first fills whole windows of its own. The remaining pieces
are placed longest first, each in the open window with the least room that still holds it.
A segment tree over the amounts of room finds that window in a few steps.

Tasks pack their own documents in groups of a bounded number of tokens, so a group fits in
memory, and windows never span groups.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tweetlens.llm.tables import texts_as_bytes
from tweetlens.session import read_table

WINDOW = 4096
END_ID = 2
GROUP_TOKENS = 2 << 20
TOKENIZER = "word_bpe_49k.json"
_REMEMBERED = 300_000
_PIECES_PER_BATCH = 512
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-įı-ɏ]+")
_PARTS = re.compile("[a-zß-öø-ɏ\u0250-\u02af\u2c65\u2c66]+|[0-9]|[^a-z0-9ß-öø-ɏ\u0250-\u02af\u2c65\u2c66]+")
# Byte-level tokenizers write the bytes that have no visible Latin-1 character as the
# characters from U+0100 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_VISIBLE = {b: 256 + n for n, b in enumerate(_HIDDEN)}


class WordTokenizer:
    """Token ids for a tokenizer that drops white space, ignores case, and treats runs of
    letters, single digits and runs of other characters apart.

    Such a tokenizer gives a text the ids of its words, one after the other, so each distinct
    word is encoded once and remembered. Words of ASCII and accented Latin letters need no
    normalisation: their parts go straight to the tokenizer's model. Words with an apostrophe,
    which can hold a contraction, or with a special token take the whole way.

    The words met last are remembered in two layers of bounded size. When the upper layer is
    full it becomes the lower one, so words in use survive and the others are forgotten.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of one part, whose bytes the model reads as visible characters."""
        visible = part if part.isascii() else part.encode().decode("latin-1").translate(_VISIBLE)
        found = [t.id for t in self.model.tokenize(visible)]
        self.parts[part] = ids = struct.pack(f"<{len(found)}I", *found)
        return ids

    def _word(self, raw: bytes) -> bytes:
        word = raw.decode("utf-8", "replace")
        if _PLAIN.fullmatch(word) and "<|" not in word:
            known = self.parts
            return b"".join([known.get(p) or self._part(p) for p in _PARTS.findall(word.lower())])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > _REMEMBERED:
            self.earlier, self.words = self.words, {}
        if len(self.parts) > _REMEMBERED:
            self.parts.clear()
        words, known, earlier = text.split(), self.words, self.earlier
        for word in set(words).difference(known):
            ids = earlier.get(word)
            known[word] = self._word(word) if ids is None else ids
        return b"".join([known[w] for w in words])


class OpenWindows:
    """Windows by the room they have left, with a segment tree that tells which amounts of
    room occur."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.occupied = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.occupied[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the smallest room of at least ``least``."""
        node = least + self.leaves
        if not self.occupied[node]:
            # Climb until a right-hand neighbour has a window, then go down on its left.
            while node > 1 and (node & 1 or not self.occupied[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.occupied[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place items of the given lengths into windows.

    Returns the pieces (item, start, length, window number, offset), and the number of
    windows. Each window is filled from 0 without gaps. Ties go to the earlier item.
    """
    pieces, used, rest = [], 0, []
    for item, length in enumerate(lengths):
        whole = length // window * window
        for start in range(0, whole, window):
            pieces.append((item, start, window, used, 0))
            used += 1
        if length > whole:
            rest.append((whole - length, item, whole))
    open_windows = OpenWindows(window)
    for negative, item, start in sorted(rest):
        length = -negative
        found = open_windows.take(length)
        if found is None:
            found = window, used
            used += 1
        room, number = found
        pieces.append((item, start, length, number, window - room))
        if room > length:
            open_windows.put(room - length, number)
    return pieces, used


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack_batches(definition, window: int, end_id: int, group_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(documents: list[tuple[int, bytes]], first: int) -> tuple[Iterator[pa.RecordBatch], int]:
        documents.sort(key=lambda d: (d[0] is None, d[0] or 0, d[1]))
        pieces, used = best_fit([len(ids) // 4 for _, ids in documents], window)

        def rows():
            for at in range(0, len(pieces), _PIECES_PER_BATCH):
                part = pieces[at:at + _PIECES_PER_BATCH]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*(
                    (documents[i][0], start, length, documents[i][1][4 * start:4 * (start + length)],
                     len(documents[i][1]) // 4, first + number, offset)
                    for i, start, length, number, offset in part)), _SCHEMA.types)], schema=_SCHEMA)

        return rows(), used

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        documents, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py()) + end
                documents.append((doc_id, ids))
                size += len(ids) // 4
                if size >= group_tokens:
                    rows, used = pack(documents, sequence)
                    yield from rows
                    sequence, documents, size = sequence + used, [], 0
        yield from pack(documents, sequence)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Cut and place all documents into sequences of at most ``window`` tokens.

    ``tokenizer_file`` is a local file that defines a tokenizer which drops white space; only
    the caller reads it. Each text's ids are followed by ``end_id``. Returns one row per
    piece: doc_id, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset (its place there).

    Null and empty texts consist of the end id alone. Repeated rows are packed one by one,
    rows without doc_id too. An empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    return texts_as_bytes(docs).mapInArrow(
        _pack_batches(definition, window, end_id, group_tokens),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packing_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into training sequences of 4096 tokens."""
    return packing_report(read_table(spark, data_dir, "documents"), default_tokenizer())
