"""NumPy views of Arrow text columns: word hashes, shingle sets and packed integers.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than the six ASCII
white-space characters, with A-Z lower-cased; it is identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A"):ord("Z") + 1] += _U(32)
    return mix((folded + _U(1)) * _U(_BASE)) | _U(1)


_CODES = _byte_codes()
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(WHITE_SPACE)] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the n + 1 offsets of its rows.

    Null rows must have been replaced by empty ones.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lay separate byte strings out as :func:`text_bytes` does."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows with the given n + 1 offsets into runs of at most ``size``; a longer row
    is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def _break_after(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that is no inner part of a word."""
    limit = int(offsets[np.searchsorted(offsets, at)])
    step = 1 << 12
    while at < limit:
        gaps = np.flatnonzero(~_SOLID[data[at:min(at + step, limit)]])
        if len(gaps):
            return at + int(gaps[0])
        at += step
        step *= 2
    return limit


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the n + 1 offsets of each text's words.

    The work arrays stay small however long the texts are: the bytes are read in
    segments that end between words.
    """
    found, counts = [], np.zeros(len(offsets) - 1, np.int64)
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = _break_after(data, offsets, min(start + _SEGMENT, end))
        part = data[start:stop]
        solid = _SOLID[part]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, stop)] - start
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers[:len(part)], out=sums[1:])
        found.append(mix((sums[ends] - sums[begins]) * inverses[begins]))
        owner = np.searchsorted(offsets, begins + start, "right") - 1
        counts += np.bincount(owner, minlength=len(counts))
        start = stop
    bounds = np.zeros(len(offsets), np.int64)
    np.cumsum(counts, out=bounds[1:])
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds


def _combined(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` successive words."""
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * _U(0xD6E8FEB86659FD93) + words[k:k + len(out)]
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    runs = _combined(words, width) if len(words) >= width else words[:0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        else:
            yield _combined(words[a:b], b - a) if b > a else words[:0]


def pack_integers(values: np.ndarray, width: int = 8) -> bytes:
    """Compress integers by their byte planes; small numbers take little room."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack_integers(packed: bytes, count: int, width: int = 8) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    if count:
        planes = pa.decompress(packed, count * width, "zstd", asbytes=True)
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return out.reshape(-1).view("<u8")


def runs_of_equal(ordered: np.ndarray) -> np.ndarray:
    """Start positions of the runs of equal values in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))
