"""Plain-Python versions of what the operators compute, for comparison on small data."""

from __future__ import annotations

import re
import zlib

SPACE = re.compile(r"[ \t-\r]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(lower(text or "")) if w]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = words(text)
    if not found:
        return set()
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))}


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """The smallest id that similar texts lead to, by comparing all pairs."""
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}
    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())
