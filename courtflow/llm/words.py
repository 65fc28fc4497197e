"""Words of many texts at once: boundaries and 64-bit hashes from the texts' bytes.

The hashes depend on nothing but the bytes, so every executor gives the same
word the same number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed together; a longer text is a block of its own.
BLOCK = 1 << 20
#: Bytes that part words, and A-Z as a-z with every other byte as it is.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all of its 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts.  Those of text ``k`` are ``first[k]`` to ``first[k + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def find_words(texts: list[bytes], parts: np.ndarray = SPACE, points: bool = False, accents: bool = False) -> Words:
    """Split texts at the bytes that ``parts`` marks, and hash their lower-cased words.

    With ``points`` a point or comma between digits belongs to the number.  With
    ``accents`` the capitals from À to Þ are lower-cased as well.
    """
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths)
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[1:] = ~parts[raw]
    if points:
        digit = (raw >= 48) & (raw <= 57)
        inside[2:-1] |= digit[:-2] & digit[2:] & ((raw[1:-1] == 44) | (raw[1:-1] == 46))
    inside[ends] = 0
    edges = np.diff(inside)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    folded = LOWER[raw]
    if accents:
        folded[1:] += 32 * ((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)).astype(np.uint8)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[stop] - sums[start]) * powers(INVERSE, len(raw))[start])
    first = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(raw, start, stop, first, hashes)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out + hashes[k : k + n]) * np.uint64(BASE)
    return mix(out)


def blocks(rows: Iterable[tuple[object, str | None]]) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and UTF-8 texts in blocks of about ``BLOCK`` bytes; a null text is empty."""
    keys, texts, held = [], [], 0
    for key, text in rows:
        keys.append(key)
        texts.append((text or "").encode())
        held += len(texts[-1])
        if held >= BLOCK:
            yield keys, texts
            keys, texts, held = [], [], 0
    if keys:
        yield keys, texts
