"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the controls 9 to 13.  Texts are
handled in runs of a few megabytes, so memory does not grow with a partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Bytes of text handled at once; a longer text is handled alone.
RUN_BYTES = 2 << 20
#: Bytes whose running sum is taken at once when words are hashed.
HASH_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of some texts: the joined bytes, where each text starts and ends
    in them, and each word's text, place and hash."""

    data: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def runs(texts: Sequence[str | None], limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``limit`` characters each."""
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each byte range; the ranges ascend and don't overlap."""
    codes, out, i = _FOLDED if fold else _CODES, np.zeros(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BYTES, "right")))
        low, high = int(start[i]), int(end[j - 1])
        up, down = _powers(1 << max(18, int(high - low).bit_length()))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=total[1:])
        out[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * down[start[i:j] - low]
        i = j
    return mix(out)


def split_words(texts: Sequence[str | None], fold: bool = True) -> Words:
    """The words of ``texts``; with ``fold``, hashes take A-Z as a-z.  A null
    text has no words."""
    parts = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    text_end = np.cumsum(sizes + 1)
    text_start = text_end - sizes
    gap = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    counts = np.diff(np.searchsorted(start, np.append(text_start, len(data))))
    return Words(data, text_start, text_end, np.repeat(np.arange(len(parts)), counts), start, end,
                 span_hashes(data, start, end, fold))


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``size``-word window, in order.  A row with fewer
    words gives one shingle, its whole sequence."""
    n = len(hashes) - size + 1
    if n > 0:
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += hashes[k:k + n] * _PLACES[k]
        whole = row[:n] == row[size - 1:]
        full, full_row = mix(total[whole]), row[:n][whole]
    else:
        full, full_row = np.zeros(0, np.uint64), row[:0]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    counts = np.diff(np.append(first, len(row)))
    first, counts = first[counts < size], counts[counts < size]
    if not len(first):
        return full, full_row
    short = counts.astype(np.uint64) * _PLACES[-1]
    for k in range(size - 1):
        has = counts > k
        short[has] += hashes[first[has] + k] * _PLACES[k + 16]
    order = np.argsort(np.concatenate([full_row, row[first]]), kind="stable")
    return np.concatenate([full, mix(short)])[order], np.concatenate([full_row, row[first]])[order]


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z folded."""
    words = split_words(texts)
    values, row = shingles(words.hash, words.row, size)
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    return [distinct(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
