"""Word and shingle hashes of UTF-8 text, computed on whole Arrow buffers.

A word is a maximal run of characters other than the six ASCII white-space
characters; ``A``-``Z`` are lower-cased.  All functions work on the bytes of
many texts at once and hold a few arrays of one block's length, so memory does
not depend on the size of a batch.  Hashes are 64 bits wide: two different
words or shingles share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTE = np.arange(256)
IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes.

    Yields (row of the first text, bytes, text boundaries within the bytes).
    A text longer than ``limit`` makes a block of its own; NULL is empty.
    """
    if not len(texts):
        return
    texts = texts.fill_null("") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(len(data) + 1)[0][: len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start to its end, in their own case."""
    sums = byte_sums(data) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * _power_table(len(data) + 1)[1][starts])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    return (np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1])),
            np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the word hashes from each start to its end."""
    up, down = _power_table(len(words) + 1)
    found = []
    for own, rise, fall in ((words, up[: len(words)], down[starts]), (mix(words), up[: len(words)] ** 2, down[starts] ** 2)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * rise, dtype=np.uint64)])
        found.append(mix((sums[ends] - sums[starts]) * fall))
    return found[0], found[1]


def equal_run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The first of ``run_hashes`` for every run of ``size`` words."""
    up, down = _power_table(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * down[: len(words) - size + 1])


def word_hashes(data: np.ndarray, bounds: np.ndarray, *stems: int) -> tuple[np.ndarray, ...]:
    """Hash of every word, and per text the index of its first word.

    The second array has one more entry than there are texts.  For each number
    in ``stems``, a further array has the hashes of the words' first so many
    bytes.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), *[np.empty(0, np.uint64)] * len(stems)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = bounds[:-1][np.diff(bounds) > 0]
    first[edge] = inside[edge]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _power_table(len(data))
    sums = np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    whole, *parts = [mix((sums[np.minimum(ends, starts + size - 1)] - before) * down[starts])
                     for size in (len(data), *stems)]
    return whole, np.searchsorted(starts, bounds), *parts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.  Returned like ``word_hashes``.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(firsts[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + padded[at + k]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = np.uint64(counts[row])
        for word in words[firsts[row]: firsts[row + 1]]:
            own = np.uint64((int(own) * _BASE + int(word)) % (1 << 64))
        total[bounds[row]] = own
    return mix(total), bounds
