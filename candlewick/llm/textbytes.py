"""Whole texts of an Arrow column as one byte array: words, hashes and shingles by numpy.

The functions work on slices of an Arrow batch of about ``SLICE_BYTES`` bytes (single longer
texts form a slice of their own), so a Python worker holds a bounded number of arrays whatever
the batch size. Hashes are polynomial in an odd base modulo 2**64 and finished with a mixer;
they depend on the text only, so every executor gets the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept per worker and grown when needed."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 8 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of a text or binary column; null values
    count as empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2]
            else np.empty(0, np.uint8))
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space) and, per text, the index of
    its first word, with the number of words last."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] > inside[:-1]
    ends = inside[1:] < inside[:-1]
    # A word also begins and ends where one text meets the next.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    starts[both] = True
    ends[both] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span [start, end)."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text each belongs to. A text with fewer
    words gives its whole sequence as one shingle; one without words gives none."""
    counts = np.diff(first)
    texts = np.arange(len(counts))
    long = counts >= size
    owner = np.repeat(texts[long], counts[long] - size + 1)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts[long] - size + 1)
                                               - (counts[long] - size + 1), counts[long] - size + 1)
    at = first[owner] + number
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[at + k] if len(at) else total
    short = np.flatnonzero((counts > 0) & ~long)
    extra = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        extra[has] = extra[has] * _BASE + words[first[short[has]] + k]
    extra = extra ^ (counts[short].astype(np.uint64) << np.uint64(56))
    return mix(np.concatenate([total, extra])), np.concatenate([owner, short])


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each text in rising order, the text each belongs to, and how
    often each occurs there."""
    order = np.argsort(owner, kind="stable")
    hashes = hashes[order]
    counts = np.bincount(owner, minlength=texts)
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends):   # many small sorts are faster than a large one
        hashes[a:b].sort()
    owner = np.repeat(np.arange(texts), counts)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return hashes[at], owner[at], np.diff(at, append=len(hashes))
