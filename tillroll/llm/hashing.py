"""Words of many texts at once, as arrays of 64-bit hashes.

Arrow hands a task the UTF-8 bytes of a whole batch in one buffer. Words are found and
hashed there with array operations, in slices, without making a Python string per word.
Arrays over the bytes of a slice take some 36 times its size, in every worker at once,
so slices are half a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def _base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        ramp = np.full(max(size, SLICE_BYTES), _BASE, dtype=np.uint64)
        back = np.full(len(ramp), pow(_BASE, -1, 2**64), dtype=np.uint64)
        ramp[0] = back[0] = 1
        _powers[:] = [np.multiply.accumulate(ramp), np.multiply.accumulate(back)]
    return _powers[0], _powers[1]


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, bounds) for runs of rows of about ``SLICE_BYTES``; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        yield row, content[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


def words(content: np.ndarray, bounds: np.ndarray, values: np.ndarray = FOLDED,
          breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, first word of each row) of the words of a slice.

    Words are runs of bytes outside ``breaks``, by default space and U+0009 to U+000D.
    ``values`` says which bytes count as equal: ``FOLDED`` lower-cases A-Z, ``EXACT`` does
    not. Row ``i`` owns the words ``first[i]:first[i + 1]``.
    """
    inside = ~breaks[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[opening] = inside[opening]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, first
    up, down = _base_powers(len(content))
    terms = values[content]
    terms *= up[:len(content)]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, starts) * down[starts]), starts, first


def stems(content: np.ndarray, starts: np.ndarray, size: int, values: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word; a shorter word has the hash of the whole word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _base_powers(len(content))
    terms = np.r_[np.where(breaks[content], np.uint64(0), values[content]) * up[:len(content)], np.uint64(0)]
    stops = np.minimum(starts + size, np.r_[starts[1:], len(content)])
    return mix(np.add.reduceat(terms, np.stack([starts, stops], axis=1).reshape(-1))[::2] * down[starts])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row: the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one shingle, its whole sequence; a row without words none.
    """
    runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = (runs + hashes[k:k + len(runs)]) * np.uint64(_BASE)
    runs = mix(runs)
    result = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= size:
            result.append(np.unique(runs[begin:end - size + 1]))
        elif end > begin:
            short = np.array([end - begin], dtype=np.uint64)
            for at in range(begin, end):
                short = mix(short + hashes[at:at + 1])
            result.append(short)
        else:
            result.append(np.zeros(0, dtype=np.uint64))
    return result
