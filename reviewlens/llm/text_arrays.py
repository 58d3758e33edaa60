"""Texts of an Arrow batch as one byte array, for vectorised work inside a task.

White space and every other separator used here is ASCII, so UTF-8 bytes can be
cut without decoding.  Sequences are compared by 64-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4_000_000  # a longer text is a chunk of its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of successive runs of rows; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Bits of ``h`` spread over the whole 64-bit range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each half-open range; unsigned values wrap."""
    kind = values.dtype if values.dtype.kind in "fu" and values.dtype.itemsize == 8 else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=total[1:])
    return total[ends] - total[starts]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the sequence of ``values`` in each half-open range."""
    global _powers
    if _powers.shape[1] <= len(values):
        steps = np.empty((2, max(len(values) + 1, CHUNK_BYTES)), np.uint64)
        steps[0], steps[1], steps[:, 0] = _BASE, _INVERSE, 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    up, down = _powers
    weighted = (values.astype(np.uint64) + np.uint64(1)) * up[: len(values)]
    return mixed(sums(weighted, starts, ends) * down[starts] + (ends - starts).astype(np.uint64))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    begins[edge] = inside[edge + 1]
    ends = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last + 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, offsets)
