"""Edit distances of many pairs of strings at once, for pairs expected to be close.

A column of the table of distances is held as one bit for each step up or down
between neighbouring cells (Myers 1999), and only for the diagonals that the
allowed edits can reach (Hyyro 2003).  All pairs of a batch move through their
strings together, one letter at a time; long pairs go one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

FULL = np.uint64(2**64 - 1)
LONG = 2000  # letters; longer pairs are too few to move together
MOST_REACH = 256  # edits that a band of eight words holds


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter as a small number from 1, all texts in a row, and where each text starts (one more at the end)."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    used = np.zeros(int(letters.max(initial=0)) + 1, bool)
    used[letters] = True
    number = np.cumsum(used)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    return number.astype(np.min_scalar_type(int(number[-1])))[letters], starts


def _table(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: int, width: int) -> np.ndarray:
    """One row a text: ``before`` zeros, its letters, and zeros up to ``width``."""
    rows = np.zeros((len(starts), width), letters.dtype)
    row = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[row, before + at] = letters[starts[row] + at]
    return rows


def _carried(total: np.ndarray, over: np.ndarray) -> np.ndarray:
    """``total`` with the carries of words that ran ``over`` added to the next words."""
    # A carry runs on through full words, as it does through ones when these are added up as bits.
    full = np.packbits(total == FULL, axis=1, bitorder="little").astype(np.uint16)
    into = (np.packbits(over, axis=1, bitorder="little").astype(np.uint16) << 1) + full ^ full
    return total + np.unpackbits(into.astype(np.uint8), axis=1, count=total.shape[1], bitorder="little")


def _distances(long: np.ndarray, short: np.ndarray, n_long: np.ndarray, n_short: np.ndarray, words: int) -> np.ndarray:
    """Edit distances, right where they are below ``32 * words``.  Pairs come with the longest ``short`` first."""
    bits, one = 64 * words, np.uint64(1)
    down = np.packbits(np.arange(bits) >= bits // 2, bitorder="little").view(np.uint64)
    plus = np.tile(down, (len(long), 1))
    minus = np.zeros_like(plus)
    distance = n_long - n_short
    word, bit = np.divmod(np.minimum(bits // 2 + distance, bits - 1), 64)
    bit, row = bit.astype(np.uint64), np.arange(len(long))
    left = np.searchsorted(-n_short, -np.arange(short.shape[1]), "left")  # pairs that still have a letter
    for i, n in enumerate(left):
        plus, minus = plus[:n], minus[:n]
        equal = np.packbits(long[:n, i : i + bits] == short[:n, i, None], axis=1, bitorder="little").view(np.uint64)
        total = (equal & plus) + plus
        if words > 1:
            total = _carried(total, total < plus)
        same = (total ^ plus) | equal | minus  # cells equal to the one before on their diagonal
        distance[:n] += 1 - (same[row[:n], word[:n]] >> bit[:n] & one).astype(np.int64)
        right, back = minus | ~(same | plus), same & plus
        lower = same >> one
        if words > 1:
            lower[:, :-1] |= same[:, 1:] << np.uint64(63)
        plus, minus = back | ~(lower | right), lower & right
    return distance


def _distance(long: np.ndarray, short: np.ndarray) -> int:
    """Edit distance of one pair, each column of the table being one large integer."""
    bits = len(long)
    every, last = (1 << bits) - 1, bits - 1
    places = {x: int.from_bytes(np.packbits(long == x, bitorder="little").tobytes(), "little") for x in np.unique(short).tolist()}
    plus, minus, distance = every, 0, bits
    for x in short.tolist():
        equal = places[x]
        same = (((equal & plus) + plus) ^ plus | equal | minus) & every
        right, back = minus | every ^ (same | plus), same & plus
        distance += (right >> last) - (back >> last)
        right = right << 1 & every | 1
        plus, minus = back << 1 & every | every ^ (same | right), same & right
    return distance


def close_pairs(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """Whether each string of ``a`` is at most ``most`` edits from that of ``b``."""
    letters, starts = _letters(a + b)
    n = np.diff(starts).reshape(2, -1)
    of = starts[:-1].reshape(2, -1)
    swap = n[0] < n[1]
    n_long, n_short = np.where(swap, n[::-1], n)
    long, short = np.where(swap, of[::-1], of)
    close, words = n_long - n_short <= most, 1
    single = (n_short > LONG) | (most >= MOST_REACH)
    for i in np.flatnonzero(close & single):
        pair = letters[long[i] : long[i] + n_long[i]], letters[short[i] : short[i] + n_short[i]]
        close[i] = _distance(*pair) <= most[i]
    undecided = np.flatnonzero(close & ~single)
    while len(undecided):
        # Most pairs are decided in a narrow band; the others try one twice as wide.
        reach = 32 * words
        undecided = undecided[np.argsort(-n_short[undecided], kind="stable")]
        width = int(n_short[undecided[0]])
        distance = _distances(
            _table(letters, long[undecided], n_long[undecided], reach, reach + max(width + reach, int(n_long[undecided].max()))),
            _table(letters, short[undecided], n_short[undecided], 0, width),
            n_long[undecided],
            n_short[undecided],
            words,
        )
        found = distance <= np.minimum(most[undecided], reach - 1)
        close[undecided] = found
        undecided = undecided[~found & (most[undecided] >= reach)]
        words *= 2
    return close


@F.arrow_udf(BooleanType())
def edits_within(a: pa.Array, b: pa.Array, most: pa.Array) -> pa.Array:
    """Whether the strings ``a`` and ``b`` are at most ``most`` edits apart."""
    return pa.array(close_pairs(a.to_pylist(), b.to_pylist(), most.to_numpy(zero_copy_only=False).astype(np.int64)))
