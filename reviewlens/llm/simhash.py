"""64-bit SimHash fingerprints as column expressions.

A fingerprint's bit is the majority of that bit over the hashes of all
features, so similar feature sets differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LANE = 21  # three counters share a long, each for up to two million features
_SPREAD = 1 | 1 << 20 | 1 << 40
_LOWEST = 1 | 1 << 21 | 1 << 42


def bit_sums(feature: Column) -> Column:
    """Aggregate that counts each bit of the hashes ``feature``, as a struct of 22 packed sums and ``n``."""
    thirds = [F.shiftrightunsigned(feature, 3 * j).bitwiseAND(7) for j in range(22)]
    sums = [F.sum((bits * _SPREAD).bitwiseAND(_LOWEST)).alias(f"s{j}") for j, bits in enumerate(thirds)]
    return F.struct(*sums, F.count(feature).alias("n"))


def fingerprint(sums: Column) -> Column:
    """The fingerprint of a ``bit_sums`` struct."""
    bits = []
    for bit in range(64):
        ones = F.shiftrightunsigned(sums[f"s{bit // 3}"], _LANE * (bit % 3)).bitwiseAND((1 << _LANE) - 1)
        value = 1 << bit if bit < 63 else -(1 << 63)
        bits.append(F.when(ones * 2 > sums["n"], F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def block_keys(print_: Column, blocks: int, equal: int) -> Column:
    """Keys of all choices of ``equal`` out of ``blocks`` blocks of a fingerprint.

    Fingerprints that differ in at most ``blocks - equal`` bits share a key.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [
        F.shiftrightunsigned(print_, low).bitwiseAND((1 << high - low) - 1) for low, high in zip(edges, edges[1:])
    ]
    return F.array(*[F.xxhash64(F.lit(i), *[part[b] for b in chosen]) for i, chosen in enumerate(combinations(range(blocks), equal))])


def blocks_of(print_: Column) -> list[Column]:
    """The four 16-bit blocks of a fingerprint, each a number of its own range."""
    return [F.shiftrightunsigned(print_, 16 * i).bitwiseAND(0xFFFF) + (i << 16) for i in range(4)]


def near_blocks(print_: Column, radius: int) -> Column:
    """All values of ``blocks_of`` at most ``radius`` bits from those of a fingerprint.

    Fingerprints that differ in fewer than ``4 * (radius + 1)`` bits have such a block in common.
    """
    masks = F.lit([mask for mask in range(1 << 16) if mask.bit_count() <= radius])
    return F.flatten(F.array(*[F.transform(masks, block.bitwiseXOR) for block in blocks_of(print_)]))


def hamming(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))
