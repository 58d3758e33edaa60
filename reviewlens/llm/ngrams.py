"""Kneser-Ney character models, counted by Spark and kept as sorted arrays.

Text is read as a sequence of 64 symbols, so an n-gram is a number of 6n bits
and a model of order 4 has at most 2**24 entries however large the corpus is.
Every text is counted whole; tasks send each distinct n-gram once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import chunks

BITS = 6
_MERGE_AT = 4_000_000  # distinct n-grams a task gathers before merging them


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters by case, white space, digits, some punctuation, the rest by remainder."""
    symbol = np.array([58 + b % 6 if b >= 0x80 else 57 for b in range(256)], np.uint8)
    symbol[ord("a") : ord("z") + 1] = range(26)
    symbol[ord("A") : ord("Z") + 1] = range(26, 52)
    symbol[ord("0") : ord("9") + 1] = 52
    symbol[[0x20, *range(0x09, 0x0E)]] = 53
    symbol[ord(".")], symbol[ord(",")], symbol[ord("!")] = 54, 55, 56
    return symbol


SYMBOLS = _symbols()


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that lie within one text, and the index of each text's first one (one more at the end)."""
    n = max(len(data) - order + 1, 0)
    codes = np.zeros(n, np.uint32 if order * BITS <= 32 else np.uint64)
    symbols = SYMBOLS[data]
    for k in range(order):
        codes <<= BITS
        codes |= symbols[k : n + k]
    inside = np.ones(n, bool)
    for k in range(1, order):  # those that start fewer than ``order`` bytes before the next text
        at = offsets[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    length = np.maximum(np.diff(offsets) - order + 1, 0)
    return codes[inside], np.concatenate([[0], np.cumsum(length)])


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    all_codes, all_counts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(all_codes, kind="stable")
    all_codes = all_codes[order]
    first = np.flatnonzero(np.concatenate([[True], all_codes[1:] != all_codes[:-1]]))
    return all_codes[first], np.add.reduceat(all_counts[order], first)


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """Counts (label, gram, n) of the n-grams in all texts of ``docs`` (label int, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for row, data, offsets in chunks(batch.column("text")):
                codes, first = grams(data, offsets, order)
                here = labels[row : row + len(offsets) - 1]
                for label in np.unique(here):
                    own = codes[np.repeat(here == label, np.diff(first))]
                    got, n = np.unique(own, return_counts=True)
                    if len(got):
                        have = held.setdefault(int(label), ([], []))
                        have[0].append(got)
                        have[1].append(n)
                        if len(have[0]) > 1 and sum(map(len, have[0])) > _MERGE_AT:
                            merged = _merged(*have)
                            held[int(label)] = ([merged[0]], [merged[1]])
        for label, have in held.items():
            codes, n = _merged(*have)
            for at in range(0, len(codes), 100_000):
                part = codes[at : at + 100_000].astype(np.int64)
                yield pa.record_batch(
                    [np.full(len(part), label, np.int32), part, n[at : at + 100_000].astype(np.int64)],
                    names=["label", "gram", "n"],
                )

    counted = docs.select(F.col("label").cast("int"), "text").mapInArrow(count, "label int, gram long, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """One order of a model: n-grams with their probabilities, contexts with the weight of their backoff."""

    grams: np.ndarray
    p: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Value of each wanted key in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more."""
    n = [max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.1, (0.95, 1.9, 2.8))


def discounted(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of each n-gram within its context; the contexts; the share left to their backoff."""
    contexts, at = np.unique(codes >> BITS, return_inverse=True)
    total = np.bincount(at, counts, len(contexts))
    off = discounts(counts)[np.minimum(counts, 3).astype(int) - 1]
    return (counts - off) / total[at], contexts, np.bincount(at, off, len(contexts)) / total


def kneser_ney(codes: np.ndarray, counts: np.ndarray, order: int, below: Sequence[Level] = ()) -> list[Level]:
    """Interpolated model from the sorted n-grams of the highest order; the lowest order comes first.

    The lowest orders are taken from ``below``, if given; it must know their n-grams.
    """
    tables = [(codes.astype(np.int64), counts)]
    for k in range(order - 1, 0, -1):  # lower orders count the different symbols seen before a gram
        tables.insert(0, np.unique(tables[0][0] & ((1 << BITS * k) - 1), return_counts=True))
    levels = list(below)
    for k, (grams_k, counts_k) in enumerate(tables[len(below) :], len(below) + 1):
        share, contexts, backoff = discounted(grams_k, counts_k)
        at = np.searchsorted(contexts, grams_k >> BITS)
        lower = look_up(levels[-1].grams, levels[-1].p, grams_k & ((1 << BITS * (k - 1)) - 1), 0) if levels else 1 / (1 << BITS)
        levels.append(Level(grams_k, share + backoff[at] * lower, contexts, backoff))
    return levels


def probabilities(levels: list[Level], wanted: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last symbol after the others."""
    if not levels:
        return np.full(len(wanted), 1 / (1 << BITS))
    top = levels[-1]
    p = look_up(top.grams, top.p, wanted, -1)
    unseen = np.flatnonzero(p < 0)
    if len(unseen):
        rest = wanted[unseen].astype(np.int64)
        lower = probabilities(levels[:-1], rest & ((1 << BITS * (len(levels) - 1)) - 1))
        p[unseen] = look_up(top.contexts, top.backoff, rest >> BITS, 1) * lower
    return p
