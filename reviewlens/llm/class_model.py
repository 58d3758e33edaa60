"""Class-conditional Kneser-Ney models over characters, for two classes of texts.

Single characters are counted over both classes together.  Each class builds its
n-grams on them: it discounts its own counts and gives what that frees to the
next shorter n-gram.  What a class has never seen thus ends in counts that both
share, and rare expressions favour neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.ngrams import BITS, count_grams, grams, kneser_ney, look_up, probabilities
from reviewlens.llm.text_arrays import chunks, sums

ORDER = 5
SHARED_ORDER = 1  # up to this length, n-grams are counted over both classes together
MAX_LABELLED_ROWS = 200_000  # labelled texts a model is fitted on, the lowest by a hash of doc_id


@dataclass
class OddsLevel:
    """Log-odds of class 1 for the n-grams seen at one order, and what their contexts add for unseen ones."""

    grams: np.ndarray
    odds: np.ndarray
    contexts: np.ndarray
    context_odds: np.ndarray


@dataclass
class ClassModel:
    """Log-odds by order, the longest n-grams first; then a logistic curve."""

    levels: list[OddsLevel]
    passage: int | None = None
    slope: float = 0.0
    intercept: float = 0.0


def learned_odds(counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> ClassModel:
    """Model from each class's n-grams and their counts."""
    codes, at = np.unique(np.concatenate([counts[c][0] for c in (0, 1)]), return_inverse=True)
    n = np.bincount(at, np.concatenate([counts[c][1] for c in (0, 1)]), len(codes)).astype(np.int64)
    shared = kneser_ney(codes, n, ORDER)[:SHARED_ORDER]
    own = []
    for c in (0, 1):
        order = np.argsort(counts[c][0])
        own.append(kneser_ney(counts[c][0][order], counts[c][1][order], ORDER, shared))
    levels = []
    for k in range(ORDER, SHARED_ORDER, -1):
        seen = np.union1d(own[0][k - 1].grams, own[1][k - 1].grams)
        contexts = np.unique(seen >> BITS)
        log_p = [np.log(probabilities(m[:k], seen)) for m in own]
        log_backoff = [np.log(look_up(m[k - 1].contexts, m[k - 1].backoff, contexts, 1.0)) for m in own]
        levels.append(OddsLevel(seen, log_p[1] - log_p[0], contexts, log_backoff[1] - log_backoff[0]))
    return ClassModel(levels)


def gram_odds(model: ClassModel, codes: np.ndarray) -> np.ndarray:
    """Log-odds of class 1 for the last character of each n-gram after the others."""
    odds, left = np.zeros(len(codes)), np.arange(len(codes))
    for k, level in zip(range(ORDER, SHARED_ORDER, -1), model.levels):
        here = codes[left] & ((1 << BITS * k) - 1)
        known = look_up(level.grams, level.odds, here, np.nan)
        unseen = np.flatnonzero(np.isnan(known))
        known[unseen] = look_up(level.contexts, level.context_odds, here[unseen] >> BITS, 0.0)
        odds[left] += known
        left = left[unseen]
    return odds


def best_passages(odds: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The highest sum of ``length`` neighbours in each text, divided by ``length``; 0 for a text without n-grams."""
    n = np.diff(first)
    running = np.concatenate([[0], np.cumsum(odds)])
    begin = np.arange(len(odds))
    sums_from = running[np.minimum(begin + length, np.repeat(first[1:], n))] - running[:-1]
    best = np.zeros(len(n))
    if len(odds):
        best[n > 0] = np.maximum.reduceat(sums_from, first[:-1][n > 0]) / length
    return best


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of P(y = 1) by Newton's method, lightly held towards a flat curve."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * w
        hessian = (design.T * (p * (1 - p))) @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def mean_odds(docs: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``odds``: the difference of the classes' log-likelihoods a character, 0 for tiny texts.

    A model for passages gives the difference in the text's highest passage, so
    a few telling words stand out in a text of any length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            parts = [np.zeros(0)]
            for _, data, offsets in chunks(batch.column("text")):
                codes, first = grams(data, offsets, ORDER)
                odds = gram_odds(m, codes)
                if m.passage is None:
                    parts.append(sums(odds, first[:-1], first[1:]) / np.maximum(np.diff(first), 1))
                else:
                    parts.append(best_passages(odds, first, m.passage))
            columns = [batch.column(c) for c in keep] + [pa.array(np.concatenate(parts))]
            yield pa.record_batch(columns, names=[*keep, "odds"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*keep, "text").mapInArrow(score, ", ".join([*fields, "odds double"]))


def fit(docs: DataFrame, labels: DataFrame, fold: Column, passage: int | None = None) -> ClassModel:
    """Model of ``labels`` (doc_id, label 0 or 1) on the texts of ``docs``.

    With a length in characters as ``passage``, texts are judged by their highest
    passage (see ``mean_odds``).

    ``fold`` is a condition on doc_id: rows where it holds set the logistic
    curve, the others are counted, so the curve is fitted on unseen texts.
    At most ``MAX_LABELLED_ROWS`` labels are used.  Without rows of both classes
    every score is the share of class 1.
    """
    known = labels.filter("label in (0, 1)").dropna().select("doc_id", F.col("label").cast("int"))
    sample = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED_ROWS)
    labelled = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text", fold.alias("tunes"))
    counted = count_grams(labelled.filter("not tunes"), ORDER).toArrow()
    label, codes, n = (counted.column(c).to_numpy() for c in ("label", "gram", "n"))
    model = learned_odds({c: (codes[label == c], n[label == c]) for c in (0, 1)})
    model.passage = passage
    tuned = mean_odds(labelled.filter("tunes"), model, ["label"]).toArrow()
    x, y = (tuned.column(c).to_numpy().astype(float) for c in ("odds", "label"))
    if len(y):
        model.slope, model.intercept = logistic(x, y)
    return model


def probability(model: ClassModel, odds: Column) -> Column:
    return 1 / (1 + F.exp(-(odds * model.slope + model.intercept)))
