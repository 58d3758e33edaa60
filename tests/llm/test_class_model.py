"""Class-conditional character models against plain calculations.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm.class_model import ORDER, best_passages, gram_odds, learned_odds
from reviewlens.llm.ngrams import grams
from reviewlens.llm.text_arrays import chunks


def coded(texts):
    [(_, data, offsets)] = chunks(pa.array(texts))
    return grams(data, offsets, ORDER)


def text(rng, letters, words=60):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


def test_classes_without_common_words_are_told_apart():
    rng = random.Random(1)
    classes = [[text(rng, letters) for _ in range(40)] for letters in ("bcdfghjk", "aeioulmn")]
    model = learned_odds({c: np.unique(coded(texts[:20])[0].astype(np.int64), return_counts=True) for c, texts in enumerate(classes)})
    below, above = ([gram_odds(model, coded([t])[0]).mean() for t in texts[20:]] for texts in classes)
    assert max(below) < 0 < min(above)


def test_a_model_without_texts_favours_neither_class():
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    assert not gram_odds(learned_odds({0: none, 1: none}), coded(["some words"])[0]).any()


@pytest.mark.parametrize("length", [1, 3, 8])
def test_best_passage(length):
    rng = np.random.default_rng(2)
    sizes = [0, 1, 3, 20, 0, 7, 0]
    first = np.concatenate([[0], np.cumsum(sizes)])
    odds = rng.normal(size=first[-1])
    wanted = [
        max((odds[i : min(i + length, b)].sum() / length for i in range(a, b)), default=0) for a, b in zip(first, first[1:])
    ]
    assert best_passages(odds, first, length) == pytest.approx(wanted)
