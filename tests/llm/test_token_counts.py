"""Token counts against the tokenizer library itself, on texts made up to be odd."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import token_counts, token_transducer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
PARTS = [
    " ", "  ", "\n", "\t", " ", "　", "\x85", "\x1f", "​", "'", "'s", "'re", "'ll", "'ve", "'m", "'x", "r", "e", "a", "the",
    "Ab", "9", "½", "é", "中", "!", "...", "\U0001f642", "́", "<|endoftext|>", "<|end",
]


@pytest.fixture(scope="module")
def counter():
    return token_transducer.load_counter(PATH)


@pytest.fixture(scope="module")
def library():
    read = Tokenizer.from_file(PATH)
    return lambda texts: [len(e.ids) for e in read.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_random_texts(counter, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(20_000)]
    assert token_counts.text_tokens(pa.array(texts), counter).tolist() == library(texts)


def test_every_letter_of_the_basic_plane(counter, library):
    letters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}{c} 1{c}1" for c in letters]
    assert token_counts.text_tokens(pa.array(texts), counter).tolist() == library(texts)


def test_tables_start_anew_when_they_are_full(counter, library, monkeypatch):
    monkeypatch.setattr(token_transducer, "MAX_STATES", 50)
    monkeypatch.setattr(token_transducer, "MAX_PIECES", 20)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abelstu", k=rng.randint(1, 12))) for _ in range(50)) for _ in range(30)]
    assert token_counts.text_tokens(pa.array(texts), counter).tolist() == library(texts)


def test_maps_compose_to_those_of_all_rows_before():
    maps = np.random.default_rng(3).integers(0, 8, (37, 8))
    state = np.arange(8)
    for row, total in zip(maps, token_transducer.composed(maps), strict=True):
        state = row[state]
        assert state.tolist() == total.tolist()


def test_documents(spark, library):
    texts = ["one two", "", None, "a" * 100_000, " " * 5_000 + "x", "one two", "naïve café\r\n"]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int, n_tokens int")
    rows = token_counts.count_tokens(docs, PATH, limit=2).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [
        (i if i else None, len((t or "").encode()), n, n > 2) for i, (t, n) in enumerate(zip(texts, library(texts), strict=True))
    ]
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_transducer.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
