"""Randomised cross-check: the Spark scorer and its SQL formulation agree on
generated texts that stress every rule (negators, degree words, "never so",
hedges, "least", "but", capitals, punctuation, emoticons, odd white space)."""

from __future__ import annotations

import random

import duckdb
import pandas as pd

from reviewlens.operators.sentiment import SCORE_TEXTS_SQL, score_texts
from reviewlens.sources.words import CLEAN_LEXICON_SQL

WORDS = [
    "good", "GOOD", "Good", "great", "fun", "best", "love", "awful", "AWFUL", "stupid", "pathetic",
    "worthless", "very", "VERY", "so", "this", "slightly", "not", "never", "isn't", "didn’t", "kind",
    "sort", "of", "least", "at", "but", "BUT", "island", "game", "the", "is", "was", ":)", ":(", "!",
    "?", "!!", "??", "good!!!", "awful??", "a", "I", "x", "(fun)", "'great'",
]
SPACES = [" ", " ", " ", "  ", " ", "　", "\n", "\t"]


def make_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 14)
        parts = []
        for _ in range(k):
            parts.append(rng.choice(WORDS))
            parts.append(rng.choice(SPACES))
        out.append("".join(parts))
    return out


def test_spark_and_sql_scores_agree(spark, lexicon):
    texts = make_texts(600, seed=11)
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k bigint, text string")
    got = {r["k"]: (r["score"], r["neg"], r["neu"], r["pos"]) for r in score_texts(df, ["k"], "text", lexicon, breakdown=True).collect()}

    con = duckdb.connect()
    lex_rows = lexicon.collect()
    con.register("lexicon", pd.DataFrame([tuple(r) for r in lex_rows], columns=["term", "valence", "boost", "is_negator"]))
    con.register("src_rows", pd.DataFrame(rows, columns=["k", "text"]))
    sql = f"WITH {CLEAN_LEXICON_SQL}, src AS (SELECT k, text FROM src_rows), {SCORE_TEXTS_SQL} SELECT k, score, neg, neu, pos FROM scores"
    want = {r[0]: tuple(r[1:]) for r in con.execute(sql).fetchall()}
    assert got.keys() == want.keys()
    bad = [(k, texts[k], got[k], want[k]) for k in got if got[k] != want[k]]
    assert not bad, bad[:5]
    assert all(-1.0 <= v[0] <= 1.0 for v in got.values())
