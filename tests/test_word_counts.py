"""Words counted within each row, and tokens cut without normalising first.  The texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.text import normalize, normalized_tokens
from reviewlens.operators.tokens import counted_words

TEXTS = ["b a b B", "", None, "x", "a a a", "Été 4K K İx don't--STOP"]


def test_words_are_counted_without_a_shuffle(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string")
    counts = counted_words(rows, "k", F.filter(F.split("text", " "), lambda w: w != ""))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    found = {(r["k"], r["word"]): r["n"] for r in counts.collect() if r["k"] < 5}
    assert found == {(0, "a"): 1, (0, "b"): 2, (0, "B"): 1, (3, "x"): 1, (4, "a"): 3}


def test_tokens_are_those_of_the_normalised_text(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS if t], "text string")
    for r in rows.select(normalize(F.col("text")).alias("norm"), normalized_tokens(F.col("text")).alias("tokens")).collect():
        assert r["tokens"] == [w for w in "".join(c if c.isascii() and c.isalnum() else " " for c in r["norm"]).split()]
