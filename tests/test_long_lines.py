"""Lines of any length are scored, and missing texts score null under either SQL mode."""

from __future__ import annotations

from reviewlens.operators.sentiment import score_texts


def test_line_of_100000_words(spark, lexicon):
    line = "fun " * 100_000
    df = spark.createDataFrame([(1, line), (2, "awful")], "k int, line string")
    rows = {r["k"]: r for r in score_texts(df, ["k"], "line", lexicon, carry=["line"]).collect()}
    assert rows[1]["line"] == line and rows[1]["score"] == 1.0
    assert rows[2]["line"] == "awful" and rows[2]["score"] < 0


def test_null_text_scores_null_without_ansi(spark, lexicon):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            df = spark.createDataFrame([(1, None)], "k int, t string")
            row = score_texts(df, ["k"], "t", lexicon, breakdown=True).first()
            assert (row["score"], row["neu"]) == (None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
