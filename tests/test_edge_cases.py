"""Edge cases of the parsing, classing, binning, fitting, token and CSV rules,
on small rows built here (several deliberately malformed)."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.parsing import GRADE_MARKERS, TEXT_MARKERS, is_missing, parse_date, parse_grade
from reviewlens.functions.text import normalize, normalized_tokens, split_lines, word_count
from reviewlens.operators.sentiment import score_texts, sentiment_class
from reviewlens.operators.stats import confidence_band, equal_width_histogram, least_squares
from reviewlens.plans.reviews import grade_band
from reviewlens.sources.csv_io import read_csv, write_csv
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import REVIEWS_SCHEMA


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_parse_date(spark):
    vals = ["2020-03-16", "x", None, "  2022-05-04", "", "2023-02-30", "2020-3-7", "16/03/2020", "2021-01-01T10:00"]
    got = [r[0] for r in one_col(spark, vals).select(parse_date(F.col("x"))).collect()]
    assert [str(g) if g else None for g in got] == [
        "2020-03-16", None, None, "2022-05-04", None, None, None, None, None
    ]


def test_parse_grade(spark):
    vals = ["85", " 90 ", "85.0", "-5", "101", "100", "0", "8/10", "１００", "None", None, ""]
    got = [r[0] for r in one_col(spark, vals).select(parse_grade(F.col("x"))).collect()]
    assert got == [85, 90, None, None, None, 100, 0, None, None, None, None, None]


def test_missing_markers(spark):
    # Invented dirty values of the kinds a raw export holds.
    texts = [None, "", "NaN", "NULL", "Nonetheless, fine.", "Null and void.", "null", " ", "fine", " nan "]
    got = [r[0] for r in one_col(spark, texts).select(is_missing(F.col("x"), TEXT_MARKERS)).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, True]
    grades = ["Null", "None", "Nonetheless", "NULL", "85"]
    got = [r[0] for r in one_col(spark, grades).select(is_missing(F.col("x"), GRADE_MARKERS)).collect()]
    assert got == [True, True, True, False, False]


def test_grade_bands(spark):
    vals = [69, 70, 79, 80, 89, 90, 95, 96, 100, 101, None]
    got = [r[0] for r in one_col(spark, vals, "int").select(grade_band(F.col("x"))).collect()]
    assert got == [None, "70-79", "70-79", "80-89", "80-89", "90-95", "90-95", "96-100", "96-100", None, None]


def test_sentiment_class_edges(spark):
    vals = [-1.0, -0.9999, 0.25, 0.2501, 1.0, None]
    got = [r[0] for r in one_col(spark, vals, "double").select(sentiment_class(F.col("x"))).collect()]
    assert got == [None, 0, 0, 1, 1, None]


def test_histogram_constant_column(spark):
    rows = equal_width_histogram(one_col(spark, [5, 5], "int"), "x", 10).orderBy("bin").collect()
    assert len(rows) == 10 and rows[0]["bin_lo"] == 4.5 and rows[-1]["bin_hi"] == 5.5
    assert [r["n"] for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = [round(float(v), 4) for v in rng.uniform(-1, 1, 500)]
    rows = equal_width_histogram(one_col(spark, vals, "double"), "x", 15).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=15)
    assert [r["n"] for r in rows] == list(counts)
    assert np.allclose([r["bin_lo"] for r in rows], edges[:-1])


def test_histogram_empty(spark):
    assert equal_width_histogram(one_col(spark, [None, None], "double"), "x", 10).count() == 0


def test_least_squares_matches_numpy_and_constant_x(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, 200)
    y = 30 * x + rng.normal(0, 5, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = least_squares(df, "x", "y").collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    c = least_squares(const, "x", "y").collect()[0]
    assert c["n"] == 2 and c["slope"] is None and c["r"] is None
    band = confidence_band(const, "x", "y").collect()
    assert len(band) == 100 and all(b["fit"] is None and b["lower"] is None for b in band)


def test_split_lines_keeps_empty_and_trailing(spark):
    rows = one_col(spark, ["a\n\nb\n"]).select(F.posexplode(split_lines(F.col("x")))).collect()
    assert [(r[0], r[1]) for r in rows] == [(0, "a"), (1, ""), (2, "b"), (3, "")]


def test_normalize_and_tokens(spark):
    row = one_col(spark, ["It's café-like"]).select(normalize(F.col("x")), normalized_tokens(F.col("x"))).collect()[0]
    assert row[0] == "it s caf  like"
    assert row[1] == ["it", "s", "caf", "like"]


def test_word_count_white_space(spark):
    vals = ["", "a b", "a​b", "  a 　 b\t", None]
    got = [r[0] for r in one_col(spark, vals).select(word_count(F.col("x"))).collect()]
    assert got == [0, 2, 1, 2, None]


def test_same_text_under_two_keys_scores_alike(spark, lexicon):
    df = spark.createDataFrame([(1, "It is not good!"), (2, "It is not good!"), (3, None), (4, "")], "k bigint, t string")
    got = {r["k"]: r["score"] for r in score_texts(df, ["k"], "t", lexicon).collect()}
    assert got[1] == got[2] and got[1] < 0 and got[3] is None and got[4] == 0.0


def test_scores_unchanged_by_repartitioning(spark, lexicon, small_dir):
    from reviewlens.sources.reviews import raw_reviews

    raw = raw_reviews(spark, small_dir)
    a = score_texts(raw.dropDuplicates(["review_id"]), ["review_id"], "text", lexicon)
    b = score_texts(raw.repartition(3).dropDuplicates(["review_id"]), ["review_id"], "text", lexicon)
    assert sorted(a.collect()) == sorted(b.collect())
    assert all(r["score"] is None or -1 <= r["score"] <= 1 for r in a.collect())


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with the characters that break naive CSV handling.
    rows = [
        (1, "85", "Pub, Inc", 'He said "wow", then\nleft.\r\n', "2020-01-01"),
        (2, " 90", "  padded  ", "tab\there; éè \U0001F600", None),
        (3, None, "", "", " 2021-02-03"),
    ]
    df = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    path = os.path.join(new_run_dir(spark, "csv_test"), "out")
    write_csv(df, path)
    back = {r["review_id"]: tuple(r) for r in read_csv(spark, path, REVIEWS_SCHEMA).collect()}
    assert back[1] == rows[0]
    assert back[2] == rows[1]
    assert back[3] == (3, None, None, None, " 2021-02-03")


def test_sample_is_partition_independent(spark, small_dir):
    from reviewlens.functions.hashing import sample_hash

    df = one_col(spark, [7], "bigint").select(sample_hash(F.col("x"), 0)).collect()
    assert df[0][0] == 2263107895
    from reviewlens.plans.reviews import sample_reviews_fraction

    a = sorted(r["review_id"] for r in sample_reviews_fraction(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(r["review_id"] for r in sample_reviews_fraction(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_length_by_score_last_review_wins(spark):
    from reviewlens.plans.series import length_by_score_from, sorted_by_length_from

    pts = spark.createDataFrame([(1, 0.5, 10), (2, 0.1, 7), (3, 0.5, 4)], "review_id bigint, score double, n_words int")
    series = length_by_score_from(pts)
    assert sorted(tuple(r) for r in series.collect()) == [(0.1, 7, 2), (0.5, 4, 1)]
    ranked = [tuple(r) for r in sorted_by_length_from(series).orderBy("rank").collect()]
    assert ranked == [(1, 0.5, 4, 1), (2, 0.1, 7, 2)]


def test_compound_is_bounded():
    for s in (-1e6, -3.0, 0.0, 2.5, 1e6):
        assert -1.0 <= s / math.sqrt(s * s + 15) <= 1.0
