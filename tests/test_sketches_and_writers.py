"""Sketch queries stay within their error bounds, collocations match a
brute-force count, and writing queries return what they stored."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.tokens import cloud_words
from reviewlens.plans import report, reviews, sentiment, series, words
from reviewlens.sources.reviews import distinct_reviews
from reviewlens.sources.words import word_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_vocabulary_size_within_bound(spark, data_dir):
    est = {r[0]: r[1] for r in words.vocabulary_size_approx(spark, data_dir).collect()}
    toks = words.tokens(spark, data_dir).join(
        distinct_reviews(spark, data_dir).select("review_id", "publication_key"), "review_id"
    )
    exact = {r[0]: r[1] for r in toks.groupBy("publication_key").agg(F.count_distinct("token")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= 0.05 * n, k


def test_distinct_texts_within_bound(spark, data_dir):
    est = {r["year"]: (r["reviews"], r["distinct_texts"]) for r in words.distinct_texts_approx(spark, data_dir).collect()}
    base = distinct_reviews(spark, data_dir).where(F.col("text").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in base.groupBy(F.year("date")).agg(F.count("*"), F.count_distinct("text")).collect()
    }
    assert est.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert est[k][0] == n
        assert est[k][1] == d if d < 100 else abs(est[k][1] - d) <= 0.03 * d


def test_quantile_ranks_within_bound(spark, data_dir):
    scores = sorted(r[0] for r in sentiment.sentiment_classes(spark, data_dir).select("score").collect() if r[0] is not None)
    m = len(scores)
    for r in sentiment.score_quantiles_approx(spark, data_dir).collect():
        v = r["value"]
        ranks = [i + 1 for i, s in enumerate(scores) if s == v]
        assert ranks, v
        assert any(abs(rank - r["q"] * m) <= 0.01 * m + 1 for rank in ranks)


def test_collocations_match_brute_force(spark, data_dir):
    stop = {r[0] for r in word_table(spark, data_dir, "stopwords").collect()}
    seqs = [
        r[0]
        for r in distinct_reviews(spark, data_dir).where(F.col("text").isNotNull())
        .select(cloud_words(F.col("text"))).collect()
    ]
    singles = Counter(w for s in seqs for w in s if w not in stop)
    pairs = Counter(
        (a, b) for s in seqs for a, b in zip(s, s[1:]) if a not in stop and b not in stop
    )
    n_total = sum(singles.values())

    def log_l(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    expected = {}
    for (a, b), c12 in pairs.items():
        c1, c2 = singles[a], singles[b]
        if n_total == c1:
            continue
        p, p1, p2 = c2 / n_total, c12 / c1, (c2 - c12) / (n_total - c1)
        llr = 2 * (log_l(c12, c1, p1) + log_l(c2 - c12, n_total - c1, p2) - log_l(c12, c1, p) - log_l(c2 - c12, n_total - c1, p))
        if llr > 30:
            expected[(a, b)] = (c12, llr)
    got = {(r["word1"], r["word2"]): (r["n"], r["llr"]) for r in words.collocations(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (n, llr) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(llr, rel=1e-9)


def test_bootstrap_band_brackets_fit(spark, data_dir):
    rows = series.regression_band_bootstrap(spark, data_dir).orderBy("i").collect()
    assert len(rows) == 100
    inside = sum(1 for r in rows if r["lower"] <= r["fit"] <= r["upper"])
    assert inside >= 95


def test_validated_and_quarantine_written(spark, data_dir):
    validated = reviews.load_reviews_validated(spark, data_dir)
    assert validated.count() == validated.select("review_id").distinct().count()
    assert validated.columns == ["review_id", "grade", "publication", "text", "date"]


def test_scored_table_rerun_is_identical(spark, data_dir):
    a = sentiment.score_reviews_batch(spark, data_dir)
    b = sentiment.score_reviews_batch(spark, data_dir)
    assert a.count() == a.select("review_id").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_export_reads_back(spark, data_dir):
    back = sentiment.export_scores_csv(spark, data_dir)
    scored = sentiment.scored_reviews(spark, data_dir).select(
        "review_id", F.when(F.col("text") != "", F.col("text")).alias("text"), "score"
    )
    assert sorted(back.collect()) == sorted(scored.collect())


def test_report_index_lists_every_table(spark, data_dir):
    index = {r["table"]: r["rows"] for r in report.review_analytics_report(spark, data_dir).collect()}
    assert set(index) == set(report.REPORT_TABLES)
    assert index["class_counts"] == 2 and index["grade_band_shares"] == 4
