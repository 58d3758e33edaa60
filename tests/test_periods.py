"""Summaries stored per month against exact values."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewlens.plans import periods, sentiment, words
from reviewlens.sources.reviews import distinct_reviews


def _periods(day):
    return [("all", None)] + ([("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))] if day else [])


def test_score_quantiles(spark, small_dir):
    scores = defaultdict(list)
    for r in sentiment.scored_reviews(spark, small_dir).where("score is not null").select("date", "score").collect():
        for period in _periods(r["date"]):
            scores[period].append(r["score"])
    rows = periods.score_distribution_by_period(spark, small_dir).collect()
    assert len(rows) == 5 * len(scores) and {(r["period"], r["start"]) for r in rows} == set(scores)
    for r in rows:
        held = sorted(scores[r["period"], r["start"]])
        ranks = [i for i, score in enumerate(held, 1) if score == r["value"]]
        assert r["n"] == len(held) and ranks
        assert min(abs(rank - r["q"] * len(held)) for rank in ranks) <= max(1, 0.01 * len(held))


def test_frequent_words(spark, small_dir):
    dated = distinct_reviews(spark, small_dir).select("review_id", "date")
    found = words.tokens_without_stopwords(spark, small_dir).join(dated, "review_id").groupBy("date", "token").count()
    counts = defaultdict(Counter)
    for r in found.collect():
        for period in _periods(r["date"]):
            counts[period][r["token"]] += r["count"]
    listed = defaultdict(dict)
    for r in periods.frequent_words_by_period(spark, small_dir).orderBy("rank").collect():
        listed[r["period"], r["start"]][r["term"]] = r["n"]
    assert set(listed) == set(counts)
    for period, exact in counts.items():
        total, top = sum(exact.values()), exact.most_common(20)
        assert len(listed[period]) == len(top)
        assert all(abs(n - exact[term]) <= 0.001 * total for term, n in listed[period].items())
        assert all(term in listed[period] for term, n in top if n > top[-1][1] + 0.002 * total)
        assert list(listed[period].items()) == sorted(listed[period].items(), key=lambda x: (-x[1], x[0]))


def test_shared_vocabulary(spark, small_dir):
    classes = sentiment.sentiment_classes(spark, small_dir).select("review_id", "target")
    found = words.tokens_without_stopwords(spark, small_dir).join(classes, "review_id").select("target", "token").distinct()
    used = {k: {r["token"] for r in found.where(F.col("target") == k).collect()} for k in (0, 1)}
    (row,) = periods.class_vocabulary_overlap(spark, small_dir).collect()
    for got, exact in zip(row, (len(used[0]), len(used[1]), len(used[0] & used[1])), strict=True):
        assert abs(got - exact) <= 0.05 * exact
