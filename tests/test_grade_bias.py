"""Grade gaps on small tables worked out by hand."""

from __future__ import annotations

from reviewlens.plans.sentiment import grade_gaps

SCHEMA = "publication_key string, grade int, score double"


def _gaps(spark, rows):
    return {r["publication_key"]: tuple(r)[1:] for r in grade_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_gaps_from_the_common_line(spark):
    # The line is 60 + 20 * score; reviews without a grade or score do not count.
    rows = [("a", 70, 0.0), ("a", 90, 1.0), (None, 50, 0.0), (None, 70, 1.0), ("a", None, 1.0), ("b", 99, None)]
    assert _gaps(spark, rows) == {"a": (2, 10.0, 0.0), None: (2, -10.0, 0.0)}


def test_equal_scores_compare_with_the_mean_grade(spark):
    assert _gaps(spark, [("a", 60, 0.5), ("b", 80, 0.5)]) == {"a": (1, -10.0, None), "b": (1, 10.0, None)}


def test_no_reviews(spark):
    assert _gaps(spark, []) == {}
