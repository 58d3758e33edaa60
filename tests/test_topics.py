"""Sentiment of the lines that mention a noun."""

from __future__ import annotations

import re

import pytest

from reviewlens.plans.insights import mention_sentiment


@pytest.fixture
def mentions(spark):
    # Lines, scores and nouns are made up for the test.
    rows = [
        (1, "The map and the MAP.", 0.5), (1, "A map again", -0.5), (1, "", 0.0), (1, None, None),
        (2, "map, story", 0.2), (2, "story", -1.0), (2, "story", -1.0),
        (3, "music", None), (3, "no noun", 0.9),
        (None, "art", 0.4), (None, "art", 0.4),
    ]
    lines = spark.createDataFrame(rows, "review_id long, line string, score double")
    return mention_sentiment(lines, spark.createDataFrame([(t,) for t in ("map", "story", "music", "art", "unused")], "term string"))


def test_lines_and_reviews_of_each_noun(mentions):
    found = {r.term: (r.lines, r.reviews, r.mean_score and round(r.mean_score, 9), r.positive_share) for r in mentions.collect()}
    assert found == {
        "map": (3, 2, round(0.2 / 3, 9), 1 / 3),
        "story": (3, 1, -0.6, 0.0),
        "music": (1, 1, None, None),
        "art": (2, 1, 0.4, 1.0),
    }


def test_no_task_keeps_sums_for_each_review(mentions):
    plan = mentions._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not [k for k in keys if "review_id" in k]
