"""Texts that several reviews share."""

from __future__ import annotations

import os

from reviewlens.plans.words import duplicate_review_texts
from reviewlens.sources.tables import REVIEWS_SCHEMA


def stored(spark, folder, texts) -> str:
    rows = [(i, "80", "Outlet", text, "2020-01-01") for i, text in texts]
    spark.createDataFrame(rows, REVIEWS_SCHEMA).write.parquet(os.path.join(folder, "reviews.parquet"))
    return str(folder)


def test_shared_texts(spark, tmp_path):
    # Reviews made up for the test: copies, missing and empty texts, and one row without an id.
    texts = [
        (1, "Same."), (2, "Same."), (2, "Same."), (3, "same."), (4, "Twice stored."), (4, "Twice stored."),
        (5, None), (6, None), (7, ""), (8, ""), (9, " "), (10, " "), (11, "No id."), (None, "No id."),
    ]
    found = {tuple(r) for r in duplicate_review_texts(spark, stored(spark, tmp_path, texts)).collect()}
    assert found == {("Same.", 2, 1, 2), (" ", 2, 9, 10), ("No id.", 2, 11, 11)}


def test_texts_of_single_reviews_are_not_brought_together(spark, tmp_path):
    texts = [(i, f"Text {i}") for i in range(500)] + [(500, "Text 0")]
    df = duplicate_review_texts(spark, stored(spark, tmp_path, texts))
    assert df.collect() == [("Text 0", 2, 0, 500)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    by_text = plan.index("Exchange hashpartitioning(text")
    assert "LeftAnti" in plan[by_text:] and "BroadcastHashJoin" not in plan
