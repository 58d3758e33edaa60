"""Releases of the word list: what they change, and which reviews that touches."""

from __future__ import annotations

from reviewlens.operators import sizing
from reviewlens.plans.releases import lexicon_changes, release_impact
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import LEXICON_SCHEMA, REVIEWS_SCHEMA


def _lists(spark):
    old = [("good", 2.0, None, False), ("grim", -2.0, None, False), ("very", None, 0.293, False), ("fun", 2.5, None, False)]
    new = [("good", 2.0 + 1e-12, None, False), ("grim", -1.0, None, False), ("fine", 1.0, None, False), ("fun", 2.5, None, False)]
    return [spark.createDataFrame(rows, LEXICON_SCHEMA) for rows in (old, new)]


def test_changed_terms(spark):
    rows = {(r["term"], r["change"], r["old_valence"], r["new_valence"]) for r in lexicon_changes(*_lists(spark)).collect()}
    assert rows == {("grim", "changed", -2.0, -1.0), ("fine", "added", None, 1.0), ("very", "removed", None, None)}


def test_touched_reviews(spark, monkeypatch):
    # Made-up reviews; the last is stored twice.
    texts = ["The story is good.", "It is very good.", "A Very long road.", "Fine!", None, "Grim, grim days.", "Grim, grim days."]
    rows = [(min(i, 5), "80", "A", text, None) for i, text in enumerate(texts)]
    data = new_run_dir(spark, "releases-test")
    spark.createDataFrame(rows, REVIEWS_SCHEMA).write.parquet(f"{data}/reviews.parquet")
    old, new = _lists(spark)
    impact = {r["review_id"]: (r["old_target"], r["new_target"]) for r in release_impact(spark, data, old, new).collect()}
    assert impact == {1: (1, 1), 3: (0, 1), 5: (0, 0)}
    assert release_impact(spark, data, new, new).count() == 0
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    assert {r["review_id"] for r in release_impact(spark, data, old, new).collect()} == set(impact)
