"""Physical plans: no Python evaluation, broadcast word-table lookups, a partial
top-k before the shuffle for per-group rankings, and no texts shuffled for small values."""

from __future__ import annotations

import re

import pytest

from reviewlens.plans import reviews, sentiment, series, words


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [sentiment.class_counts, sentiment.polarity_breakdown, sentiment.score_review_lines, words.top_adjectives_by_class],
)
def test_no_python_on_executors(spark, small_dir, query):
    plan = executed(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [reviews.grade_band_shares, sentiment.band_class_crosstab, sentiment.length_by_class])
def test_fixed_bands_and_classes_need_no_python_workers(spark, small_dir, query):
    plan = executed(query(spark, small_dir))
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan and "CartesianProduct" not in plan


def test_lexicon_lookups_are_broadcast(spark, small_dir):
    plan = executed(sentiment.review_scores(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 4


def test_per_publication_top_k_is_partial_before_shuffle(spark, small_dir):
    plan = executed(sentiment.extreme_reviews_per_publication(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def shuffled_columns(df) -> list[str]:
    """The columns that enter the plan's exchanges, under the names that the scan gives them."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(mode)
    nodes = {}
    for part in formatted.split("\n\n"):
        if found := re.match(r"\((\d+)\) (\w+)", part.strip()):
            nodes[found[2], found[1]] = part
    text = set(re.findall(r"(?<!_)text#\d+", " ".join(part for (kind, _), part in nodes.items() if kind == "Scan")))
    for (kind, _), part in nodes.items():
        if kind in ("HashAggregate", "SortAggregate", "ObjectHashAggregate"):
            # A partial aggregate passes a column on under another name, such as first#12.
            passed = re.search(r"Functions \[\d+\]: \[(.*)\]", part)
            if passed and any(name in passed[1] for name in text):
                text |= set(re.findall(r"(?:first|valueSet|max|min)#\d+", part))
    return [name for (kind, _), part in nodes.items() if kind == "Exchange" for name in text if re.search(rf"{name}\b", part)]


TEXTLESS = [
    sentiment.class_counts,
    sentiment.sentiment_classes,
    sentiment.polarity_breakdown,
    sentiment.publication_sentiment_summary,
    sentiment.extreme_reviews_per_publication,
    sentiment.monthly_sentiment_trend,
    series.scored_lengths,
    words.review_word_counts,
    reviews.flag_missing_values,
]


@pytest.fixture
def many_splits(spark):
    """Has tables read in as many tasks as large ones are."""
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in settings]
    for name in settings:
        spark.conf.set(name, "1k")
    yield
    for name, value in zip(settings, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("query", TEXTLESS, ids=lambda query: query.__name__)
def test_small_values_are_derived_before_the_shuffle(spark, small_dir, query, many_splits):
    assert not shuffled_columns(query(spark, small_dir))


def test_shuffled_texts_are_noticed(spark, small_dir):
    assert shuffled_columns(words.normalized_text(spark, small_dir))


def test_picked_reviews_meet_their_texts_in_the_scan(spark, small_dir):
    assert "BroadcastHashJoin" in executed(reviews.first_reviews(spark, small_dir))
