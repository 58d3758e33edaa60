"""Feed jobs keep their results exact over resends, late lines, restarts and empty feeds."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import score_texts
from reviewlens.plans import streams
from reviewlens.plans.feed import first_arrivals
from reviewlens.plans.sentiment import scored_table_dir
from reviewlens.sources.csv_io import read_csv
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import FEED_SCHEMA, read_table
from reviewlens.sources.words import word_table
from reviewlens.streaming import feed as jobs

JUNE_1, JUNE_3 = datetime(2024, 6, 1, 23, 30), datetime(2024, 6, 3, 0, 10)

# Made-up lines: 1 is resent within the first delivery and again in the second;
# 3 is the late middle line of review 7; 4 has no known review.
FIRST = [
    (1, 7, 0, "The game is great.", JUNE_1, 5),
    (1, 7, 0, "The game is great.", JUNE_1, 4),
    (2, 7, 2, "", JUNE_3, 5),
    (4, None, 0, "awful\nThe story is good.", JUNE_3, 5),
]
SECOND = [(1, 7, 0, "The game is great.", JUNE_1, 9), (3, 7, 1, "It is not fun.", JUNE_1, 9)]


def _drain_twice(spark, job, start):
    """Deliver the two parts one after the other, with a run after each and one more without news."""
    run = new_run_dir(spark, job)
    landing, out, checkpoint = (os.path.join(run, p) for p in ("landing", "out", "checkpoint"))
    for part in (FIRST, SECOND, []):
        if part:
            spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start(jobs.read_feed_stream(spark, landing), out, checkpoint)
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_stores_each_line_once(spark):
    out = _drain_twice(spark, "ingest-test", jobs.ingest_feed)
    stored = jobs.stored_lines(spark, out)
    assert _rows(stored.select("line_id", "value", "first_file")) == [
        (1, "The game is great.", 4),
        (2, "", 5),
        (3, "It is not fun.", 9),
        (4, "awful\nThe story is good.", 5),
    ]


def test_late_line_takes_its_place_in_the_review(spark, lexicon):
    out = _drain_twice(spark, "reassembly-test", jobs.ingest_feed)
    reviews = jobs.reassembled_reviews(jobs.stored_lines(spark, out), lexicon)
    assert _rows(reviews.select("review_ref", "n_lines", "text")) == [(7, 3, "The game is great.\nIt is not fun.\n")]


def test_lines_against_stored_reviews(spark):
    """Made-up reviews: one arrives whole, one with losses, changes and a late line, one is not stored."""
    reviews = spark.createDataFrame([(1, "a\n\nb"), (2, "one\ntwo\nthree\nfour"), (4, None), (5, "never sent")], "review_id long, text string")
    lines = [
        (10, 1, 0, "a", 5), (11, 1, 1, "", 5), (12, 1, 2, "b", 6),
        (20, 2, 0, "one", 9), (21, 2, 1, "TWO", 7), (22, 2, 3, "four", 7), (23, 2, 4, "five", 8),
        (30, 3, 0, "?", 5), (31, 3, 0, "?", 4), (40, 4, 0, "", 5), (50, None, 0, "lost", 5),
    ]
    received = spark.createDataFrame(lines, "line_id long, review_ref long, line_no int, value string, first_file int")
    assert _rows(jobs.compare_with_reviews(received, reviews)) == [
        (1, 3, 3, 0, 0, 0, True),
        (2, 4, 4, 1, 2, 1, False),
        (3, None, 2, None, None, 0, None),
        (4, None, 1, None, None, 0, None),
    ]


def test_running_class_totals(spark, lexicon):
    out = _drain_twice(spark, "classes-test", lambda feed, o, ck: jobs.class_count_feed(feed, lexicon, o, ck))
    # Positive: lines 1 and the second piece of 4; the rest score 0.25 or less.
    assert _rows(jobs.running_class_totals(spark, out)) == [(0, 3), (1, 2)]
    totals = jobs.stored_batches(spark, out, "target INT, total BIGINT").where("target = 0 and batch_id = 0")
    assert [r["total"] for r in totals.collect()] == [2]


def test_batches_stored_as_headerless_csv(spark, lexicon):
    out = _drain_twice(spark, "csv-batches-test", lambda feed, o, ck: jobs.score_feed(feed, lexicon, o, ck, csv=True))
    assert _rows(jobs.stored_csv_scores(spark, out).select("text")) == [
        ("It is not fun.",), ("The game is great.",), ("The story is good.",), ("awful",), (None,)
    ]


def test_second_run_replaces_the_published_scores(spark, small_dir):
    data = new_run_dir(spark, "publish-test")
    spark.read.parquet(f"{small_dir}/lexicon.parquet").write.parquet(f"{data}/lexicon.parquet")
    # Made-up lines with characters that CSV has to quote; two of them are equal.
    texts = [' He said "no",\r', "equal", "equal", "", "naïve\t☂ "]
    lines = [(i, 1, i, text, JUNE_1, 3) for i, text in enumerate(texts)]
    spark.createDataFrame([*lines, lines[0]], FEED_SCHEMA).write.parquet(f"{data}/feed_lines.parquet")
    wanted = sorted((text or None for text in texts), key=repr)
    for _ in range(2):
        published = streams.publish_stream_scores(spark, data)
        assert published.schema == jobs.SCORES_SCHEMA
        assert sorted((r["text"] for r in published.collect()), key=repr) == wanted
    place = scored_table_dir(spark, data, "stream_scores_csv")
    parts = [name for name in os.listdir(place.removeprefix("file:")) if name.startswith("part-")]
    read = "".join(open(os.path.join(place.removeprefix("file:"), part), encoding="utf-8", newline="").read() for part in parts)
    assert read.startswith('"text","score"\n') or read.startswith("text,score\n")
    with pytest.raises(TimeoutError):
        streams.publish_stream_scores(spark, data, timeout_s=0.01)
    assert read_csv(spark, place, jobs.SCORES_SCHEMA).count() == len(texts)


def test_replayed_batch_is_not_stored_twice(spark):
    lines = spark.createDataFrame(FIRST, FEED_SCHEMA)
    out = os.path.join(new_run_dir(spark, "replay-test"), "out")
    jobs.write_batch(lines, 0, out)
    jobs.write_batch(lines, 0, out)
    assert spark.read.parquet(out).count() == len(FIRST)


def test_time_limit(spark):
    run = new_run_dir(spark, "time-limit-test")
    spark.createDataFrame(FIRST, FEED_SCHEMA).write.parquet(os.path.join(run, "landing"))
    feed = jobs.read_feed_stream(spark, os.path.join(run, "landing"))
    with pytest.raises(TimeoutError):
        jobs.run_batches(feed, lambda batch, n: time.sleep(20), os.path.join(run, "checkpoint"), timeout_s=1)


def test_empty_feed(spark, small_dir):
    data = new_run_dir(spark, "empty-feed-test")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{data}/feed_lines.parquet")
    spark.read.parquet(f"{small_dir}/lexicon.parquet").write.parquet(f"{data}/lexicon.parquet")
    assert _rows(streams.stream_class_counts(spark, data)) == [(0, 0), (1, 0)]
    assert _rows(streams.reconcile_feed_counts(spark, data)) == [(0, 0, True)]
    for query in (streams.publish_stream_scores, streams.stream_score_feed, streams.stream_hourly_sentiment, streams.stream_review_reassembly):
        assert _rows(query(spark, data)) == []


def test_streams_equal_one_batch_run(spark, small_dir):
    lexicon = word_table(spark, small_dir, "lexicon")
    lines = first_arrivals(read_table(spark, small_dir, "feed_lines"))
    stored = streams.stream_ingest_feed(spark, small_dir)
    assert _rows(stored) == _rows(lines.select(*stored.columns))

    pieces = jobs.score_pieces(lines, lexicon)
    scored = streams.stream_score_feed(spark, small_dir)
    assert _rows(scored) == _rows(pieces.select(*scored.columns))

    hourly = {r["window_start"]: (r["lines"], round(r["mean_score"], 9)) for r in streams.stream_hourly_sentiment(spark, small_dir).collect()}
    expected = pieces.groupBy(F.date_trunc("hour", "sent_at").alias("hour")).agg(F.count("*").alias("n"), F.avg("score").alias("mean"))
    assert hourly == {r["hour"]: (r["n"], round(r["mean"], 9)) for r in expected.collect()}

    compared = streams.stream_reassembly_vs_reviews(spark, small_dir).collect()
    assert sum(r["received"] for r in compared) == lines.where("review_ref is not null").count()
    assert all(r["same_text"] for r in compared if r["missing"] == r["changed"] == 0 and r["received"] == r["expected"])

    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line_id", "value")))["value"]
    texts = lines.where("review_ref is not null").groupBy("review_ref").agg(F.array_join(ordered, "\n").alias("text"))
    reviews = streams.stream_review_reassembly(spark, small_dir).select("review_ref", "text", "score")
    assert _rows(reviews) == _rows(score_texts(texts, ["review_ref"], "text", lexicon, carry=["text"]))
