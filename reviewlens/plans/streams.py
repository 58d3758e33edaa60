"""Queries that read the line feed as a stream and return what the jobs stored.

Each takes the feed table where it lies as a file stream, drains it and reads
the job's output.  A production job passes its own landing folder, output and
checkpoint to ``reviewlens.streaming.feed`` and resumes there.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import SCORE_TEXTS_SQL
from reviewlens.plans.sentiment import scored_table_dir
from reviewlens.sources.csv_io import publish_csv, read_csv, write_csv
from reviewlens.sources.reviews import dedupe_reviews, raw_reviews
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import read_table
from reviewlens.sources.words import CLEAN_LEXICON_SQL, word_table
from reviewlens.streaming import feed as jobs
from reviewlens.streaming import settling

log = logging.getLogger(__name__)


def _drained(spark: SparkSession, data_dir: str, job: str, start: Callable[[DataFrame, str, str], object]) -> str:
    """Run ``start(feed, out_dir, checkpoint)`` on the whole feed; returns the output folder."""
    run = new_run_dir(spark, job)
    out = os.path.join(run, "out")
    feed = jobs.read_feed_stream(spark, f"{data_dir}/feed_lines.parquet*")
    start(feed, out, os.path.join(run, "checkpoint"))
    return out


def _scored(spark: SparkSession, data_dir: str) -> str:
    lexicon = word_table(spark, data_dir, "lexicon")
    return _drained(spark, data_dir, "scored-feed", lambda feed, out, ck: jobs.score_feed(feed, lexicon, out, ck))


def _reconciled(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    lines = read_table(spark, data_dir, "feed_lines").groupBy("line_id").agg(F.min_by("value", "file_no").alias("value"))
    return jobs.reconcile(lines.select(F.explode(F.split("value", "\n", -1))), stored)


def _verify(spark: SparkSession, data_dir: str, stored: DataFrame) -> None:
    """Report the feed's and the job's row counts, and fail when any row is missing or surplus."""
    counts = _reconciled(spark, data_dir, stored).first()
    told = f"{counts['lines_in']} line pieces received, {counts['rows_out']} rows stored"
    if not counts["match"]:
        raise RuntimeError(told)
    log.info(told)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every line with its score.

    The stored rows are reconciled with the feed, and the job fails when any is
    missing or surplus.  The final table is also exported as headed CSV, in
    ``csv`` beside the job's output.
    """
    out = _scored(spark, data_dir)
    stored = jobs.stored_batches(spark, out, jobs.SCORED_SCHEMA).drop("batch_id")
    _verify(spark, data_dir, stored)
    write_csv(stored, os.path.join(os.path.dirname(out), "csv"))
    return stored


def publish_stream_scores(spark: SparkSession, data_dir: str, timeout_s: float = jobs.TIMEOUT_S) -> DataFrame:
    """Text and score of every piece of every line, as read back from the published CSV.

    The whole run from feed to result: each micro-batch is stored as headerless
    CSV, the run ends when the feed is read or ``timeout_s`` is over, the rows
    are reconciled with the feed, and only then does the headed CSV replace the
    earlier one at its fixed place.  A run that fails leaves that one untouched.
    """
    lexicon = word_table(spark, data_dir, "lexicon")
    out = _drained(
        spark,
        data_dir,
        "published-feed",
        lambda feed, out, ck: jobs.score_feed(feed, lexicon, out, ck, csv=True, timeout_s=timeout_s),
    )
    stored = jobs.stored_csv_scores(spark, out)
    _verify(spark, data_dir, stored)
    place = scored_table_dir(spark, data_dir, "stream_scores_csv")
    publish_csv(stored, place)
    return read_csv(spark, place, jobs.SCORES_SCHEMA)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line as received."""
    return jobs.stored_lines(spark, _drained(spark, data_dir, "feed-lines", jobs.ingest_feed))


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pieces per sentiment class."""
    lexicon = word_table(spark, data_dir, "lexicon")
    out = _drained(spark, data_dir, "class-counts", lambda feed, out, ck: jobs.class_count_feed(feed, lexicon, out, ck))
    return jobs.running_class_totals(spark, out)


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces, mean score and positive pieces per hour of sending."""
    lexicon = word_table(spark, data_dir, "lexicon")
    out = _drained(spark, data_dir, "hourly", lambda feed, out, ck: jobs.hourly_sentiment_feed(feed, lexicon, out, ck))
    return jobs.hourly_totals(spark, out)


def stream_review_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews put together from their lines, with scores."""
    return jobs.reassembled_reviews(stream_ingest_feed(spark, data_dir), word_table(spark, data_dir, "lexicon"))


def stream_reassembly_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lost, changed or overtaken on their way, for each review that was streamed."""
    reviews = dedupe_reviews(raw_reviews(spark, data_dir).select("review_id", "text"))
    return jobs.compare_with_reviews(stream_ingest_feed(spark, data_dir), reviews)


def stream_score_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each streamed review's score and class settled as its lines arrived."""
    lexicon = word_table(spark, data_dir, "lexicon")
    out = _drained(spark, data_dir, "settling", lambda feed, out, ck: settling.score_arrivals(feed, lexicon, out, ck))
    return settling.settled_scores(settling.stored_scores(spark, out))


def reconcile_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line pieces received against rows that the scoring stream stored."""
    stored = jobs.stored_batches(spark, _scored(spark, data_dir), jobs.SCORED_SCHEMA)
    return _reconciled(spark, data_dir, stored)


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored by each micro-batch of the scoring stream."""
    return jobs.batch_sizes(spark, _scored(spark, data_dir), jobs.SCORED_SCHEMA)


# ------------------------------------------------------------ reference SQL

STREAM_SCORE_SETTLING_SQL = f"""
WITH {CLEAN_LEXICON_SQL},
lines AS (SELECT line_id, arg_min(review_ref, file_no) AS ref, arg_min(line_no, file_no) AS line_no,
                 arg_min(value, file_no) AS value, min(file_no) AS f
          FROM feed_lines WHERE review_ref IS NOT NULL GROUP BY line_id),
src AS (
  SELECT {{'ref': a.ref, 'f': a.f}} AS k, string_agg(l.value, chr(10) ORDER BY l.line_no, l.line_id) AS text
  FROM (SELECT DISTINCT ref, f FROM lines) a JOIN lines l ON l.ref = a.ref AND l.f <= a.f GROUP BY a.ref, a.f),
{SCORE_TEXTS_SQL},
steps AS (
  SELECT k.ref AS ref, k.f AS f, score, CASE WHEN score <= -1 THEN -1 WHEN score <= 0.25 THEN 0 ELSE 1 END AS target,
         lag(score) OVER (PARTITION BY k.ref ORDER BY k.f) AS before,
         last_value(target) OVER (PARTITION BY k.ref ORDER BY k.f ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
  FROM scores),
others AS (SELECT *, max(f) FILTER (WHERE target <> final) OVER (PARTITION BY ref) AS other FROM steps)
SELECT ref, min(f), max(f), arg_min(score, f), arg_max(score, f), count(*) FILTER (WHERE before <> score),
       min(f) FILTER (WHERE other IS NULL OR f > other)
FROM others GROUP BY ref"""
