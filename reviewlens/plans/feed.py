"""Batch monitoring of the line feed as stored.

The feed repeats a line when the producer resends it; copies share line_id and
every value except possibly file_no.  A line's first arrival is its smallest
file_no.  Per-line reductions are partial aggregates keyed by line_id, so
resends are combined inside each task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

# File numbers count whole hours from this instant.
FEED_EPOCH = datetime(2024, 6, 1, tzinfo=timezone.utc)


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per line_id with the values of its smallest file_no."""
    first = F.min_by(F.struct("review_ref", "line_no", "value", "sent_at"), F.col("file_no"))
    return feed.groupBy("line_id").agg(first.alias("f"), F.min("file_no").alias("first_file")).select(
        "line_id", "f.review_ref", "f.line_no", "f.value", "f.sent_at", "first_file"
    )


def feed_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival file: rows received, lines new in that file, and resends."""
    feed = read_table(spark, data_dir, "feed_lines")
    received = feed.groupBy("file_no").agg(F.count("*").alias("received"))
    new = first_arrivals(feed.select("line_id", "file_no", "review_ref", "line_no", "value", "sent_at"))
    new = new.groupBy(F.col("first_file").alias("file_no")).agg(F.count("*").alias("new_lines"))
    joined = received.join(new, "file_no", "left")
    new_lines = F.coalesce(F.col("new_lines"), F.lit(0)).cast("bigint")
    return joined.select("file_no", "received", new_lines.alias("new_lines"), (F.col("received") - new_lines).alias("resent"))


def feed_arrival_lag(spark: SparkSession, data_dir: str, epoch: datetime = FEED_EPOCH) -> DataFrame:
    """Distinct lines per whole-hour lag between sending hour and arrival file.

    Hours are counted from an absolute instant, so the result does not depend
    on the session time zone.
    """
    feed = read_table(spark, data_dir, "feed_lines")
    per_line = feed.groupBy("line_id").agg(F.min("file_no").alias("first_file"), F.min("sent_at").alias("sent_at"))
    epoch_micros = int(epoch.timestamp()) * 1_000_000
    micros = F.unix_micros(F.col("sent_at")) - F.lit(epoch_micros)
    sent_hour = F.floor(micros / F.lit(3_600_000_000))
    lag = (F.col("first_file") - sent_hour).cast("int")
    return per_line.groupBy(lag.alias("lag")).agg(F.count("*").alias("lines"))


# ------------------------------------------------------------ reference SQL

FEED_LINES_PER_FILE_SQL = """
WITH received AS (SELECT file_no, count(*) AS received FROM feed_lines GROUP BY file_no),
firsts AS (SELECT line_id, min(file_no) AS f FROM feed_lines GROUP BY line_id),
new AS (SELECT f AS file_no, count(*) AS new_lines FROM firsts GROUP BY f)
SELECT file_no, received, coalesce(new_lines, 0) AS new_lines, received - coalesce(new_lines, 0) AS resent
FROM received LEFT JOIN new USING (file_no)"""

FEED_ARRIVAL_LAG_SQL = """
WITH firsts AS (SELECT line_id, min(file_no) AS f, min(sent_at) AS sent_at FROM feed_lines GROUP BY line_id)
SELECT CAST(f - floor((epoch_us(sent_at) - epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00')) / 3600000000) AS INTEGER) AS lag,
       count(*) AS lines
FROM firsts GROUP BY 1"""
