"""Structured Streaming jobs over the review line feed.

The feed delivers one row per line of review text in hourly files; a line may
be resent in the same or a later file.  Every job here:

* takes a streaming DataFrame with the declared feed schema, usually from
  ``read_feed_stream``;
* handles a resent line once across all micro-batches and restarts.  A resent
  line keeps its sending time, so a job looks it up among the line ids that it
  has stored for that day.  No job keeps streaming state;
* does its per-batch work in ``foreachBatch`` and writes each micro-batch to
  its own ``batch_id=N`` folder.  A batch that is replayed after a failure
  finds its folder committed and is skipped, or rewrites a folder that the
  failed attempt left uncommitted, so replays never add rows;
* runs with a checkpoint location, so a restart resumes at the first
  unprocessed file.

The jobs pass ``drain`` and ``timeout_s`` on to ``run_batches``: by default a
job processes what is available and stops.

Scoring happens inside ``foreachBatch`` because the scorer aggregates per
line; as a batch job it needs no streaming state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructType

from reviewlens.functions.text import split_lines
from reviewlens.operators.sentiment import score_texts, sentiment_class
from reviewlens.operators.sizing import narrowed
from reviewlens.sources.csv_io import read_csv, write_csv
from reviewlens.sources.storage import exists
from reviewlens.sources.tables import FEED_SCHEMA

TIMEOUT_S = 5000  # for a job that drains its input

LINE_SCHEMA = (
    "line_id BIGINT, review_ref BIGINT, line_no INT, value STRING, sent_at TIMESTAMP, first_file INT, sent_day BIGINT"
)
SCORED_SCHEMA = "line_id BIGINT, piece INT, review_ref BIGINT, line_no INT, text STRING, score DOUBLE"
SCORES_SCHEMA = StructType().add("text", StringType()).add("score", DoubleType())


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame; files are taken oldest first.

    ``source`` is the folder where files arrive, or a glob pattern; a single
    file needs a pattern, as Spark streams only folders by their plain path.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def first_copies(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch, one row each; of several copies the one in the smallest file counts."""
    first = F.min_by(F.struct("review_ref", "line_no", "value", "sent_at"), "file_no").alias("line")
    return (
        batch.groupBy("line_id")
        .agg(first, F.min("file_no").alias("first_file"))
        .select("line_id", "line.*", "first_file")
        .withColumn("sent_day", _day(F.col("sent_at")))
    )


def known_lines(batch: DataFrame, batch_id: int, known_dir: str, schema: str = "line_id BIGINT, sent_day BIGINT") -> DataFrame:
    """What other batches stored in ``known_dir`` for the sending days that this one touches."""
    days = batch.agg(F.min(_day(F.col("sent_at"))).alias("low"), F.max(_day(F.col("sent_at"))).alias("high")).first()
    return stored_batches(batch.sparkSession, known_dir, schema).where(
        (F.col("batch_id") != batch_id) & F.col("sent_day").between(days["low"], days["high"])
    )


def new_lines(batch: DataFrame, batch_id: int, known_dir: str) -> DataFrame:
    """The lines of a micro-batch that no other batch stored in ``known_dir``, one row each."""
    lines = first_copies(batch)
    if not exists(batch.sparkSession, known_dir):  # the first batch
        return lines
    return lines.join(known_lines(batch, batch_id, known_dir).select("line_id"), "line_id", "left_anti")


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None, csv: bool = False) -> None:
    """Store one micro-batch in ``path/batch_id=N`` as Parquet or headerless CSV, idempotently.

    A committed folder (with ``_SUCCESS``) means the batch was stored before
    the restart; the replay is skipped.  An uncommitted folder is a failed
    attempt of this same batch and is overwritten.
    """
    target = os.path.join(path, f"batch_id={batch_id}")
    if exists(df.sparkSession, os.path.join(target, "_SUCCESS")):
        return
    if csv:
        write_csv(df, target, header=False, mode="overwrite")
    else:
        df.write.mode("overwrite").parquet(target, partitionBy=partition_by)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    drain: bool = True,
    timeout_s: float | None = TIMEOUT_S,
) -> StreamingQuery:
    """Start ``handle(batch_df, batch_id)`` on every micro-batch.

    With ``drain`` the query processes all available input and stops
    (``availableNow``); the call returns when it has finished and raises if it
    did not finish within ``timeout_s``, where None sets no limit.  Otherwise the running query is
    returned for the caller to stop.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if drain:
        query = writer.trigger(availableNow=True).start()
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if finished is False:
            query.stop()
            raise TimeoutError(f"stream did not drain within {timeout_s} s")
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return query
    return writer.start()


def _day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone; 0 when unknown."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 86400), F.lit(0))


def line_pieces(lines: DataFrame) -> DataFrame:
    """Split each line's value on line feeds: line_id, piece, review_ref,
    line_no, text, sent_at (one row per piece, numbered from 0)."""
    return lines.select(
        "line_id", "review_ref", "line_no", "sent_at", F.posexplode(split_lines(F.col("value"))).alias("piece", "text")
    ).select(
        "line_id", F.col("piece").cast("int").alias("piece"), "review_ref", "line_no", "text", "sent_at"
    )


def score_pieces(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score every piece of every line on its own text."""
    pieces = line_pieces(lines)
    return score_texts(
        pieces, ["line_id", "piece"], "text", lexicon, carry=["review_ref", "line_no", "text", "sent_at"]
    )


# ------------------------------------------------------------------ jobs


def ingest_feed(feed: DataFrame, out_dir: str, checkpoint: str, **run) -> StreamingQuery:
    """Store each distinct line once: line_id, review_ref, line_no, value,
    sent_at, first_file (``stored_lines`` reads them).

    Lines are stored by sending day.  The stored table is the only memory of
    the job.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_lines(batch, batch_id, out_dir), batch_id, out_dir, ["sent_day"])

    return run_batches(feed, handle, checkpoint, **run)


def run_on_new_lines(
    feed: DataFrame, handle: Callable[[DataFrame, int], None], out_dir: str, checkpoint: str, **run
) -> StreamingQuery:
    """Start ``handle(lines, batch_id)`` on the lines that each micro-batch brings for the first time.

    For jobs that store results instead of lines: the ids handled are stored
    by sending day in ``<out_dir>-lines``.
    """
    known_dir = f"{out_dir.rstrip('/')}-lines"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, batch_id, known_dir).persist()
        handle(lines, batch_id)
        write_batch(lines.select("line_id", "sent_day"), batch_id, known_dir, ["sent_day"])
        lines.unpersist()

    return run_batches(feed, run_batch, checkpoint, **run)


def score_feed(
    feed: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, csv: bool = False, **run
) -> StreamingQuery:
    """Split, score and store every distinct line: one row per (line_id, piece).

    With ``csv`` only text and score are stored, as headerless CSV
    (``stored_csv_scores`` reads them).
    """

    def handle(lines: DataFrame, batch_id: int) -> None:
        scored = score_pieces(lines, lexicon)
        columns = SCORES_SCHEMA.names if csv else ["line_id", "piece", "review_ref", "line_no", "text", "score"]
        write_batch(scored.select(*columns), batch_id, out_dir, csv=csv)

    return run_on_new_lines(feed, handle, out_dir, checkpoint, **run)


def class_count_feed(feed: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, **run) -> StreamingQuery:
    """Running totals of scored pieces in each sentiment class.

    Every micro-batch stores two rows (target, total): the totals up to and
    including this batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_pieces(batch, lexicon).withColumn("target", sentiment_class(F.col("score")))
        counts = scored.groupBy("target").agg(F.count("*").alias("added"))
        before = running_class_totals(batch.sparkSession, out_dir, before_batch=batch_id)
        totals = before.join(counts, "target", "left").select(
            "target", (F.col("n") + F.coalesce("added", F.lit(0))).alias("total")
        )
        write_batch(totals.coalesce(1), batch_id, out_dir)

    return run_on_new_lines(feed, handle, out_dir, checkpoint, **run)


def hourly_sentiment_feed(feed: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, **run) -> StreamingQuery:
    """Per micro-batch partial sums per hourly event-time window of sent_at.

    Late lines are added to the window of their sending time whenever they
    arrive; ``hourly_totals`` merges the partial sums of all batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_pieces(batch, lexicon).withColumn("target", sentiment_class(F.col("score")))
        partial = scored.groupBy(F.window("sent_at", "1 hour").start.alias("window_start")).agg(
            F.count("*").alias("lines"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("scored"),
            F.count_if(F.col("target") == 1).alias("positive"),
        )
        write_batch(partial, batch_id, out_dir)

    return run_on_new_lines(feed, handle, out_dir, checkpoint, **run)


def read_text_stream(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Any unbounded source of text lines with a ``value`` column.

    ``fmt`` is a Spark streaming format (``text``, ``socket``, ``kafka`` ...)
    and ``options`` its reader options (``path``, ``host``/``port``, ...).
    Kafka's binary value is cast to a string.
    """
    stream = spark.readStream.format(fmt).options(**options).load()
    return stream.select(F.col("value").cast("string").alias("value"))


def score_text_stream(
    stream: DataFrame,
    lexicon: DataFrame,
    out_dir: str,
    checkpoint: str,
    **run,
) -> StreamingQuery:
    """Split unkeyed text lines on line feeds, score each piece and store it.

    Lines carry no key, so each micro-batch numbers its rows
    (``batch_id``, ``row_id``).  The numbering is only stable within one
    attempt, which is enough: a batch folder is written whole or rewritten
    whole (``write_batch``).  Output: row_id, piece, text, score.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(F.monotonically_increasing_id().alias("row_id"), "value")
        pieces = keyed.select("row_id", F.posexplode(split_lines(F.col("value"))).alias("piece", "text")).withColumn(
            "piece", F.col("piece").cast("int")
        )
        scored = score_texts(pieces, ["row_id", "piece"], "text", lexicon, carry=["text"])
        write_batch(scored.select("row_id", "piece", "text", "score"), batch_id, out_dir)

    return run_batches(stream, handle, checkpoint, **run)


# ------------------------------------------------------------ final views


def stored_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed micro-batch folders of a job, with their batch_id; empty when nothing is stored."""
    schema = f"{schema}, batch_id BIGINT"
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)


def stored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct lines that ``ingest_feed`` stored."""
    return stored_batches(spark, out_dir, LINE_SCHEMA).drop("sent_day", "batch_id")


def stored_csv_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The text and score of every piece that ``score_feed`` stored as CSV; an empty text reads back as null."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], SCORES_SCHEMA)
    return read_csv(spark, out_dir, SCORES_SCHEMA, header=False).select(*SCORES_SCHEMA.names)


def running_class_totals(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Pieces per sentiment class after the last stored batch, or before a given one (0 when none).

    Totals never fall, so the largest is the latest.
    """
    totals = stored_batches(spark, out_dir, "target INT, total BIGINT")
    if before_batch is not None:
        totals = totals.where(F.col("batch_id") < before_batch)
    classes = spark.range(2).select(F.col("id").cast("int").alias("target"))
    return classes.join(totals, "target", "left").groupBy("target").agg(F.coalesce(F.max("total"), F.lit(0)).alias("n"))


def hourly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the hourly partial sums of all stored batches."""
    parts = stored_batches(
        spark, out_dir, "window_start TIMESTAMP, lines BIGINT, score_sum DOUBLE, scored BIGINT, positive BIGINT"
    )
    merged = parts.groupBy("window_start").agg(
        F.sum("lines").alias("lines"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored").alias("scored"),
        F.sum("positive").alias("positive"),
    )
    return merged.select(
        "window_start",
        "lines",
        F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("mean_score"),
        "positive",
    )


def reassembled_reviews(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whole reviews joined from stored lines in line order, with their scores.

    Lines wait in the stored table until the rest of their review is in, so a
    line may be late by any time, and a review is scored once a reading instead
    of once a line.  Lines without a review_ref are left out.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line_id", "value")))
    reviews = (
        lines.where(F.col("review_ref").isNotNull())
        .groupBy("review_ref")
        .agg(F.count("*").alias("n_lines"), ordered.alias("lines"))
        .select("review_ref", "n_lines", F.array_join("lines.value", "\n").alias("text"))
    )
    scored = score_texts(reviews, ["review_ref"], "text", lexicon, carry=["n_lines", "text"])
    return scored.select("review_ref", "n_lines", "text", "score")


def compare_with_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """How the lines received of each review agree with its stored text (``reviews``: review_id, text).

    ``expected`` lines are stored and ``received`` came in.  ``missing`` stored
    lines have no received one of their number; ``changed`` received lines
    differ from the stored one or have none.  ``out_of_order`` lines came in a
    later file than some line after them: a running minimum of arrival files,
    taken from the review's end, tells.  ``same_text`` compares the whole.
    Without a stored text only ``received`` and ``out_of_order`` are known.
    """
    after = Window.partitionBy("review_ref").orderBy(F.col("line_no").desc()).rangeBetween(Window.unboundedPreceding, -1)
    known = lines.where(F.col("review_ref").isNotNull())
    overtaken = known.withColumn("overtaken", F.min("first_file").over(after) < F.col("first_file"))
    received = overtaken.groupBy("review_ref").agg(
        F.count("*").alias("received"),
        F.count_if("overtaken").alias("out_of_order"),
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", "value"))).alias("lines"),
    )
    streamed = received.select(F.col("review_ref").alias("review_id"))
    stored = narrowed(reviews, streamed).select("review_id", "text", split_lines(F.col("text")).alias("stored"))
    numbers = F.sequence(F.lit(0), F.size("stored") - 1)
    changed = F.filter("lines", lambda line: ~F.get(F.col("stored"), line["line_no"]).eqNullSafe(line["value"]))
    values = {
        "expected": F.size("stored").cast("long"),
        "missing": F.size(F.array_except(numbers, F.col("lines.line_no"))).cast("long"),
        "changed": F.size(changed).cast("long"),
        "same_text": F.array_join("lines.value", "\n") == F.col("text"),
    }
    if_stored = {name: F.when(F.col("text").isNotNull(), value) for name, value in values.items()}
    joined = received.join(stored, received["review_ref"] == stored["review_id"], "left").drop("review_id")
    return joined.withColumnRenamed("review_ref", "review_id").withColumns(if_stored).select(
        "review_id", "expected", "received", "missing", "changed", "out_of_order", "same_text"
    )


def batch_sizes(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows stored by each micro-batch of a job; batches that stored none have no row."""
    return stored_batches(spark, out_dir, schema).groupBy("batch_id").agg(F.count("*").alias("rows"))


def reconcile(input_pieces: DataFrame, output_rows: DataFrame) -> DataFrame:
    """One row: pieces in the input, rows in the output, and whether they match."""
    a = input_pieces.agg(F.count("*").alias("lines_in"))
    b = output_rows.agg(F.count("*").alias("rows_out"))
    return a.crossJoin(b).withColumn("match", F.col("lines_in") == F.col("rows_out"))
