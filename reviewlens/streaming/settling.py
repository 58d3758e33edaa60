"""When live figures can be trusted: how a review's score moves as its lines arrive.

A review is streamed line by line, and some lines are late.  Each micro-batch
scores only the reviews that it brings lines for, and of these only the states
from the first new line on; earlier states stay as stored.  The stored lines
and scores are the only memory of the job, so it resumes after any stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.sentiment import score_texts, sentiment_class
from reviewlens.operators.sizing import small
from reviewlens.sources.storage import exists
from reviewlens.streaming.feed import LINE_SCHEMA, first_copies, known_lines, run_batches, stored_batches, write_batch

SCORE_SCHEMA = "review_ref BIGINT, file_no INT, since INT, score DOUBLE"


def _earlier_arrivals(batch: DataFrame, batch_id: int, lines_dir: str) -> DataFrame:
    """The lines of a micro-batch that are new, or known only from a later file."""
    lines = first_copies(batch.where("review_ref is not null"))
    if not exists(batch.sparkSession, lines_dir):  # the first batch
        return lines
    known = known_lines(batch, batch_id, lines_dir, "line_id BIGINT, first_file INT, sent_day BIGINT")
    known = known.groupBy("line_id").agg(F.min("first_file").alias("known_file"))
    return lines.join(known, "line_id", "left").where("known_file is null or first_file < known_file").drop("known_file")


def _states(lines: DataFrame, batch_id: int) -> DataFrame:
    """review_ref, file_no, since and text of every state that the lines of batch ``batch_id`` make or change.

    The texts are read only for the sending days on which the batch's reviews have lines.
    """
    touched = small(lines.where(F.col("batch_id") == batch_id).groupBy("review_ref").agg(F.min("first_file").alias("since")))
    days = [r["sent_day"] for r in lines.join(touched, "review_ref").select("sent_day").distinct().collect()]
    line = F.min_by(F.struct("line_no", "line_id", "value", "first_file"), "first_file").alias("line")
    return (
        lines.where(F.col("sent_day").isin(days))
        .join(touched, "review_ref")
        .groupBy("review_ref", "since", "line_id")
        .agg(line)
        .groupBy("review_ref", "since")
        .agg(F.array_sort(F.collect_list("line")).alias("lines"))
        .withColumn("file_no", F.explode(F.array_distinct("lines.first_file")))
        .where("file_no >= since")
        .withColumn("arrived", F.filter("lines", lambda x: x["first_file"] <= F.col("file_no")))
        .select("review_ref", "file_no", "since", F.array_join("arrived.value", "\n").alias("text"))
    )


def score_arrivals(feed: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, **run) -> StreamingQuery:
    """Store the score of each review after every file that brings it new lines (``stored_scores`` reads them).

    Lines without a review_ref are left out.  Lines are kept in ``<out_dir>-lines``.
    """
    lines_dir = f"{out_dir.rstrip('/')}-lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_earlier_arrivals(batch, batch_id, lines_dir), batch_id, lines_dir, ["sent_day"])
        states = _states(stored_batches(batch.sparkSession, lines_dir, LINE_SCHEMA), batch_id)
        scores = score_texts(states, ["review_ref", "file_no"], "text", lexicon, carry=["since"])
        write_batch(scores.select("review_ref", "file_no", "since", "score"), batch_id, out_dir)

    return run_batches(feed, handle, checkpoint, **run)


def stored_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """review_ref, file_no and score as they stand after all batches.

    A batch that scored a review from file ``since`` on replaces what earlier
    batches stored from there.
    """
    later = Window.partitionBy("review_ref").orderBy(F.col("batch_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    scores = stored_batches(spark, out_dir, SCORE_SCHEMA).withColumn("redone", F.min("since").over(later))
    return scores.where("redone is null or file_no < redone").select("review_ref", "file_no", "score")


def settled_scores(scores: DataFrame) -> DataFrame:
    """One row per review: its first and last files with their scores, and when the score and class stopped changing.

    ``revisions`` counts the files that changed the score; from ``settled_file``
    on the class stays the final one.
    """
    review = Window.partitionBy("review_ref")
    before = F.lag(F.struct("score")).over(review.orderBy("file_no"))
    steps = (
        scores.withColumn("target", sentiment_class(F.col("score")))
        .withColumn("before", before)
        .withColumn("final", F.max_by(F.struct("target"), "file_no").over(review))
        .withColumn("other", F.when(~F.col("target").eqNullSafe(F.col("final.target")), F.col("file_no")))
        .withColumn("last_other", F.max("other").over(review))
    )
    revised = F.col("before").isNotNull() & ~F.col("score").eqNullSafe(F.col("before.score"))
    return steps.groupBy("review_ref").agg(
        F.min("file_no").alias("first_file"),
        F.max("file_no").alias("last_file"),
        F.min_by("score", "file_no").alias("first_score"),
        F.max_by("score", "file_no").alias("final_score"),
        F.count_if(revised).alias("revisions"),
        F.min(F.when(F.col("last_other").isNull() | (F.col("file_no") > F.col("last_other")), F.col("file_no"))).alias("settled_file"),
    )
