"""All tables behind the review analytics report, written in one run.

The reviews are validated and scored once; that scored table is written to
the run folder first, which also cuts the lineage, and every score-dependent
report table is derived from the written copy instead of scoring again.
The word tables (cloud weights, phrases, adjectives) read the text from it
as well.  Each table is written as Parquet into the same fresh run folder
below the shared checkpoint folder; the returned index lists each table with
its row count and location, read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import word_count
from reviewlens.operators.sizing import materialize
from reviewlens.operators.stats import confidence_band, equal_width_histogram, least_squares
from reviewlens.plans import reviews, sentiment, series, words
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.words import word_table

REPORT_TABLES = (
    "grade_histogram",
    "grade_counts",
    "grade_band_shares",
    "score_histogram",
    "word_cloud_weights",
    "collocations",
    "class_counts",
    "top_adjectives_by_class",
    "series_sorted_by_length",
    "score_length_regression",
    "regression_band",
)


def review_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report table and return (table, rows, path) for each."""
    out = new_run_dir(spark, "report")
    scored_path = os.path.join(out, "scored_reviews")
    sentiment.scored_reviews(spark, data_dir).select("review_id", "grade", "text", "score", "target").write.mode(
        "errorifexists"
    ).parquet(scored_path)
    scored = spark.read.parquet(scored_path)

    stopwords = word_table(spark, data_dir, "stopwords")
    points = scored.where(F.col("score").isNotNull()).select(
        "review_id", "score", word_count(F.col("text")).alias("n_words")
    )
    series_points = materialize(series.length_by_score_from(points))  # three tables read it
    vocabulary = words.cloud_vocabulary(scored, stopwords)
    tables = {
        "grade_histogram": equal_width_histogram(scored, "grade", 10),
        "grade_counts": reviews.grade_counts_from(scored),
        "grade_band_shares": reviews.grade_band_shares_from(spark, scored),
        "score_histogram": equal_width_histogram(scored, "score", 15),
        "word_cloud_weights": words.word_cloud_weights_from(vocabulary),
        "collocations": words.collocations_from(scored, vocabulary, stopwords),
        "class_counts": sentiment.class_counts_from(scored),
        "top_adjectives_by_class": words.top_adjectives_from(
            words.adjective_counts_from(spark, data_dir, scored), word_table(spark, data_dir, "exclusions")
        ),
        "series_sorted_by_length": series.sorted_by_length_from(series_points),
        "score_length_regression": least_squares(series_points, "score", "n_words"),
        "regression_band": confidence_band(series_points, "score", "n_words"),
    }
    index = None
    for name in REPORT_TABLES:
        path = os.path.join(out, name)
        tables[name].write.mode("errorifexists").parquet(path)
        row = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        index = row if index is None else index.unionByName(row)
    return index
