"""Word and score summaries stored per month, from which any longer period is answered.

Each month's reviews are summed up in a sketch of bounded size.  Sketches
merge, so a year or the whole is read from the stored months without reading or
scoring a review again.  Undated reviews have a summary of their own that
counts towards the whole alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.stats import top_k
from reviewlens.operators.tokens import drop_stopwords, review_tokens
from reviewlens.plans.sentiment import review_scores, scored_reviews
from reviewlens.sources.reviews import distinct_reviews
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.words import word_table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
SCORE_SKETCH_K = 1000  # rank error about 0.3%; up to so many scores are kept exactly
TRACKED_WORDS = 10_000  # count error about 0.02% of all words
SHARED_SKETCH_LG_K = 15  # standard error about 0.6%; smaller vocabularies are exact

_MONTH = "trunc(date, 'month')"


def stored_months(summaries: DataFrame, name: str) -> DataFrame:
    """One summary a month, written and read back."""
    path = new_run_dir(summaries.sparkSession, name)
    summaries.coalesce(1).write.parquet(path)
    return summaries.sparkSession.read.parquet(path)


def by_period(months: DataFrame) -> DataFrame:
    """Each month's summary once for the month, once for its year and once for the whole (``period``, ``start``)."""
    periods = [("month", F.col("month")), ("year", F.trunc("month", "year")), ("all", F.lit(None).cast("date"))]
    listed = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods))
    rows = months.select(F.explode(listed).alias("p"), "summary").select("p.period", "p.start", "summary")
    return rows.where("period = 'all' or start is not null")


def score_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quantile sketch of the scores of each month's distinct reviews."""
    scores = review_scores(spark, data_dir, F.expr(_MONTH).alias("month")).where(F.col("score").isNotNull())
    sketches = scores.groupBy("month").agg(F.kll_sketch_agg_double("score", F.lit(SCORE_SKETCH_K)).alias("summary"))
    return stored_months(sketches, "score-summaries")


def score_distribution_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantiles of the scores of each month, each year and all reviews."""
    merged = by_period(score_summaries(spark, data_dir)).groupBy("period", "start").agg(
        F.kll_merge_agg_double("summary", F.lit(SCORE_SKETCH_K)).alias("summary")
    )
    quantiles = F.array(*(
        F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias("value")) for q in QUANTILES
    ))
    rows = merged.select("period", "start", F.kll_sketch_get_n_double("summary").alias("n"), F.explode(quantiles).alias("x"))
    return rows.select("period", "start", "x.q", "n", "x.value")


def word_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sketch of the most frequent non-stop words of each month's distinct reviews."""
    reviews = distinct_reviews(spark, data_dir).select(F.expr(_MONTH).alias("month"), "text")
    words = drop_stopwords(review_tokens(reviews, key="month"), word_table(spark, data_dir, "stopwords"))
    summary = F.expr(f"approx_top_k_accumulate(token, {TRACKED_WORDS})").alias("summary")
    return stored_months(words.groupBy("month").agg(summary), "word-summaries")


def frequent_words_by_period(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop words of each month, each year and all reviews."""
    merged = by_period(word_summaries(spark, data_dir)).groupBy("period", "start").agg(
        F.expr(f"approx_top_k_combine(summary, {TRACKED_WORDS})").alias("summary")
    )
    # More than k are asked for, so that words of equal count are ordered by term.
    words = F.expr(f"explode(approx_top_k_estimate(summary, {4 * k}))").alias("x")
    counted = merged.select("period", "start", words).select("period", "start", F.col("x.item").alias("term"), F.col("x.count").alias("n"))
    return top_k(counted, ["period", "start"], [F.col("n").desc(), F.col("term")], k).select("period", "start", "rank", "term", "n")


def class_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different non-stop words each sentiment class uses, and how many both use."""
    reviews = scored_reviews(spark, data_dir).where(F.col("target").isNotNull())
    words = drop_stopwords(review_tokens(reviews, key="target"), word_table(spark, data_dir, "stopwords"))
    sketches = words.groupBy("target").agg(F.theta_sketch_agg("token", F.lit(SHARED_SKETCH_LG_K)).alias("words"))
    sides = sketches.agg(*(F.first(F.when(F.col("target") == k, F.col("words")), ignorenulls=True).alias(f"class_{k}") for k in (0, 1)))
    counted = {"words_0": F.col("class_0"), "words_1": F.col("class_1"), "words_both": F.theta_intersection("class_0", "class_1")}
    return sides.select(*(F.coalesce(F.theta_sketch_estimate(words), F.lit(0)).alias(name) for name, words in counted.items()))
