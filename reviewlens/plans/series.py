"""The score/length series of the report and the fits over it.

The series keys review length by score: one point per distinct score, the
review with the largest review_id winning ("last wins"), as the report's
dictionary keyed by score did.  The fits are single aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import word_count
from reviewlens.operators.sizing import materialize
from reviewlens.operators.stats import confidence_band, least_squares
from reviewlens.plans.sentiment import SCORED_REVIEWS_SQL, SQL_WORD_COUNT, review_scores

BOOTSTRAP_RESAMPLES = 200
BOOTSTRAP_SEED = 0


def scored_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, score and white-space word count of scored distinct reviews."""
    scored = review_scores(spark, data_dir, word_count(F.col("text")).alias("n_words"))
    return scored.where(F.col("score").isNotNull()).select("review_id", "score", "n_words")


def length_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per distinct score: the last review's length and the first review_id.

    ``max_by`` keeps the point of the largest review_id; the aggregate is
    partial before the shuffle, so a score shared by many reviews is combined
    in each task.
    """
    return length_by_score_from(scored_lengths(spark, data_dir))


def length_by_score_from(points: DataFrame) -> DataFrame:
    """The series from (review_id, score, n_words) rows with non-null scores."""
    return points.groupBy("score").agg(
        F.max_by("n_words", "review_id").alias("n_words"),
        F.min("review_id").alias("first_id"),
    )


def series_sorted_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series ranked by ascending length, ties by each score's first review."""
    return sorted_by_length_from(length_by_score(spark, data_dir))


def sorted_by_length_from(series: DataFrame) -> DataFrame:
    """Rank a series by (n_words, first_id).

    The series has at most one row per distinct four-decimal score (20,001
    values), so a global ordering over it stays small at any input size.
    """
    from pyspark.sql.window import Window

    w = Window.orderBy("n_words", "first_id")
    return series.select(F.row_number().over(w).cast("int").alias("rank"), "score", "n_words", "first_id")


def series_sorted_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series ranked by ascending score (bounded by 20,001 distinct scores)."""
    from pyspark.sql.window import Window

    series = length_by_score(spark, data_dir)
    return series.select(F.row_number().over(Window.orderBy("score")).cast("int").alias("rank"), "score", "n_words")


def score_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of length on score over the series' points."""
    return least_squares(length_by_score(spark, data_dir), "score", "n_words")


def score_length_regression_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fit over every scored review rather than one point per score."""
    return least_squares(scored_lengths(spark, data_dir), "score", "n_words")


def regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted line and closed-form 95% band over 100 grid points of score."""
    return confidence_band(length_by_score(spark, data_dir), "score", "n_words")


def regression_band_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """95% band of the series fit by resampling points with replacement.

    The series (at most one point per distinct score) is materialised once.
    Poisson bootstrap: each point enters resample b with a Poisson(1) weight
    drawn from a hash of (seed, b, score), which approximates sampling n points
    with replacement and needs no shuffle to draw.  Each resample's weighted
    least-squares fit is one aggregate over (b, point) rows; the band at each
    grid x is the 2.5% and 97.5% percentile of the resampled fits there.
    Output: i, x, fit (of the full data), lower, upper, resamples.
    """
    points = materialize(length_by_score(spark, data_dir))
    series = points.select(F.col("score").alias("x"), F.col("n_words").cast("double").alias("y"))
    reps = spark.range(resamples).select(F.col("id").alias("b"))
    u = (F.xxhash64(F.lit(seed), F.col("b"), F.col("x")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / F.lit(
        float(1 << 53)
    )
    # Poisson(1) by inverse CDF over its first terms (P(k > 10) < 1e-8).
    cdf, acc = [], 0.0
    for k in range(11):
        p = math.exp(-1.0) / math.factorial(k)
        acc += p
        cdf.append(acc)
    weight = F.lit(11)
    for k in reversed(range(11)):
        weight = F.when(u <= F.lit(cdf[k]), F.lit(k)).otherwise(weight)
    weighted = series.crossJoin(F.broadcast(reps)).withColumn("w", weight.cast("double")).where(F.col("w") > 0)
    sw = F.sum("w")
    fits = weighted.groupBy("b").agg(
        sw.alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
    )
    sxx = F.col("swxx") - F.col("swx") * F.col("swx") / F.col("sw")
    sxy = F.col("swxy") - F.col("swx") * F.col("swy") / F.col("sw")
    fits = fits.select(
        "b", F.try_divide(sxy, sxx).alias("slope"), (F.col("swy") / F.col("sw")).alias("my"), (F.col("swx") / F.col("sw")).alias("mx")
    ).where(F.col("slope").isNotNull())
    fits = fits.select("b", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))
    band = confidence_band(points, "score", "n_words").select("i", "x", "fit")
    curves = band.crossJoin(F.broadcast(fits)).select(
        "i", "x", "fit", (F.col("intercept") + F.col("slope") * F.col("x")).alias("yb")
    )
    return curves.groupBy("i", "x", "fit").agg(
        F.percentile("yb", 0.025).alias("lower"),
        F.percentile("yb", 0.975).alias("upper"),
        F.count("*").alias("resamples"),
    )


# ------------------------------------------------------------ reference SQL

_SERIES_SQL = f"""
{SCORED_REVIEWS_SQL},
pts AS (SELECT review_id, score, {SQL_WORD_COUNT} AS n_words FROM scored WHERE score IS NOT NULL),
series AS (SELECT score, CAST(arg_max(n_words, review_id) AS INTEGER) AS n_words, min(review_id) AS first_id
           FROM pts GROUP BY score)"""


def _sql_fit(points: str) -> str:
    return f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN power(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)), 2) END AS r2
FROM {points}"""


LENGTH_BY_SCORE_SQL = f"WITH {_SERIES_SQL} SELECT score, n_words, first_id FROM series"

SERIES_SORTED_BY_LENGTH_SQL = f"""
WITH {_SERIES_SQL}
SELECT CAST(row_number() OVER (ORDER BY n_words, first_id) AS INTEGER) AS rank, score, n_words, first_id FROM series"""

SERIES_SORTED_BY_SCORE_SQL = f"""
WITH {_SERIES_SQL}
SELECT CAST(row_number() OVER (ORDER BY score) AS INTEGER) AS rank, score, n_words FROM series"""

SCORE_LENGTH_REGRESSION_SQL = f"WITH {_SERIES_SQL}" + _sql_fit(
    "(SELECT score AS x, CAST(n_words AS DOUBLE) AS y FROM series)"
)

SCORE_LENGTH_REGRESSION_ALL_SQL = f"WITH {_SERIES_SQL}" + _sql_fit(
    "(SELECT score AS x, CAST(n_words AS DOUBLE) AS y FROM pts)"
)

REGRESSION_BAND_SQL = f"""
WITH {_SERIES_SQL},
f AS (
  SELECT count(*) AS n, avg(score) AS mx, avg(n_words) AS my, regr_sxx(n_words, score) AS sxx,
         regr_syy(n_words, score) AS syy, regr_sxy(n_words, score) AS sxy, min(score) AS min_x, max(score) AS max_x
  FROM series),
g AS (
  SELECT CAST(i AS INTEGER) AS i, min_x + i * (max_x - min_x) / 99.0 AS x, n, mx, sxx, syy, sxy,
         CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope
  FROM f, range(0, 100) r(i) WHERE n > 0),
h AS (SELECT *, (my_ - slope * mx) + slope * x AS fit FROM (SELECT g.*, f.my AS my_ FROM g, f))
SELECT i, x, fit,
       CASE WHEN fit IS NOT NULL AND n >= 3 THEN fit - 1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2))
            * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS lower,
       CASE WHEN fit IS NOT NULL AND n >= 3 THEN fit + 1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2))
            * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS upper
FROM h"""
