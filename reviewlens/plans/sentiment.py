"""Sentiment queries: scoring, classes and per-review sentiment summaries.

Two plans score the reviews with ``reviewlens.operators.sentiment``:

* ``review_scores``, for results without texts, scores every stored row where
  it is read and drops repeated reviews afterwards.  Only keys, sums and small
  columns are shuffled.
* ``scored_reviews``, for results with texts, first brings the distinct reviews
  together by review_id; the score aggregate reuses that partitioning, so the
  texts are shuffled once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reviewlens.functions.parsing import parse_grade, publication_key
from reviewlens.functions.text import split_lines, word_count
from reviewlens.operators.sentiment import SCORE_TEXTS_SQL, score_texts, scoring_tokens, sentiment_class
from reviewlens.operators.sizing import materialize
from reviewlens.operators.stats import (
    equal_width_histogram,
    fit_columns,
    fit_summary,
    global_top_k,
    top_k,
)
from reviewlens.operators.tokens import counted_words
from reviewlens.plans.reviews import _sql_band, band_domain, first_reviews, grade_band, sample_reviews_n, sql_histogram
from reviewlens.sources.csv_io import publish_csv, read_csv
from reviewlens.sources.reviews import VALIDATED_REVIEWS_SQL, dedupe_reviews, distinct_reviews, located_reviews, raw_reviews, sql_strip
from reviewlens.sources.storage import shared_dir
from reviewlens.sources.versioned import write_version
from reviewlens.sources.tables import read_table
from reviewlens.sources.words import CLEAN_LEXICON_SQL, normalize_term, word_table

SCORES_CSV_SCHEMA = StructType(
    [StructField("review_id", LongType()), StructField("text", StringType()), StructField("score", DoubleType())]
)


def class_domain(spark: SparkSession) -> DataFrame:
    """The two sentiment classes, for zero-filling per-class results."""
    return spark.sql("VALUES (0), (1) AS classes(target)")


def scored_reviews(spark: SparkSession, data_dir: str, breakdown: bool = False) -> DataFrame:
    """Distinct validated reviews with ``score`` (and shares with ``breakdown``)
    and ``target``, the sentiment class."""
    reviews = distinct_reviews(spark, data_dir)
    lexicon = word_table(spark, data_dir, "lexicon")
    others = [c for c in reviews.columns if c != "review_id"]
    scores = score_texts(reviews, ["review_id"], "text", lexicon, breakdown=breakdown, carry=others)
    return scores.withColumn("target", sentiment_class(F.col("score")))


def review_scores(spark: SparkSession, data_dir: str, *columns: str | Column, breakdown: bool = False) -> DataFrame:
    """``review_id``, ``columns``, ``score`` (and shares with ``breakdown``) and ``target`` of each distinct review.

    ``columns`` are small columns of the validated reviews, or expressions of
    them such as a word count of ``text``.
    """
    rows = located_reviews(spark, data_dir).select("review_id", "file", "row", "text", *columns)
    return located_scores(rows, word_table(spark, data_dir, "lexicon"), breakdown)


def located_scores(rows: DataFrame, lexicon: DataFrame, breakdown: bool = False, release: str | None = None) -> DataFrame:
    """Scores and classes of ``rows`` (of ``located_reviews``) with their columns but ``text``, one row per review."""
    keys = [c for c in rows.columns if c != "text"]
    scores = score_texts(rows, keys, "text", lexicon, breakdown=breakdown, release=release)
    return scores.drop("file", "row").distinct().withColumn("target", sentiment_class(F.col("score")))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised lexicon: one row per trimmed, lower-cased term."""
    return word_table(spark, data_dir, "lexicon")


def score_reviews_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct review and replace the scored table.

    The scored table lives at a stable place below the shared checkpoint
    folder (one table per input folder) and is versioned: each run scores all
    reviews and writes them as the next version, so a rerun or a retry after a
    crash leaves exactly one row per distinct review.  Returns the new version.
    """
    scored = scored_reviews(spark, data_dir).select("review_id", "publication", "grade", "date", "text", "score")
    return write_version(spark, scored, scored_table_dir(spark, data_dir))


def scored_table_dir(spark: SparkSession, data_dir: str, table: str = "scored_reviews") -> str:
    """Stable location of the scored table, or of its export, for one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "reviewlens", table, tag)


def sentiment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review's score and sentiment class."""
    return review_scores(spark, data_dir).select("review_id", "score", "target")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews are positive and how many are not, with shares.

    One global aggregate with a conditional count per class (partial in every
    task), then the one-row result is unpivoted into the two class rows.
    """
    return class_counts_from(review_scores(spark, data_dir))


def class_counts_from(scores: DataFrame) -> DataFrame:
    """Class counts and shares of a frame with one row per review and ``target``."""
    totals = scores.agg(
        F.count_if(F.col("target") == 0).alias("n0"), F.count_if(F.col("target") == 1).alias("n1")
    )
    rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("target"), F.col("n0").alias("n")),
                F.struct(F.lit(1).alias("target"), F.col("n1").alias("n")),
            )
        ),
        (F.col("n0") + F.col("n1")).alias("total"),
    )
    share = F.when(F.col("total") > 0, F.col("n") / F.col("total"))
    return rows.select(F.col("target").cast("int").alias("target"), F.col("n").cast("bigint").alias("n"), share.alias("share"))


def class_reviews(spark: SparkSession, data_dir: str, target: int = 1) -> DataFrame:
    """Reviews of one sentiment class with their stored text and score."""
    scored = scored_reviews(spark, data_dir)
    return scored.where(F.col("target") == target).select("review_id", "text", "score")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Scores of distinct reviews in ``bins`` equal-width bins."""
    return equal_width_histogram(review_scores(spark, data_dir), "score", bins)


def polarity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral and positive shares plus the compound score per review."""
    scores = review_scores(spark, data_dir, breakdown=True)
    return scores.select("review_id", "neg", "neu", "pos", F.col("score").alias("compound"))


def split_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every distinct review's text, empty and trailing lines kept."""
    reviews = distinct_reviews(spark, data_dir).where(F.col("text").isNotNull())
    return reviews.select("review_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def score_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of each review scored on its own, the batch twin of the stream.

    The line text rides through the scorer instead of being joined back.
    """
    lines = split_review_lines(spark, data_dir)
    lexicon = word_table(spark, data_dir, "lexicon")
    scored = score_texts(lines, ["review_id", "line_no"], "line", lexicon, carry=["line"])
    return scored.select("review_id", "line_no", "line", "score")


def spot_check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, grade and score of the first review and a seeded sample of five.

    Only the (at most six) picked reviews are scored.
    """
    first = first_reviews(spark, data_dir, 1).select(F.lit("first").alias("pick"), "review_id", "text", "grade")
    sample = sample_reviews_n(spark, data_dir).select(
        F.lit("sample").alias("pick"), "review_id", "text", parse_grade(F.col("grade")).alias("grade")
    )
    lexicon = word_table(spark, data_dir, "lexicon")
    scores = score_texts(first.unionByName(sample), ["pick", "review_id"], "text", lexicon, carry=["text", "grade"])
    return scores.select("pick", "review_id", "text", "grade", "score")


def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish review_id, text and score as headed CSV and return what reads back.

    The export has one fixed place for each input folder, and each run replaces
    the whole of it.
    """
    place = scored_table_dir(spark, data_dir, "scores_csv")
    publish_csv(scored_reviews(spark, data_dir).select("review_id", "text", "score"), place)
    return read_csv(spark, place, SCORES_CSV_SCHEMA)


def publication_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication (name variants merged): reviews, mean score, positives, mean grade.

    The aggregate is partially computed before the shuffle, so a publication
    holding a large share of all reviews sends one row per task.
    """
    scored = review_scores(spark, data_dir, "publication_key", "grade")
    return scored.groupBy("publication_key").agg(
        F.count("*").alias("reviews"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("target") == 1).alias("positive"),
        F.avg("grade").alias("mean_grade"),
    )


def publication_grade_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more generously each outlet grades than the sentiment of its reviews suggests."""
    return grade_gaps(review_scores(spark, data_dir, "publication_key", "grade"))


def grade_gaps(reviews: DataFrame) -> DataFrame:
    """Per publication_key: reviews, mean gap of their grades and its standard error.

    A gap is a grade minus the least-squares line of grade on score over all
    reviews, or minus the mean grade when all scores are equal.
    """
    points = materialize(reviews.where("grade is not null and score is not null"))
    line = points.agg(
        F.coalesce(F.regr_slope("grade", "score"), F.lit(0.0)).alias("slope"),
        F.avg("grade").alias("mean_grade"),
        F.avg("score").alias("of_score"),
    )
    gap = F.col("grade") - F.col("mean_grade") - F.col("slope") * (F.col("score") - F.col("of_score"))
    gaps = points.crossJoin(F.broadcast(line)).select("publication_key", gap.alias("gap"))
    return gaps.groupBy("publication_key").agg(
        F.count("*").alias("reviews"),
        F.avg("gap").alias("mean_gap"),
        (F.stddev_samp("gap") / F.sqrt(F.count("*"))).alias("std_error"),
    )


def grade_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of text sentiment with the critic's grade: r, fit, group means.

    The least-squares sums and both group means come from one aggregate, so
    the scored reviews are read once.
    """
    scored = review_scores(spark, data_dir, "grade").where(F.col("grade").isNotNull() & F.col("score").isNotNull())
    x, y = F.col("grade").cast("double"), F.col("score")
    summary = scored.agg(
        F.count("*").alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg(F.when(F.col("grade") >= 90, y)).alias("mean_score_high"),
        F.avg(F.when(F.col("grade") < 70, y)).alias("mean_score_low"),
    )
    return fit_columns(summary).select("n", "r", "slope", "intercept", "mean_score_high", "mean_score_low")


def band_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade band x sentiment class counts, with each band's class shares.

    Band totals come from a window over the eight result cells, so the
    scored reviews are read once.
    """
    from pyspark.sql.window import Window

    scored = review_scores(spark, data_dir, grade_band(F.col("grade")).alias("band"))
    counts = scored.where(F.col("band").isNotNull() & F.col("target").isNotNull()).groupBy("band", "target").agg(
        F.count("*").alias("n")
    )
    cells = band_domain(spark).crossJoin(class_domain(spark))
    filled = cells.join(F.broadcast(counts), ["band", "target"], "left").select(
        "band", "target", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    band_total = F.sum("n").over(Window.partitionBy("band"))
    return filled.select(
        "band", "target", "n", F.when(band_total > 0, F.col("n") / band_total).alias("share_of_band")
    )


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean score and positive share per calendar month of publication."""
    scored = review_scores(spark, data_dir, "date").where(F.col("date").isNotNull())
    agg = scored.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("reviews"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("target") == 1).alias("n_pos"),
        F.count("target").alias("n_classed"),
    )
    return agg.select(
        "month",
        "reviews",
        "mean_score",
        F.when(F.col("n_classed") > 0, F.col("n_pos") / F.col("n_classed")).alias("positive_share"),
    )


def extreme_reviews_per_publication(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each publication's k most positive and k most negative reviews.

    Every review is listed once per side with a side-specific sort key, and a
    single ``row_number() <= k`` over (publication_key, side) ranks both.
    Spark plans it as a partial top-k before the shuffle, so a dominant
    publication does not send all of its reviews to one task, and the scored
    reviews are read once.
    """
    scored = review_scores(spark, data_dir, "publication_key")
    base = scored.where(F.col("score").isNotNull() & F.col("publication_key").isNotNull())
    sides = base.select(
        "publication_key",
        "review_id",
        "score",
        F.explode(
            F.array(
                F.struct(F.lit("top").alias("side"), (-F.col("score")).alias("key")),
                F.struct(F.lit("bottom").alias("side"), F.col("score").alias("key")),
            )
        ).alias("s"),
    ).select("publication_key", "review_id", "score", "s.side", "s.key")
    ranked = top_k(sides, ["publication_key", "side"], [F.col("key"), F.col("review_id")], k)
    return ranked.select("publication_key", "side", "rank", "review_id", "score")


def length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review length (white-space words) per sentiment class: count, mean,
    lower median and maximum.

    Word counts are few distinct integers per class, so everything comes from
    one (target, n_words) histogram: running sums over it give the lower
    median (the value at position ceil(m/2)), and its totals give the count,
    mean and maximum.  The scored reviews are read once.
    """
    from pyspark.sql.window import Window

    scored = review_scores(spark, data_dir, word_count(F.col("text")).alias("n_words")).where(F.col("target").isNotNull())
    hist = scored.groupBy("target", "n_words").agg(F.count("*").alias("c"))
    by_target = Window.partitionBy("target")
    running = Window.partitionBy("target").orderBy("n_words").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "target",
        "n_words",
        "c",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(by_target).alias("m"),
    )
    stats = cum.groupBy("target").agg(
        F.max("m").alias("reviews"),
        (F.sum(F.col("n_words") * F.col("c")) / F.max("m")).alias("mean_words"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("m") / 2), F.col("n_words"))).alias("median_words"),
        F.max("n_words").alias("max_words"),
    )
    return class_domain(spark).join(F.broadcast(stats), "target", "left").select(
        "target",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.col("mean_words").cast("double").alias("mean_words"),
        F.col("median_words").cast("int").alias("median_words"),
        F.col("max_words").cast("int").alias("max_words"),
    )


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of review scores from one Greenwald-Khanna style sketch.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error by m/10,000,
    well inside the required 1% of m; returned values are actual scores.
    """
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    scores = review_scores(spark, data_dir)
    est = scores.agg(F.percentile_approx("score", qs, 10000).alias("v"))
    return est.select(
        F.posexplode_outer(F.col("v")).alias("i", "value")
    ).join(
        spark.createDataFrame([(i, q) for i, q in enumerate(qs)], "i int, q double"), "i", "right"
    ).select("q", "value")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scoring tokens with a lexicon valence, and distinct unknown words,
    in one aggregate over one pass of the tokens."""
    tokens = scoring_token_rows(spark, data_dir)
    lexicon = word_table(spark, data_dir, "lexicon")
    looked = tokens.join(lexicon, F.col("term_lc") == lexicon["term"], "left")
    totals = looked.agg(
        F.count("*").alias("tokens"),
        F.count_if(F.col("valence").isNotNull()).alias("matched"),
        F.count_distinct(F.when(F.col("term").isNull(), F.col("term_lc"))).alias("unknown_terms"),
    )
    return totals.select(
        "tokens", "matched", F.when(F.col("tokens") > 0, F.col("matched") / F.col("tokens")).alias("share"), "unknown_terms"
    )


def unknown_terms_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased scoring tokens that the lexicon lacks."""
    terms = F.transform(scoring_tokens(F.col("text")), F.lower)
    found = counted_words(distinct_reviews(spark, data_dir), "review_id", terms)
    lexicon = word_table(spark, data_dir, "lexicon")
    unknown = found.join(lexicon, F.col("word") == lexicon["term"], "left_anti")
    # Each review has one row for a word, so reviews are counted without telling them apart.
    counts = unknown.groupBy(F.col("word").alias("term")).agg(F.sum("n").alias("n"), F.count("*").alias("reviews"))
    ranked = global_top_k(counts, [F.col("n").desc(), F.col("term")], k)
    return ranked.select("rank", "term", "n", "reviews")


def scoring_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased scoring tokens of every distinct review: review_id, term_lc."""
    reviews = distinct_reviews(spark, data_dir)
    return reviews.select("review_id", F.explode(scoring_tokens(F.col("text"))).alias("tok")).select(
        "review_id", F.lower("tok").alias("term_lc")
    )


def publication_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored spelling of an outlet name under the key it merges into.

    One row per (publication_key, publication as stored): the number of
    distinct reviews with that spelling.  It shows which case and padding
    variants the per-publication summaries merge.
    """
    raw = dedupe_reviews(raw_reviews(spark, data_dir))
    keyed = raw.select("review_id", F.col("publication").alias("stored"), publication_key(F.col("publication")).alias("publication_key"))
    return keyed.groupBy("publication_key", "stored").agg(F.count("*").alias("reviews"))


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised lexicon terms whose raw rows disagree.

    One row per trimmed, lower-cased term whose raw rows carry more than one
    distinct non-null valence, more than one distinct non-null boost, or both
    a true and a not-true negator flag (null counts as false): raw_rows, the
    sorted distinct valences and boosts, and whether any row marks a negator.
    These are the terms whose cleaned entry is a mean of disagreeing values.
    """
    raw = read_table(spark, data_dir, "lexicon")
    normed = raw.select(
        normalize_term(F.col("term")).alias("term"),
        "valence",
        "boost",
        F.coalesce(F.col("is_negator"), F.lit(False)).alias("neg"),
    ).where(F.col("term") != "")
    grouped = normed.groupBy("term").agg(
        F.count("*").alias("raw_rows"),
        F.array_sort(F.collect_set("valence")).alias("valences"),
        F.array_sort(F.collect_set("boost")).alias("boosts"),
        F.count_distinct("neg").alias("neg_values"),
        F.bool_or("neg").alias("any_negator"),
    )
    conflict = (F.size("valences") > 1) | (F.size("boosts") > 1) | (F.col("neg_values") > 1)
    return grouped.where(conflict).select("term", "raw_rows", "valences", "boosts", "any_negator")


# ------------------------------------------------------------ reference SQL

SQL_WORD_COUNT = r"len(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+'))"

SCORED_REVIEWS_SQL = f"""
{VALIDATED_REVIEWS_SQL},
{CLEAN_LEXICON_SQL},
src AS (SELECT review_id AS k, text FROM validated),
{SCORE_TEXTS_SQL},
scored AS (
  SELECT v.*, s.score, s.neg, s.neu, s.pos,
         CAST(CASE WHEN s.score > -1 AND s.score <= 0.25 THEN 0 WHEN s.score > 0.25 AND s.score <= 1 THEN 1 END AS INTEGER) AS target
  FROM validated v JOIN scores s ON s.k = v.review_id
)"""

SENTIMENT_CLASSES_SQL = f"WITH {SCORED_REVIEWS_SQL} SELECT review_id, score, target FROM scored"

CLASS_COUNTS_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
t(target) AS (VALUES (0), (1)),
c AS (SELECT target, count(*) AS n FROM scored WHERE target IS NOT NULL GROUP BY target),
f AS (SELECT t.target, coalesce(n, 0) AS n FROM t LEFT JOIN c USING (target))
SELECT target, n, CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () END AS share FROM f"""

CLASS_REVIEWS_SQL = f"WITH {SCORED_REVIEWS_SQL} SELECT review_id, text, score FROM scored WHERE target = 1"

SCORE_HISTOGRAM_SQL = f"WITH {SCORED_REVIEWS_SQL}," + sql_histogram(
    "vals AS (SELECT score AS x FROM scored WHERE score IS NOT NULL)", 15
)

POLARITY_BREAKDOWN_SQL = f"WITH {SCORED_REVIEWS_SQL} SELECT review_id, neg, neu, pos, score AS compound FROM scored"

SCORE_REVIEW_LINES_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL},
{CLEAN_LEXICON_SQL},
lines AS (
  SELECT review_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) - 1 AS INTEGER) AS line_no,
         unnest(string_split(text, chr(10))) AS line
  FROM validated WHERE text IS NOT NULL),
src AS (SELECT {{'r': review_id, 'l': line_no}} AS k, line AS text FROM lines),
{SCORE_TEXTS_SQL}
SELECT review_id, line_no, line, score FROM lines JOIN scores ON scores.k = {{'r': review_id, 'l': line_no}}"""

PUBLICATION_SENTIMENT_SUMMARY_SQL = f"""
WITH {SCORED_REVIEWS_SQL}
SELECT publication_key, count(*) AS reviews, count(score) AS scored, avg(score) AS mean_score,
       count(*) FILTER (WHERE target = 1) AS positive, avg(grade) AS mean_grade
FROM scored GROUP BY publication_key"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {SCORED_REVIEWS_SQL}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, avg(score) AS mean_score,
       CASE WHEN count(target) > 0 THEN (count(*) FILTER (WHERE target = 1)) / count(target) END AS positive_share
FROM scored WHERE date IS NOT NULL GROUP BY 1"""

BAND_CLASS_CROSSTAB_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
cells AS (SELECT band, target FROM (VALUES ('96-100'), ('90-95'), ('80-89'), ('70-79')) b(band),
                                   (VALUES (0), (1)) t(target)),
c AS (SELECT {_sql_band('grade')} AS band, target, count(*) AS n FROM scored
      WHERE target IS NOT NULL AND {_sql_band('grade')} IS NOT NULL GROUP BY 1, 2),
f AS (SELECT cells.band, cells.target, coalesce(n, 0) AS n FROM cells LEFT JOIN c USING (band, target))
SELECT band, target, n, CASE WHEN sum(n) OVER (PARTITION BY band) > 0 THEN n / sum(n) OVER (PARTITION BY band) END AS share_of_band
FROM f"""

EXTREME_REVIEWS_PER_PUBLICATION_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
cands AS (SELECT publication_key, review_id, score FROM scored WHERE score IS NOT NULL AND publication_key IS NOT NULL),
ranked AS (
  SELECT *, 'top' AS side, row_number() OVER (PARTITION BY publication_key ORDER BY score DESC, review_id) AS rank FROM cands
  UNION ALL
  SELECT *, 'bottom' AS side, row_number() OVER (PARTITION BY publication_key ORDER BY score ASC, review_id) AS rank FROM cands)
SELECT publication_key, side, CAST(rank AS INTEGER) AS rank, review_id, score FROM ranked WHERE rank <= 3"""

LENGTH_BY_CLASS_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
l AS (SELECT target, {SQL_WORD_COUNT} AS n_words FROM scored WHERE target IS NOT NULL),
r AS (SELECT target, n_words, row_number() OVER (PARTITION BY target ORDER BY n_words) AS rn,
             count(*) OVER (PARTITION BY target) AS m FROM l),
s AS (SELECT target, count(*) AS reviews, avg(n_words) AS mean_words,
             CAST(min(n_words) FILTER (WHERE rn = ceil(m / 2.0)) AS INTEGER) AS median_words,
             CAST(max(n_words) AS INTEGER) AS max_words FROM r GROUP BY target)
SELECT t.target, coalesce(reviews, 0) AS reviews, mean_words, median_words, max_words
FROM (VALUES (0), (1)) t(target) LEFT JOIN s USING (target)"""

_SCORING_TOKENS_SQL = r"""
stoks AS (
  SELECT review_id, lower(unnest(list_transform(
           list_filter(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+'), lambda x: length(x) > 1),
           lambda x: CASE WHEN length(regexp_replace(x, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g')) >= 2
                     THEN regexp_replace(x, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g') ELSE x END))) AS term_lc
  FROM validated
)"""

LEXICON_COVERAGE_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}, {CLEAN_LEXICON_SQL}, {_SCORING_TOKENS_SQL}
SELECT count(*) AS tokens, count(*) FILTER (WHERE lex.valence IS NOT NULL) AS matched,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE lex.valence IS NOT NULL)) / count(*) END AS share,
       count(DISTINCT term_lc) FILTER (WHERE lex.term IS NULL) AS unknown_terms
FROM stoks LEFT JOIN lex ON lex.term = stoks.term_lc"""

UNKNOWN_TERMS_TOP_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}, {CLEAN_LEXICON_SQL}, {_SCORING_TOKENS_SQL},
c AS (SELECT term_lc AS term, count(*) AS n, count(DISTINCT review_id) AS reviews FROM stoks
      WHERE term_lc NOT IN (SELECT term FROM lex) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n, reviews
FROM c ORDER BY n DESC, term LIMIT 100"""


PUBLICATION_NAME_VARIANTS_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT v.publication_key, r.publication AS stored, count(*) AS reviews
FROM validated v JOIN (SELECT DISTINCT review_id, publication FROM reviews) r USING (review_id)
GROUP BY 1, 2"""

GRADE_SCORE_CORRELATION_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
p AS (SELECT CAST(grade AS DOUBLE) AS x, score AS y FROM scored WHERE grade IS NOT NULL AND score IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
       avg(y) FILTER (WHERE x >= 90) AS mean_score_high,
       avg(y) FILTER (WHERE x < 70) AS mean_score_low
FROM p"""

LEXICON_CONFLICTS_SQL = f"""
WITH n AS (
  SELECT lower({sql_strip('term')}) AS term, valence, boost, coalesce(is_negator, false) AS neg
  FROM lexicon WHERE lower({sql_strip('term')}) <> ''),
g AS (
  SELECT term, count(*) AS raw_rows,
         coalesce(list_sort(list_distinct(list(valence) FILTER (WHERE valence IS NOT NULL))), CAST([] AS DOUBLE[])) AS valences,
         coalesce(list_sort(list_distinct(list(boost) FILTER (WHERE boost IS NOT NULL))), CAST([] AS DOUBLE[])) AS boosts,
         count(DISTINCT neg) AS neg_values, bool_or(neg) AS any_negator
  FROM n GROUP BY term)
SELECT term, raw_rows, valences, boosts, any_negator FROM g
WHERE len(valences) > 1 OR len(boosts) > 1 OR neg_values > 1"""
