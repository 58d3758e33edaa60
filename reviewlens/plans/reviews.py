"""Profiling and grade queries over the raw review export.

"Distinct reviews" are one row per review_id (see
``reviewlens.sources.reviews``); profile queries that describe the table as
stored count every stored row, repeats included.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.hashing import sample_hash
from reviewlens.functions.parsing import GRADE_MARKERS, TEXT_MARKERS, is_missing, parse_date, parse_grade
from reviewlens.operators.stats import equal_width_histogram, global_top_k, percent
from reviewlens.sources.csv_io import read_csv, write_csv
from reviewlens.sources.reviews import (
    VALIDATED_REVIEWS_SQL,
    dedupe_reviews,
    distinct_reviews,
    quarantine,
    raw_reviews,
    sql_strip,
)
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import REVIEWS_SCHEMA

# Grade bands of the report, both ends inclusive, highest first.
GRADE_BANDS = (("96-100", 96, 100), ("90-95", 90, 95), ("80-89", 80, 89), ("70-79", 70, 79))


def grade_band(grade: Column) -> Column:
    """Band label of a grade, or null below 70 / for a null grade.

    The label is looked up by the grade, so that a filter on the band names the
    grade only once: Spark repeats the grade's parsing wherever a filter names it.
    """
    labels = [next((label for label, lo, hi in GRADE_BANDS if lo <= g <= hi), None) for g in range(101)]
    return F.get(F.array(*[F.lit(label) for label in labels]), grade)


def band_domain(spark: SparkSession) -> DataFrame:
    """The four band labels, for zero-filling per-band results."""
    labels = ", ".join(f"('{label}')" for label, _, _ in GRADE_BANDS)
    return spark.sql(f"VALUES {labels} AS bands(band)")


# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, columns and distinct review_ids of the raw table."""
    raw = raw_reviews(spark, data_dir)
    return raw.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.count_distinct("review_id").alias("n_reviews"),
    )


def describe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and range of parsed grades, date range and
    text count, over every stored row in one aggregate."""
    raw = raw_reviews(spark, data_dir)
    g, d = parse_grade(F.col("grade")), parse_date(F.col("date"))
    return raw.select(g.alias("g"), d.alias("d"), "text").agg(
        F.count("g").alias("grade_count"),
        F.avg("g").alias("grade_mean"),
        F.stddev_samp("g").alias("grade_stddev"),
        F.min("g").alias("grade_min"),
        F.max("g").alias("grade_max"),
        F.min("d").alias("date_min"),
        F.max("d").alias("date_max"),
        F.count("text").alias("text_count"),
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the stored rows, all columns in one pass."""
    raw = raw_reviews(spark, data_dir)
    return raw.agg(
        F.count_if(F.col("review_id").isNull()).alias("review_id"),
        F.count_if(is_missing(F.col("grade"), GRADE_MARKERS)).alias("grade"),
        F.count_if(is_missing(F.col("publication"))).alias("publication"),
        F.count_if(is_missing(F.col("text"), TEXT_MARKERS)).alias("text"),
        F.count_if(is_missing(F.col("date"))).alias("date"),
    )


def flag_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct review: whether its stored grade and text count as missing."""
    flags = raw_reviews(spark, data_dir).select(
        "review_id",
        is_missing(F.col("grade"), GRADE_MARKERS).alias("grade_missing"),
        is_missing(F.col("text"), TEXT_MARKERS).alias("text_missing"),
    )
    return dedupe_reviews(flags)


def parse_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct review: the typed date and its parsed value (null if unreadable)."""
    reviews = distinct_reviews(spark, data_dir)
    return reviews.select("review_id", "raw_date", "date")


def picked_reviews(raw: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` distinct reviews in an order that review_id decides, with ``rank``.

    They are picked by id alone, so no other review's text is shuffled.
    """
    picks = global_top_k(dedupe_reviews(raw.select("review_id")), order, n).select("rank", "review_id")
    return dedupe_reviews(raw.join(F.broadcast(picks), "review_id"))


def first_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n distinct reviews with the smallest review_id, with date, text, grade."""
    picked = picked_reviews(raw_reviews(spark, data_dir), [F.col("review_id")], n)
    return picked.select(
        "rank", "review_id", parse_date(F.col("date")).alias("date"), "text", parse_grade(F.col("grade")).alias("grade")
    )


def sample_reviews_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Reviews whose md5-based hash falls below ``fraction * 2^32``.

    The hash depends only on seed and review_id, so the filter runs before the
    deduplication shuffle and the sample is the same under any partitioning.
    """
    raw = raw_reviews(spark, data_dir)
    kept = raw.where(sample_hash(F.col("review_id"), seed) < F.lit(int(fraction * 2**32)))
    return dedupe_reviews(kept).select(*REVIEWS_SCHEMA.fieldNames())


def sample_reviews_n(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly n distinct reviews (all if fewer): smallest (hash, review_id)."""
    order = [sample_hash(F.col("review_id"), seed), F.col("review_id")]
    return picked_reviews(raw_reviews(spark, data_dir), order, n).select("rank", *REVIEWS_SCHEMA.fieldNames())


def load_reviews_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw export into a table keyed by review_id, plus a quarantine.

    Writes two Parquet tables into a fresh run folder below the shared
    checkpoint folder: ``validated`` (one row per review_id, parsed grade and
    date, tidied publication, stored text) and ``quarantine`` (reviews whose
    grade or date is non-empty but unreadable, raw values kept).  Returns the
    validated table as written.
    """
    out = new_run_dir(spark, "validated_reviews")
    reviews = distinct_reviews(spark, data_dir)
    validated_path = os.path.join(out, "validated")
    reviews.select("review_id", "grade", "publication", "text", "date").write.mode("errorifexists").parquet(
        validated_path
    )
    validated = spark.read.parquet(validated_path)
    # The quarantine comes from the same validation plan, raw values kept.
    quarantine(reviews).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return validated


def reviews_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored review row as headed CSV and read it back typed."""
    path = os.path.join(new_run_dir(spark, "reviews_csv"), "reviews")
    write_csv(raw_reviews(spark, data_dir), path)
    return read_csv(spark, path, REVIEWS_SCHEMA)


def profile_reviews(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """The profile as one long table of (section, name, value) rows.

    Sections: ``shape`` (rows, columns, reviews), ``describe`` (grade and date
    statistics, text count), ``missing`` (per-column missing counts) and
    ``sample`` (reviews in the seeded sample).  All of it is one aggregate
    over one scan of the raw table, then unpivoted.
    """
    raw = raw_reviews(spark, data_dir)
    g, d = parse_grade(F.col("grade")), parse_date(F.col("date"))
    in_sample = sample_hash(F.col("review_id"), seed) < F.lit(int(fraction * 2**32))
    metrics = [
        ("shape", "n_rows", F.count("*")),
        ("shape", "n_columns", F.lit(len(raw.columns))),
        ("shape", "n_reviews", F.count_distinct("review_id")),
        ("describe", "grade_count", F.count(g)),
        ("describe", "grade_mean", F.avg(g)),
        ("describe", "grade_stddev", F.stddev_samp(g)),
        ("describe", "grade_min", F.min(g)),
        ("describe", "grade_max", F.max(g)),
        ("describe", "date_min", F.min(d)),
        ("describe", "date_max", F.max(d)),
        ("describe", "text_count", F.count("text")),
        ("missing", "review_id", F.count_if(F.col("review_id").isNull())),
        ("missing", "grade", F.count_if(is_missing(F.col("grade"), GRADE_MARKERS))),
        ("missing", "publication", F.count_if(is_missing(F.col("publication")))),
        ("missing", "text", F.count_if(is_missing(F.col("text"), TEXT_MARKERS))),
        ("missing", "date", F.count_if(is_missing(F.col("date")))),
        ("sample", "sampled_reviews", F.count_distinct(F.when(in_sample, F.col("review_id")))),
    ]
    one_row = raw.agg(*[m.cast("string").alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    stacked = ", ".join(f"'{sec}', '{name}', m{i}" for i, (sec, name, _) in enumerate(metrics))
    return one_row.selectExpr(f"stack({len(metrics)}, {stacked}) AS (section, name, value)")


# ---------------------------------------------------------------- grades


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per parsed grade, null grade as its own row."""
    return grade_counts_from(distinct_reviews(spark, data_dir))


def grade_counts_from(reviews: DataFrame) -> DataFrame:
    """Rows per ``grade`` of a frame with one row per review."""
    return reviews.groupBy("grade").agg(F.count("*").alias("n"))


def grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review's parsed grade and band label."""
    reviews = distinct_reviews(spark, data_dir)
    return reviews.select("review_id", "grade", grade_band(F.col("grade")).alias("band"))


def grade_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per band (0 for empty bands) and percentage of banded reviews."""
    return grade_band_shares_from(spark, distinct_reviews(spark, data_dir))


def grade_band_shares_from(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Band counts and shares of a frame with one row per review and ``grade``."""
    counts = reviews.select(grade_band(F.col("grade")).alias("band")).where(F.col("band").isNotNull())
    counts = counts.groupBy("band").agg(F.count("*").alias("n"))
    filled = band_domain(spark).join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    # The total over the four band rows comes from a window over those rows,
    # so the reviews are read once.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return filled.select("band", "n", percent(F.col("n"), total).alias("pct"))


def grade_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Parsed grades of distinct reviews in ``bins`` equal-width bins."""
    return equal_width_histogram(distinct_reviews(spark, data_dir), "grade", bins)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables (registered as views under their names),
# used by the tests as an independent statement of each query's result.

def _sql_missing(col: str, markers: tuple[str, ...] = ()) -> str:
    parts = [f"{col} IS NULL", f"{col} = ''", f"regexp_full_match(lower({sql_strip(col)}), '[+-]?nan')"]
    parts += [f"contains({col}, '{m}')" for m in markers]
    return "(" + " OR ".join(parts) + ")"


def _sql_band(col: str) -> str:
    cases = " ".join(f"WHEN {col} BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in GRADE_BANDS)
    return f"CASE {cases} END"


def sql_sample_hash(key: str, seed: int) -> str:
    return f"CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS UBIGINT)"


def sql_histogram(values_cte: str, bins: int) -> str:
    """SQL of an equal-width histogram over ``vals(x DOUBLE)`` defined by ``values_cte``."""
    return f"""
{values_cte},
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals),
binned AS (
  SELECT (SELECT count(*) FROM range(1, {bins}) r(i) WHERE b.lo + i * ((b.hi - b.lo) / CAST({bins} AS DOUBLE)) <= x) AS bin
  FROM vals, b),
grid AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM range(0, {bins}) r(i), b WHERE lo IS NOT NULL)
SELECT g.bin,
       CASE WHEN g.bin = 0 THEN lo ELSE lo + g.bin * ((hi - lo) / CAST({bins} AS DOUBLE)) END AS bin_lo,
       CASE WHEN g.bin = {bins - 1} THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / CAST({bins} AS DOUBLE)) END AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS n
FROM grid g"""


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 5 AS n_columns, count(DISTINCT review_id) AS n_reviews FROM reviews"

DESCRIBE_REVIEWS_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL.replace("(SELECT DISTINCT * FROM reviews)", "reviews")}
SELECT count(grade) AS grade_count, avg(grade) AS grade_mean, stddev_samp(grade) AS grade_stddev,
       min(grade) AS grade_min, max(grade) AS grade_max, min(date) AS date_min, max(date) AS date_max,
       count(text) AS text_count
FROM validated"""

MISSING_VALUE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE review_id IS NULL) AS review_id,
       count(*) FILTER (WHERE {_sql_missing('grade', GRADE_MARKERS)}) AS grade,
       count(*) FILTER (WHERE {_sql_missing('publication')}) AS publication,
       count(*) FILTER (WHERE {_sql_missing('text', TEXT_MARKERS)}) AS text,
       count(*) FILTER (WHERE {_sql_missing('date')}) AS date
FROM reviews"""

FLAG_MISSING_VALUES_SQL = f"""
SELECT review_id, {_sql_missing('grade', GRADE_MARKERS)} AS grade_missing,
       {_sql_missing('text', TEXT_MARKERS)} AS text_missing
FROM (SELECT DISTINCT * FROM reviews)"""

PARSE_REVIEW_DATES_SQL = f"WITH {VALIDATED_REVIEWS_SQL} SELECT review_id, raw_date, date FROM validated"

FIRST_REVIEWS_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS rank, review_id, date, text, grade
FROM validated ORDER BY review_id LIMIT 10"""

SAMPLE_REVIEWS_FRACTION_SQL = f"""
SELECT DISTINCT * FROM reviews WHERE {sql_sample_hash('review_id', 0)} < {int(0.1 * 2**32)}"""

SAMPLE_REVIEWS_N_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY h, review_id) AS INTEGER) AS rank, review_id, grade, publication, text, date
FROM (SELECT *, {sql_sample_hash('review_id', 0)} AS h FROM (SELECT DISTINCT * FROM reviews))
ORDER BY h, review_id LIMIT 5"""

GRADE_COUNTS_SQL = f"WITH {VALIDATED_REVIEWS_SQL} SELECT grade, count(*) AS n FROM validated GROUP BY grade"

GRADE_BANDS_SQL = f"WITH {VALIDATED_REVIEWS_SQL} SELECT review_id, grade, {_sql_band('grade')} AS band FROM validated"

GRADE_BAND_SHARES_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL},
bands(band) AS (VALUES {", ".join(f"('{label}')" for label, _, _ in GRADE_BANDS)}),
counts AS (SELECT {_sql_band('grade')} AS band, count(*) AS n FROM validated GROUP BY 1),
filled AS (SELECT bands.band, coalesce(n, 0) AS n FROM bands LEFT JOIN counts USING (band)),
total AS (SELECT sum(n) AS t FROM filled)
SELECT band, n, CASE WHEN t > 0 THEN floor(100.0 * n / t * 10 + 0.5) / 10 END AS pct FROM filled, total"""

GRADE_HISTOGRAM_SQL = "WITH " + f"{VALIDATED_REVIEWS_SQL}," + sql_histogram(
    "vals AS (SELECT CAST(grade AS DOUBLE) AS x FROM validated WHERE grade IS NOT NULL)", 10
)
