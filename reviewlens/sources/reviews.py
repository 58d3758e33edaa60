"""The raw review export and its validated form.

``distinct_reviews`` is the basis of every review query: one row per
review_id, with grade and date parsed, publication tidied and text as stored.
Repeated stored rows are identical, so any one of them represents the review.

The deduplication shuffles by review_id once.  Everything downstream that
groups by review_id (the scorer in particular) reuses that hash partitioning,
so scoring adds no second exchange of the review table.

``located_reviews`` is the basis of queries that derive small values from the
texts: every stored row with its place in storage as a key, so that the values
can be made where the text is read and repeats dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.parsing import parse_date, parse_grade, publication_key, tidy_publication
from reviewlens.functions.text import strip_white_space
from reviewlens.sources.tables import read_table


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the review export, repeats included."""
    return read_table(spark, data_dir, "reviews")


def dedupe_reviews(raw: DataFrame) -> DataFrame:
    """One stored row per review_id (stored copies are identical).

    ``dropDuplicates`` keeps a partial aggregate before its shuffle, so copies
    are collapsed inside each map task: even a review whose copies make up a
    large share of all rows sends at most one row per task to the exchange.
    The result is hash-partitioned by review_id, which the scorer's aggregate
    and the join back to the reviews reuse without another exchange.
    """
    return raw.dropDuplicates(["review_id"])


def validate(raw_distinct: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed columns plus the raw grade and date, one row per review, and the columns ``keep``.

    Columns: review_id, grade INT, publication, publication_key, text,
    date DATE, raw_grade, raw_date, raw_publication.
    """
    return raw_distinct.select(
        "review_id",
        parse_grade(F.col("grade")).alias("grade"),
        tidy_publication(F.col("publication")).alias("publication"),
        publication_key(F.col("publication")).alias("publication_key"),
        "text",
        parse_date(F.col("date")).alias("date"),
        F.col("grade").alias("raw_grade"),
        F.col("date").alias("raw_date"),
        F.col("publication").alias("raw_publication"),
        *keep,
    )


def located_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated reviews, one row per stored row, repeats included.

    ``file`` and ``row`` say where a row is stored and tell repeats apart.
    Rows stay in the task that reads them, unless the table is so small that
    some cores would have none to read: then they are dealt out by review_id.
    """
    raw, cores = raw_reviews(spark, data_dir), spark.sparkContext.defaultParallelism
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    rows = validate(raw.select("*", *place), ("file", "row"))
    return rows.repartition(cores, "review_id") if raw.select("review_id").rdd.getNumPartitions() < cores else rows


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated reviews, one row per review_id."""
    return validate(dedupe_reviews(raw_reviews(spark, data_dir)))


def quarantine(validated: DataFrame) -> DataFrame:
    """Reviews whose grade or date is non-empty after trimming but unreadable."""
    bad_grade = (strip_white_space(F.col("raw_grade")) != "") & F.col("grade").isNull()
    bad_date = (strip_white_space(F.col("raw_date")) != "") & F.col("date").isNull()
    return validated.where(F.coalesce(bad_grade, F.lit(False)) | F.coalesce(bad_date, F.lit(False))).select(
        "review_id",
        F.col("raw_grade").alias("grade"),
        F.col("raw_publication").alias("publication"),
        "text",
        F.col("raw_date").alias("date"),
        F.coalesce(bad_grade, F.lit(False)).alias("bad_grade"),
        F.coalesce(bad_date, F.lit(False)).alias("bad_date"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB formulations of the same rules, used by the tests as an independent
# check.  They read the raw tables registered as views under their names.

# White space (as in reviewlens.functions.text) in RE2 syntax.
SQL_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def sql_strip(expr: str) -> str:
    """SQL for ``expr`` with outer white space removed."""
    return f"regexp_replace({expr}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"


VALIDATED_REVIEWS_SQL = f"""
validated AS (
  SELECT review_id,
         CASE WHEN regexp_full_match({sql_strip('grade')}, '[0-9]{{1,3}}')
                   AND CAST({sql_strip('grade')} AS INTEGER) <= 100
              THEN CAST({sql_strip('grade')} AS INTEGER) END AS grade,
         NULLIF({sql_strip('publication')}, '') AS publication,
         lower(NULLIF({sql_strip('publication')}, '')) AS publication_key,
         text,
         CASE WHEN regexp_full_match({sql_strip('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND substr({sql_strip('date')}, 1, 4) <> '0000'
              THEN CAST(try_strptime({sql_strip('date')}, '%Y-%m-%d') AS DATE) END AS date,
         grade AS raw_grade,
         date AS raw_date
  FROM (SELECT DISTINCT * FROM reviews) r
)"""
