"""What lies behind the scores: telling words, odd ones out, and topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import normalized_tokens
from reviewlens.operators.sentiment import explain_texts, sentiment_class
from reviewlens.operators.sizing import materialize, narrowed
from reviewlens.operators.stats import global_top_k
from reviewlens.plans.sentiment import SCORE_REVIEW_LINES_SQL, SCORED_REVIEWS_SQL, review_scores, score_review_lines
from reviewlens.sources.reviews import dedupe_reviews, located_reviews, raw_reviews
from reviewlens.sources.tables import read_table
from reviewlens.sources.words import word_table

NOUN_TAGS = ("NN", "NNS")


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that moved each review's score, how far and in which direction.

    ``valence`` is the word list's value, ``value`` what capitals, degree
    words, negation and contrast make of it.  The texts stay where they are
    read; only the telling words are shuffled, to drop those of repeated rows.
    """
    rows = located_reviews(spark, data_dir).select("review_id", "file", "row", "text")
    told = explain_texts(rows, ["review_id", "file", "row"], "text", word_table(spark, data_dir, "lexicon"))
    return told.drop("file", "row").dropDuplicates(["review_id", "pos"])


def _standing(points: DataFrame, value: str) -> DataFrame:
    """For each ``value``: twice the number of smaller ones plus the number of equal ones."""
    counts = points.groupBy(value).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.orderBy(value))  # grades and rounded scores take few values
    return counts.select(value, (2 * up_to - F.col("n")).alias(f"{value}_standing"))


def grade_score_disagreements(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k reviews whose text and grade disagree most: scoring errors, irony, mistyped grades.

    A review's place among all grades is compared with its place among all
    scores, so the two need no common scale.  ``gap`` is positive when the text
    is kinder than the grade.
    """
    points = review_scores(spark, data_dir, "grade").where("grade is not null and score is not null")
    points = materialize(points.select("review_id", "grade", "score"))
    placed = points.join(F.broadcast(_standing(points, "grade")), "grade").join(F.broadcast(_standing(points, "score")), "score")
    apart = F.col("score_standing") - F.col("grade_standing")
    first = global_top_k(placed.withColumn("apart", apart), [F.abs("apart").desc(), F.col("review_id")], k)
    total = points.agg(F.count("*").alias("m"))
    texts = dedupe_reviews(narrowed(raw_reviews(spark, data_dir).select("review_id", "text"), first.select("review_id")))
    return (
        first.crossJoin(F.broadcast(total))
        .join(texts, "review_id")
        .select("rank", "review_id", "grade", "score", (F.col("apart") / (2 * F.col("m"))).alias("gap"), "text")
    )


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers praise and criticise: the sentiment of the lines that mention each noun."""
    nouns = word_table(spark, data_dir, "pos_tags").where(F.col("tag").isin(*NOUN_TAGS)).select("term").distinct()
    return mention_sentiment(score_review_lines(spark, data_dir), nouns)


def mention_sentiment(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Sentiment of scored lines (review_id, line, score) for each of ``terms`` that they mention.

    Lines lie together by review, so each review's mentions are put in order by
    term in place, and the first one of a term counts the review.  A task sums
    by term only; it holds no sums for each review.
    """
    words = F.array_distinct(normalized_tokens(F.col("line")))
    # Without "outer", Spark may tokenise every line a second time to leave out empty ones.
    mentions = lines.select("review_id", "score", F.explode_outer(words).alias("term")).join(terms, "term")
    before = F.lag("term").over(Window.partitionBy("review_id").orderBy("term"))
    target = sentiment_class(F.col("score"))
    marked = mentions.select("term", "score", target.alias("target"), (~before.eqNullSafe(F.col("term"))).alias("first"))
    return marked.groupBy("term").agg(
        F.count("*").alias("lines"),
        F.count_if("first").alias("reviews"),
        F.avg("score").alias("mean_score"),
        F.avg("target").alias("positive_share"),
    )


# ------------------------------------------------------------ reference SQL

SCORE_EXPLANATIONS_SQL = f"""
WITH {SCORED_REVIEWS_SQL}
SELECT k AS review_id, CAST(pos AS INTEGER) AS pos, tok AS token, v0 AS valence, v AS value FROM valued WHERE active AND v0 <> 0"""

GRADE_SCORE_DISAGREEMENTS_SQL = f"""
WITH {SCORED_REVIEWS_SQL},
p AS (SELECT * FROM scored WHERE grade IS NOT NULL AND score IS NOT NULL),
s AS (
  SELECT *, count(*) OVER () AS m,
         2 * (rank() OVER (ORDER BY score) - 1) + count(*) OVER (PARTITION BY score)
         - 2 * (rank() OVER (ORDER BY grade) - 1) - count(*) OVER (PARTITION BY grade) AS apart
  FROM p)
SELECT CAST(row_number() OVER (ORDER BY abs(apart) DESC, review_id) AS INTEGER) AS rank,
       review_id, grade, score, apart / (2 * m) AS gap, text
FROM s ORDER BY rank LIMIT 100"""

TOPIC_SENTIMENT_SQL = f"""
WITH scored_lines AS ({SCORE_REVIEW_LINES_SQL}),
words AS (
  SELECT review_id, line_no, score,
         unnest(list_distinct(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+'))) AS term
  FROM scored_lines)
SELECT term, count(*) AS lines, count(DISTINCT review_id) AS reviews, avg(score) AS mean_score,
       count(*) FILTER (WHERE score > 0.25) / nullif(count(*) FILTER (WHERE score > -1), 0) AS positive_share
FROM words WHERE term IN (SELECT term FROM pos_tags WHERE tag IN ('NN', 'NNS')) GROUP BY term"""
