"""Cleaning of the word tables that the scorer and the token pipeline use.

Word tables are ordinary input tables.  Each cleaner returns one row per key,
so a broadcast join against it can never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_white_space
from reviewlens.operators.sizing import MAX_BROADCAST_BYTES, byte_size
from reviewlens.sources.tables import read_table


def normalize_term(c):
    """A word-table term with outer white space removed and lower-cased."""
    return F.lower(strip_white_space(c))


def clean_lexicon(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per normalised term (of each list that the columns ``by`` tell apart): ``term, valence, boost, is_negator``.

    Terms are trimmed and lower-cased; empty terms are dropped.  Rows that meet
    on one term are merged: valence and boost are the means of their distinct
    non-null values, is_negator is true when any row says true.  Inner
    characters are kept, so emoticons such as ``:)`` survive.
    """
    return (
        raw.select(
            *by,
            normalize_term(F.col("term")).alias("term"),
            "valence",
            "boost",
            F.coalesce(F.col("is_negator"), F.lit(False)).alias("is_negator"),
        )
        .where(F.col("term") != "")
        .groupBy(*by, "term")
        .agg(
            _mean_of_distinct("valence").alias("valence"),
            _mean_of_distinct("boost").alias("boost"),
            F.bool_or("is_negator").alias("is_negator"),
        )
    )


def _mean_of_distinct(col: str):
    """Mean of a group's distinct non-null values, summed in ascending order.

    Unlike ``avg(DISTINCT ...)`` this plans without an ``Expand``, so every
    use of the cleaned lexicon has the same plan and its broadcast is reused.
    """
    values = F.array_sort(F.collect_set(col))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def clean_stopwords(raw: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased: one column ``term``."""
    return raw.select(normalize_term(F.col("term")).alias("term")).where(F.col("term") != "").distinct()


def clean_lemmas(raw: DataFrame) -> DataFrame:
    """One lemma per form: the smallest by code point when a form has several."""
    return raw.groupBy("form").agg(F.min("lemma").alias("lemma"))


def clean_exclusions(raw: DataFrame) -> DataFrame:
    """Distinct ``(target, term)`` exclusions with the term trimmed and lower-cased."""
    return raw.select("target", normalize_term(F.col("term")).alias("term")).distinct()


def word_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and clean one word table, checking that it is small enough to broadcast.

    The check adds up the raw values' bytes; the cleaned table is never larger
    than the raw one.  Tables above the bound are
    returned without the broadcast hint and are joined by a shuffle join.
    """
    raw = read_table(spark, data_dir, name)
    cleaners = {
        "lexicon": clean_lexicon,
        "stopwords": clean_stopwords,
        "lemmas": clean_lemmas,
        "pos_tags": lambda df: df,
        "exclusions": clean_exclusions,
    }
    cleaned = cleaners[name](raw)
    return F.broadcast(cleaned) if byte_size(raw) <= MAX_BROADCAST_BYTES else cleaned


# ------------------------------------------------------------ reference SQL

def _sql_norm(col: str) -> str:
    from reviewlens.sources.reviews import sql_strip

    return f"lower({sql_strip(col)})"


CLEAN_LEXICON_SQL = f"""
lex AS (
  SELECT {_sql_norm('term')} AS term,
         avg(DISTINCT valence) AS valence,
         avg(DISTINCT boost) AS boost,
         bool_or(coalesce(is_negator, false)) AS is_negator
  FROM lexicon
  WHERE {_sql_norm('term')} <> ''
  GROUP BY 1
)"""

CLEAN_STOPWORDS_SQL = f"""
stop AS (SELECT DISTINCT {_sql_norm('term')} AS term FROM stopwords WHERE {_sql_norm('term')} <> '')"""

CLEAN_LEMMAS_SQL = """
lem AS (SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form)"""

CLEAN_EXCLUSIONS_SQL = f"""
excl AS (SELECT DISTINCT target, {_sql_norm('term')} AS term FROM exclusions)"""

LOAD_LEXICON_SQL = f"WITH {CLEAN_LEXICON_SQL} SELECT term, valence, boost, is_negator FROM lex"
