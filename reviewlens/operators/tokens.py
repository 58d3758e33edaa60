"""Token pipelines of the review report: normalised tokens, stop words,
lemmas, adjectives, word-cloud words and adjacent pairs.

Tokens are produced by ``posexplode`` on an array computed in the JVM; the
generator is a narrow step, so a review's tokens stay in the task that read
it.  Word tables are joined with broadcast hash joins after a size check
(see ``reviewlens.sources.words``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import ALNUM_RUN

ADJECTIVE_TAGS = ("JJ", "JJR", "JJS")
# Suffixes that mark an unknown word as an adjective (a baseline tagger rule).
ADJECTIVE_SUFFIX_PATTERN = "(ble|ful|ous|ive|less)$"

# Word-cloud words: a Unicode letter, digit or underscore, then those or
# apostrophes.
CLOUD_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def review_tokens(reviews: DataFrame, key: str = "review_id", text: str = "text") -> DataFrame:
    """One row per normalised token: key, pos (from 0), token."""
    runs = F.regexp_extract_all(F.col(text), F.lit(ALNUM_RUN), 0)
    found = reviews.where(F.col(text).isNotNull()).select(key, F.posexplode(runs).alias("pos", "token"))
    # Lower-casing rows is several times faster than lower-casing the elements of an array.
    return found.select(key, F.col("pos").cast("int").alias("pos"), F.lower("token").alias("token"))


def counted_words(rows: DataFrame, key: str, words: Column) -> DataFrame:
    """One row per different word of each row's ``words``: key, word, and ``n``, how often it occurs there.

    Each row's words are sorted and counted in place, so no task holds the words of many rows.
    """
    each = rows.select(key, F.sort_array(words).alias("words"))
    starts = F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i))
    runs = each.select(key, "words", F.array_compact(starts).alias("starts"))

    def run(at: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("words"))
        return F.struct(F.get("words", at).alias("word"), (end - at).cast("long").alias("n"))

    counts = F.transform("starts", run)
    return runs.select(key, F.inline(counts))


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame, col: str = "token") -> DataFrame:
    """Rows whose token is not in the (cleaned) stop list."""
    return tokens.join(stopwords, F.col(col) == stopwords["term"], "left_anti")


def lemmatize(tokens: DataFrame, lemmas: DataFrame, col: str = "token") -> DataFrame:
    """Add ``lemma``: the lemma table's base form of the token, else the token."""
    joined = tokens.join(lemmas, F.col(col) == lemmas["form"], "left")
    return joined.select(*tokens.columns, F.coalesce(F.col("lemma"), F.col(col)).alias("lemma"))


def tag_adjectives(lemmatized: DataFrame, pos_tags: DataFrame) -> DataFrame:
    """Rows whose lemma is an adjective, with ``term`` (the lemma) and ``tag`` in place of the words.

    A lemma in the tag table is kept when its tag is JJ, JJR or JJS; a lemma
    not in the table counts as JJ when it ends in an adjective suffix.
    """
    tags = pos_tags.select(F.col("term").alias("_tag_term"), F.col("tag").alias("_tag"))
    joined = lemmatized.join(tags, F.col("lemma") == F.col("_tag_term"), "left")
    tag = F.when(F.col("_tag_term").isNotNull(), F.col("_tag")).when(
        F.col("lemma").rlike(ADJECTIVE_SUFFIX_PATTERN), F.lit("JJ")
    )
    others = [c for c in lemmatized.columns if c not in ("token", "lemma")]
    return joined.select(*others, F.col("lemma").alias("term"), tag.alias("tag")).where(
        F.col("tag").isin(*ADJECTIVE_TAGS)
    )


def cloud_words(text: Column) -> Column:
    """Word-cloud words of a text, in order: lower case, trailing 's removed,
    all-digit words dropped.

    Words hold no spaces, so a text's words are changed together, joined by spaces.
    """
    found = F.regexp_extract_all(text, F.lit(CLOUD_WORD_PATTERN), 0)
    singular = F.regexp_replace(F.lower(F.array_join(found, " ")), "'s(?![^ ])", "")
    return F.filter(F.split(F.regexp_replace(singular, r"(?<![^ ])\p{Nd}++(?![^ ])", ""), " "), lambda w: w != "")
