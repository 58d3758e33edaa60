"""Word and token queries of the review report.

Token rows come from ``posexplode`` on each review (a narrow step); counts
use partially aggregated ``groupBy``s, so hot words and hot publications are
combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.text import normalize, word_count, words
from reviewlens.operators.sizing import materialize
from reviewlens.operators.stats import global_top_k, top_k
from reviewlens.operators.tokens import cloud_words, counted_words, drop_stopwords, lemmatize, review_tokens, tag_adjectives
from reviewlens.plans.sentiment import SCORED_REVIEWS_SQL, scored_reviews
from reviewlens.sources.reviews import VALIDATED_REVIEWS_SQL, dedupe_reviews, distinct_reviews, raw_reviews
from reviewlens.sources.words import (
    CLEAN_EXCLUSIONS_SQL,
    CLEAN_LEMMAS_SQL,
    CLEAN_STOPWORDS_SQL,
    word_table,
)

# Sketch sizes: log2 of the HLL register count.  2^14 registers give a
# relative standard error of about 0.8%, 2^16 about 0.4%; small sets are
# counted exactly in the sketch's list and set modes.
VOCABULARY_SKETCH_LG_K = 14
TEXT_SKETCH_LG_K = 16


def normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's text with non-alphanumerics as spaces, lower-cased."""
    reviews = distinct_reviews(spark, data_dir).where(F.col("text").isNotNull())
    return reviews.select("review_id", normalize(F.col("text")).alias("norm"))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tokens of distinct reviews: review_id, pos, token."""
    return review_tokens(distinct_reviews(spark, data_dir))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space word count of each review's stored text (null for null text)."""
    counts = raw_reviews(spark, data_dir).select("review_id", word_count(F.col("text")).alias("n_words"))
    return dedupe_reviews(counts)


def review_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive count of each white-space word within each review."""
    return counted_words(distinct_reviews(spark, data_dir), "review_id", words(F.col("text")))


def tokens_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens that are not stop words, original positions kept."""
    return drop_stopwords(tokens(spark, data_dir), word_table(spark, data_dir, "stopwords"))


def lemmatized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-stop tokens with their base form (verb reading of the lemma table)."""
    return lemmatize(tokens_without_stopwords(spark, data_dir), word_table(spark, data_dir, "lemmas"))


def adjective_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatized tokens that are adjectives by the tag table or suffix rule."""
    return tag_adjectives(lemmatized_tokens(spark, data_dir), word_table(spark, data_dir, "pos_tags"))


def adjective_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjective occurrences per sentiment class and term."""
    return adjective_counts_from(spark, data_dir, scored_reviews(spark, data_dir))


def adjective_counts_from(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Count the adjectives of scored reviews (``text``, ``target``) per (target, term).

    A token takes its review's class along, so tokens and classes are not joined.
    Each class's different tokens are counted first and looked up once.
    """
    found = review_tokens(scored.where(F.col("target").isNotNull()), key="target")
    counted = found.groupBy("target", "token").agg(F.count("*").alias("n"))
    kept = drop_stopwords(counted, word_table(spark, data_dir, "stopwords"))
    adjectives = tag_adjectives(lemmatize(kept, word_table(spark, data_dir, "lemmas")), word_table(spark, data_dir, "pos_tags"))
    return adjectives.groupBy("target", "term").agg(F.sum("n").alias("n"))


def top_adjectives_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent adjectives of each class after the exclusion list."""
    counts = adjective_counts_by_class(spark, data_dir)
    return top_adjectives_from(counts, word_table(spark, data_dir, "exclusions"), k)


def top_adjectives_from(counts: DataFrame, exclusions: DataFrame, k: int = 20) -> DataFrame:
    """Rank (target, term, n) counts within each class after removing exclusions."""
    kept = counts.join(exclusions, ["target", "term"], "left_anti")
    ranked = top_k(kept, ["target"], [F.col("n").desc(), F.col("term")], k)
    return ranked.select("target", "rank", "term", "n")


def distinctive_terms_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k words that most set each sentiment class apart from the other.

    A lemma's share of all words is compared between the classes by the
    log-likelihood ratio ``g2``; words common to both need no exclusion list.
    """
    found = review_tokens(scored_reviews(spark, data_dir).where(F.col("target").isNotNull()), key="target")
    lemmas = lemmatize(drop_stopwords(found, word_table(spark, data_dir, "stopwords")), word_table(spark, data_dir, "lemmas"))
    return distinctive_terms(lemmas.select("target", F.col("lemma").alias("term")), k)


def distinctive_terms(terms: DataFrame, k: int) -> DataFrame:
    """Rank the words of two classes (``target`` 0 or 1, ``term``) by how unevenly the classes use them."""
    in_class = [F.count_if(F.col("target") == c).alias(f"n{c}") for c in (0, 1)]
    # One row per distinct word; read twice, so the texts are tokenised once.
    counts = materialize(terms.groupBy("term").agg(*in_class))
    totals = counts.agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    share = (F.col("n0") + F.col("n1")) / (F.col("all0") + F.col("all1"))

    def surprise(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    g2 = sum(
        surprise(F.col(n), F.col(of) * F.col("p")) + surprise(F.col(of) - F.col(n), F.col(of) * (1 - F.col("p")))
        for n, of in (("n0", "all0"), ("n1", "all1"))
    )
    # Shares are compared crosswise, without rounding.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n0", "n1", "all0", "all1")}
    side = F.signum(wide["n1"] * wide["all0"] - wide["n0"] * wide["all1"])
    told = (
        counts.crossJoin(F.broadcast(totals))
        .withColumn("side", side)
        .where(F.col("side") != 0)
        .withColumn("p", share)
        .select(
            F.when(F.col("side") > 0, 1).otherwise(0).alias("target"),
            "term",
            F.when(F.col("side") > 0, F.col("n1")).otherwise(F.col("n0")).alias("n"),
            F.when(F.col("side") > 0, F.col("n0")).otherwise(F.col("n1")).alias("n_other"),
            (2 * g2).alias("g2"),
        )
    )
    return top_k(told, ["target"], [F.col("g2").desc(), F.col("term")], k).select("target", "rank", "term", "n", "n_other", "g2")


def word_cloud_weights(spark: SparkSession, data_dir: str, max_words: int = 200) -> DataFrame:
    """Top non-stop words with plurals merged, weighted by the top count."""
    reviews = distinct_reviews(spark, data_dir)
    return word_cloud_weights_from(cloud_vocabulary(reviews, word_table(spark, data_dir, "stopwords")), max_words)


def cloud_vocabulary(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Each different non-stop word of the ``text`` of all reviews with its count: word, n.

    It is materialised, because its users read it several times.
    """
    texts = reviews.where(F.col("text").isNotNull())
    counted = texts.select(F.explode(cloud_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return materialize(drop_stopwords(counted, stopwords, "word"))


def word_cloud_weights_from(vocab: DataFrame, max_words: int = 200) -> DataFrame:
    """Word-cloud weights from a ``cloud_vocabulary``.

    Plural merging is a join of the vocabulary with itself on the singular
    form, so its cost follows the vocabulary, not the corpus.
    """
    singular = F.expr("substring(word, 1, length(word) - 1)")
    plural = F.col("word").endswith("s") & ~F.col("word").endswith("ss") & (F.length("word") > 1)
    candidates = vocab.where(plural).select("word", singular.alias("single"))
    present = vocab.select(F.col("word").alias("single"))
    merged_into = candidates.join(present, "single").select("word", F.col("single").alias("into"))
    mapped = vocab.join(merged_into, "word", "left").select(
        F.coalesce(F.col("into"), F.col("word")).alias("term"), "n"
    )
    totals = mapped.groupBy("term").agg(F.sum("n").alias("n"))
    ranked = global_top_k(totals, [F.col("n").desc(), F.col("term")], max_words)
    top_n = F.max("n").over(Window.partitionBy(F.lit(1)))
    return ranked.select("rank", "term", F.col("n").cast("bigint").alias("n"), (F.col("n") / top_n).alias("weight"))


def collocations(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Adjacent non-stop word pairs whose Dunning log-likelihood ratio exceeds the threshold."""
    reviews = distinct_reviews(spark, data_dir)
    stopwords = word_table(spark, data_dir, "stopwords")
    return collocations_from(reviews, cloud_vocabulary(reviews, stopwords), stopwords, threshold)


def collocations_from(reviews: DataFrame, vocab: DataFrame, stopwords: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Collocations of the ``text`` of a frame with one row per review, and its ``cloud_vocabulary``."""
    seq = reviews.where(F.col("text").isNotNull()).select(cloud_words(F.col("text")).alias("w"))
    # Without "outer", Spark would tokenise every text a second time to leave out empty ones.
    pairs = seq.select("w", F.posexplode_outer("w").alias("i", "word1")).select("word1", F.get("w", F.col("i") + 1).alias("word2"))
    pairs = pairs.where(F.col("word2").isNotNull())
    stop1 = stopwords.select(F.col("term").alias("word1"))
    stop2 = stopwords.select(F.col("term").alias("word2"))
    pairs = pairs.join(stop1, "word1", "left_anti").join(stop2, "word2", "left_anti")
    pair_counts = pairs.groupBy("word1", "word2").agg(F.count("*").alias("c12"))
    total = vocab.agg(F.sum("n").alias("N"))
    c1 = vocab.select(F.col("word").alias("word1"), F.col("n").alias("c1"))
    c2 = vocab.select(F.col("word").alias("word2"), F.col("n").alias("c2"))
    joined = pair_counts.join(c1, "word1").join(c2, "word2").crossJoin(F.broadcast(total))
    joined = joined.where(F.col("N") != F.col("c1"))

    def log_l(k, n, x):
        return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(F.lit(1.0) - x, F.lit(1e-10)))

    c12, n1, n2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "N"))
    p, p1, p2 = n2 / n, c12 / n1, (n2 - c12) / (n - n1)
    llr = F.lit(2.0) * (
        log_l(c12, n1, p1) + log_l(n2 - c12, n - n1, p2) - log_l(c12, n1, p) - log_l(n2 - c12, n - n1, p)
    )
    return joined.select("word1", "word2", F.col("c12").alias("n"), llr.alias("llr")).where(
        F.col("llr") > threshold
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens and exact token count per publication.

    One pass: an HLL sketch per publication is built partially in each task
    and merged after the shuffle, so a dominant publication costs one sketch
    per task, never a set of its words.
    """
    reviews = distinct_reviews(spark, data_dir)
    toks = review_tokens(reviews.select("review_id", "publication_key", "text").withColumnRenamed(
        "publication_key", "_pk"), key="_pk")
    return toks.groupBy(F.col("_pk").alias("publication_key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", VOCABULARY_SKETCH_LG_K)).alias("distinct_tokens"),
        F.count("*").alias("tokens"),
    )


def frequent_tokens_approx(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent non-stop tokens.

    Counted exactly by a partially aggregated ``groupBy`` (one pass over the
    tokens, one shuffle of per-task partial counts), then ranked by
    ``TakeOrderedAndProject``.  Exact counts meet any error bound; the
    shuffle carries one row per distinct token per task.
    """
    counted = tokens_without_stopwords(spark, data_dir).groupBy(F.col("token").alias("term")).agg(
        F.count("*").alias("n")
    )
    ranked = global_top_k(counted, [F.col("n").desc(), F.col("term")], k)
    return ranked.select("rank", "term", "n")


def distinct_texts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and estimated distinct texts per publication year."""
    reviews = distinct_reviews(spark, data_dir).where(F.col("text").isNotNull())
    return reviews.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("text", TEXT_SKETCH_LG_K)).alias("distinct_texts"),
    )


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts shared by two or more distinct reviews, compared exactly.

    A review is alone if no other has its text's hash.  Those reviews are left out
    before texts are brought together, so few texts are shuffled a second time.
    """
    hashed = raw_reviews(spark, data_dir).where("text <> ''").select("review_id", F.xxhash64("text").alias("hash"))
    by_hash = hashed.groupBy("hash").agg(
        F.min("review_id").alias("review_id"), F.max("review_id").alias("last"), F.bool_or(F.col("review_id").isNull()).alias("unnamed")
    )
    alone = by_hash.where("review_id = last and not unnamed").select("review_id")
    reviews = distinct_reviews(spark, data_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    # The list grows with the table, so each task looks up its own part of it; nothing is broadcast.
    grouped = reviews.join(alone.hint("shuffle_hash"), "review_id", "left_anti").groupBy("text").agg(
        F.count("*").alias("n_reviews"), F.min("review_id").alias("min_review_id"), F.max("review_id").alias("max_review_id")
    )
    return grouped.where(F.col("n_reviews") >= 2)



# ------------------------------------------------------------ reference SQL

_TOKENS_SQL = f"""
{VALIDATED_REVIEWS_SQL},
{CLEAN_STOPWORDS_SQL},
{CLEAN_LEMMAS_SQL},
ntoks AS (
  SELECT review_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT review_id, regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z0-9]', ' ', 'g')), '[a-z0-9]+') AS t
        FROM validated WHERE text IS NOT NULL)),
kept AS (SELECT * FROM ntoks WHERE token NOT IN (SELECT term FROM stop)),
lemmatized AS (SELECT kept.*, coalesce(lem.lemma, token) AS lemma FROM kept LEFT JOIN lem ON lem.form = token),
adjectives AS (
  SELECT review_id, pos, lemma AS term,
         CASE WHEN p.term IS NOT NULL THEN p.tag WHEN regexp_matches(lemma, '(ble|ful|ous|ive|less)$') THEN 'JJ' END AS tag
  FROM lemmatized LEFT JOIN pos_tags p ON p.term = lemma)"""

_SQL_WORDS = r"regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')"

NORMALIZED_TEXT_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT review_id, lower(regexp_replace(text, '[^a-zA-Z0-9]', ' ', 'g')) AS norm FROM validated WHERE text IS NOT NULL"""

REVIEW_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT review_id, pos, token FROM ntoks"

REVIEW_WORD_COUNTS_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT review_id, CAST(len({_SQL_WORDS}) AS INTEGER) AS n_words FROM validated"""

REVIEW_WORD_FREQUENCIES_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT review_id, word, count(*) AS n
FROM (SELECT review_id, unnest({_SQL_WORDS}) AS word FROM validated WHERE text IS NOT NULL)
GROUP BY review_id, word"""

TOKENS_WITHOUT_STOPWORDS_SQL = f"WITH {_TOKENS_SQL} SELECT review_id, pos, token FROM kept"

LEMMATIZED_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT review_id, pos, token, lemma FROM lemmatized"

ADJECTIVE_TOKENS_SQL = f"WITH {_TOKENS_SQL} SELECT * FROM adjectives WHERE tag IN ('JJ', 'JJR', 'JJS')"

_ADJ_BY_CLASS = f"""
{SCORED_REVIEWS_SQL}, {_TOKENS_SQL.replace(VALIDATED_REVIEWS_SQL + ",", "", 1)},
adj_counts AS (
  SELECT s.target, a.term, count(*) AS n
  FROM adjectives a JOIN scored s USING (review_id)
  WHERE a.tag IN ('JJ', 'JJR', 'JJS') AND s.target IS NOT NULL
  GROUP BY 1, 2)"""

ADJECTIVE_COUNTS_BY_CLASS_SQL = f"WITH {_ADJ_BY_CLASS} SELECT target, term, n FROM adj_counts"

TOP_ADJECTIVES_BY_CLASS_SQL = f"""
WITH {_ADJ_BY_CLASS}, {CLEAN_EXCLUSIONS_SQL},
k AS (SELECT c.* FROM adj_counts c ANTI JOIN excl e ON e.target = c.target AND e.term = c.term),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY n DESC, term) AS rank FROM k)
SELECT target, CAST(rank AS INTEGER) AS rank, term, n FROM r WHERE rank <= 20"""

DISTINCTIVE_TERMS_BY_CLASS_SQL = f"""
WITH {SCORED_REVIEWS_SQL}, {_TOKENS_SQL.replace(VALIDATED_REVIEWS_SQL + ",", "", 1)},
c AS (SELECT lemma AS term, count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1
      FROM lemmatized JOIN scored USING (review_id) WHERE target IS NOT NULL GROUP BY 1),
s AS (SELECT *, sum(n0) OVER () AS a0, sum(n1) OVER () AS a1, (n0 + n1) / (a0 + a1) AS p FROM c),
g AS (SELECT *, CAST(n1 * a0 > n0 * a1 AS INTEGER) AS target,
             2 * (CASE WHEN n0 > 0 THEN n0 * ln(n0 / (a0 * p)) ELSE 0 END + CASE WHEN n1 > 0 THEN n1 * ln(n1 / (a1 * p)) ELSE 0 END
                  + CASE WHEN a0 > n0 THEN (a0 - n0) * ln((a0 - n0) / (a0 * (1 - p))) ELSE 0 END
                  + CASE WHEN a1 > n1 THEN (a1 - n1) * ln((a1 - n1) / (a1 * (1 - p))) ELSE 0 END) AS g2
      FROM s WHERE n1 * a0 <> n0 * a1),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY g2 DESC, term) AS rank FROM g)
SELECT target, CAST(rank AS INTEGER) AS rank, term, if(target = 1, n1, n0) AS n, if(target = 1, n0, n1) AS n_other, g2
FROM r WHERE rank <= 20"""

DUPLICATE_REVIEW_TEXTS_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL}
SELECT text, count(*) AS n_reviews, min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM validated WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(*) >= 2"""

FREQUENT_TOKENS_APPROX_SQL = f"""
WITH {_TOKENS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM (SELECT token AS term, count(*) AS n FROM kept GROUP BY 1) ORDER BY n DESC, term LIMIT 50"""

_CLOUD_WORD = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"

_CLOUD_WORDS_SQL = f"""
{VALIDATED_REVIEWS_SQL},
{CLEAN_STOPWORDS_SQL},
cw AS (
  SELECT review_id, list_filter(
           list_transform(regexp_extract_all(text, '{_CLOUD_WORD.replace("'", "''")}'),
                          lambda w: regexp_replace(lower(w), '''s$', '')),
           lambda w: NOT regexp_full_match(w, '\\p{{Nd}}+') AND length(w) > 0) AS w
  FROM validated WHERE text IS NOT NULL)"""

WORD_CLOUD_WEIGHTS_SQL = f"""
WITH {_CLOUD_WORDS_SQL},
words AS (SELECT unnest(w) AS word FROM cw),
vocab AS (SELECT word, count(*) AS n FROM words WHERE word NOT IN (SELECT term FROM stop) GROUP BY word),
mapped AS (
  SELECT CASE WHEN v.word LIKE '%s' AND v.word NOT LIKE '%ss' AND length(v.word) > 1
                   AND substr(v.word, 1, length(v.word) - 1) IN (SELECT word FROM vocab)
              THEN substr(v.word, 1, length(v.word) - 1) ELSE v.word END AS term, n
  FROM vocab v),
totals AS (SELECT term, CAST(sum(n) AS BIGINT) AS n FROM mapped GROUP BY term),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
           FROM totals ORDER BY n DESC, term LIMIT 200)
SELECT rank, term, n, n / max(n) OVER () AS weight FROM ranked"""
