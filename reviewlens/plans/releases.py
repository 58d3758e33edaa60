"""What new releases of the sentiment word list change.

A release replaces the one before it as a whole.  Before it is adopted, the
reviews whose scores it changes can be listed.  A review's score depends on the
list only through the words it holds, so an inverted index from terms to
reviews tells which reviews have to be scored under both releases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import SCORE_TEXTS_SQL, scoring_tokens
from reviewlens.operators.sizing import narrowed, small
from reviewlens.plans.sentiment import located_scores
from reviewlens.sources.reviews import VALIDATED_REVIEWS_SQL, located_reviews, raw_reviews, sql_strip
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import read_table
from reviewlens.sources.words import clean_lexicon

VALUES = ("valence", "boost", "is_negator")
EQUAL_WITHIN = 1e-9  # numbers nearer than this are the same


def lexicon_changes(old: DataFrame, new: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Terms that differ between two cleaned word lists: term, change, and the values before and after.

    ``change`` is ``added``, ``removed`` or ``changed``.  With ``by``, lists are
    compared that have equal values in those columns.
    """
    keys = [*by, "term"]
    sides = [lists.select(*keys, F.struct(*VALUES).alias(side)) for lists, side in ((old, "old"), (new, "new"))]

    def same(name: str) -> Column:
        before, after = F.col(f"old.{name}"), F.col(f"new.{name}")
        equal = before.eqNullSafe(after)
        return equal if name == "is_negator" else equal | F.coalesce(F.abs(before - after) < EQUAL_WITHIN, F.lit(False))

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~(same("valence") & same("boost") & same("is_negator")), "changed")
    )
    values = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in VALUES for side in ("old", "new")]
    return sides[0].join(sides[1], keys, "full").select(*keys, change.alias("change"), *values).where("change is not null")


def lexicon_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that each release adds, removes or changes against the release before it."""
    releases = clean_lexicon(read_table(spark, data_dir, "lexicon_releases"), ("released_on",))
    dates = read_table(spark, data_dir, "lexicon_releases").select("released_on").distinct()
    follows = F.lead("released_on").over(Window.orderBy("released_on"))  # a row for each release
    dates = F.broadcast(dates.select("released_on", follows.alias("next_on")).where("next_on is not null"))
    earlier = releases.join(dates, "released_on").drop("released_on").withColumnRenamed("next_on", "released_on")
    later = releases.join(dates.select(F.col("next_on").alias("released_on")), "released_on", "left_semi")
    return lexicon_changes(earlier, later, ("released_on",))


def term_index(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Which reviews hold each of ``terms``, as the scorer reads words: term, review_id.

    Stored in order of the terms, so that a look-up of a few reads only the
    parts that hold them.  It serves any two releases made of these terms.
    """
    words = F.array_distinct(F.transform(scoring_tokens(F.col("text")), F.lower))
    found = raw_reviews(spark, data_dir).select("review_id", F.explode(words).alias("term"))
    pairs = found.join(small(terms.select("term").distinct()), "term", "left_semi").distinct()
    path = new_run_dir(spark, "term-index")
    pairs.repartitionByRange("term", "review_id").sortWithinPartitions("term").write.parquet(path)
    return spark.read.parquet(path)


def kept_release(release: DataFrame, name: str) -> DataFrame:
    """A cleaned word list as stored for this comparison, from where texts can be scored with it again."""
    path = new_run_dir(release.sparkSession, f"lexicon-release-{name}")
    release.coalesce(1).write.parquet(path)
    return small(release.sparkSession.read.parquet(path))


def release_impact(spark: SparkSession, data_dir: str, old: DataFrame, new: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The distinct reviews whose scores differ under two cleaned word lists, with both scores and classes.

    Only reviews that hold a changed term are scored, where they are read and
    once under each list.  If their ids are too many to be broadcast, all
    reviews are, which gives the same rows.
    """
    old, new = kept_release(old, "old"), kept_release(new, "new")
    index = index or term_index(spark, data_dir, old.select("term").union(new.select("term")))
    touched = index.join(small(lexicon_changes(old, new).select("term")), "term", "left_semi").select("review_id").distinct()
    rows = narrowed(located_reviews(spark, data_dir).select("review_id", "file", "row", "text"), touched)
    before, after = (
        located_scores(rows, lexicon).withColumnsRenamed({"score": f"{side}_score", "target": f"{side}_target"})
        for side, lexicon in (("old", old), ("new", new))
    )
    both = before.join(after, "review_id").where(~F.col("old_score").eqNullSafe(F.col("new_score")))
    return both.select("review_id", "old_score", "new_score", "old_target", "new_target")


def monthly_trend_release_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sentiment trend as it was scored at the time, and as the newest release scores it.

    Each review is scored in one pass with the release in force on its date and
    with the newest.  Where both means move alike, reviewers changed; where
    only the first does, the word list did.  Reviews older than every release
    are left out.
    """
    raw = read_table(spark, data_dir, "lexicon_releases")
    dates = raw.agg(F.array_sort(F.collect_set("released_on")).alias("dates"))
    reviews = located_reviews(spark, data_dir).where("date is not null and text is not null").crossJoin(F.broadcast(dates))
    in_force = F.array_max(F.filter("dates", lambda day: day <= F.col("date")))
    rows = reviews.select(
        "review_id", "file", "row", "text", "date", in_force.alias("in_force"), F.array_max("dates").alias("newest")
    ).where("in_force is not null")
    rows = rows.withColumn("released_on", F.explode(F.array_distinct(F.array("in_force", "newest"))))
    scores = located_scores(rows, small(clean_lexicon(raw, ("released_on",))), release="released_on")
    under = {
        f"{name}_{release}": F.max(F.when(F.col("released_on") == F.col(release), F.col(name)))
        for release in ("in_force", "newest")
        for name in ("score", "target")
    }
    both = scores.groupBy("review_id", F.trunc("date", "month").alias("month")).agg(*[c.alias(n) for n, c in under.items()])
    return both.groupBy("month").agg(
        F.count("*").alias("reviews"),
        F.avg("score_in_force").alias("score_in_force"),
        F.avg("score_newest").alias("score_newest"),
        F.count_if(~F.col("target_in_force").eqNullSafe(F.col("target_newest"))).alias("class_changed"),
    )


# ------------------------------------------------------------ reference SQL

LEXICON_RELEASE_CHANGES_SQL = f"""
WITH lists AS (
  SELECT released_on, lower({sql_strip('term')}) AS term,
         avg(DISTINCT valence) AS valence, avg(DISTINCT boost) AS boost, bool_or(coalesce(is_negator, false)) AS negator
  FROM lexicon_releases GROUP BY 1, 2 HAVING term <> ''
),
pairs AS (
  SELECT released_on, lag(released_on) OVER (ORDER BY released_on) AS before_on
  FROM (SELECT DISTINCT released_on FROM lexicon_releases)
),
terms AS (
  SELECT DISTINCT p.released_on, p.before_on, l.term
  FROM pairs p JOIN lists l ON l.released_on IN (p.released_on, p.before_on)
  WHERE p.before_on IS NOT NULL
)
SELECT t.released_on, t.term,
       CASE WHEN o.term IS NULL THEN 'added' WHEN n.term IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.valence, n.valence, o.boost, n.boost, o.negator, n.negator
FROM terms t
LEFT JOIN lists o ON o.released_on = t.before_on AND o.term = t.term
LEFT JOIN lists n ON n.released_on = t.released_on AND n.term = t.term
WHERE o.term IS NULL OR n.term IS NULL OR o.negator <> n.negator
   OR coalesce(abs(o.valence - n.valence) >= 1e-9, (o.valence IS NULL) <> (n.valence IS NULL))
   OR coalesce(abs(o.boost - n.boost) >= 1e-9, (o.boost IS NULL) <> (n.boost IS NULL))
"""

# The scoring SQL with each text looked up in the list of its own release.
_SCORE_BY_RELEASE_SQL = re.sub(r"ON (l\d)\.term", r"ON \1.released_on = c.k.released_on AND \1.term", SCORE_TEXTS_SQL)

MONTHLY_TREND_RELEASE_EFFECT_SQL = f"""
WITH {VALIDATED_REVIEWS_SQL},
lex AS (
  SELECT released_on, lower({sql_strip('term')}) AS term,
         avg(DISTINCT valence) AS valence, avg(DISTINCT boost) AS boost, bool_or(coalesce(is_negator, false)) AS is_negator
  FROM lexicon_releases GROUP BY 1, 2 HAVING term <> ''
),
dated AS (
  SELECT review_id, date, text, (SELECT max(released_on) FROM lexicon_releases) AS newest,
         (SELECT max(released_on) FROM lexicon_releases r WHERE r.released_on <= v.date) AS in_force
  FROM validated v WHERE date IS NOT NULL AND text IS NOT NULL
),
src AS (
  SELECT {{'review_id': review_id, 'released_on': in_force}} AS k, text FROM dated WHERE in_force IS NOT NULL
  UNION SELECT {{'review_id': review_id, 'released_on': newest}}, text FROM dated WHERE in_force IS NOT NULL
),
{_SCORE_BY_RELEASE_SQL},
classed AS (SELECT k.review_id AS id, k.released_on AS released_on, score,
                   CASE WHEN score > -1 AND score <= 0.25 THEN 0 WHEN score > 0.25 THEN 1 END AS target FROM scores)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*), avg(a.score), avg(b.score),
       count(*) FILTER (WHERE a.target IS DISTINCT FROM b.target)
FROM dated JOIN classed a ON a.id = review_id AND a.released_on = in_force
JOIN classed b ON b.id = review_id AND b.released_on = newest
GROUP BY 1
"""
