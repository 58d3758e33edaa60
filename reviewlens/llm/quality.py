"""Quality classifier with site priors (hierarchical empirical Bayes).

A text classifier gives each document its own evidence.  Documents of one site
tend to be alike, so each site, and each language section within it, gets a
prior: its mean quality drawn towards that of the level above, the more so the
fewer documents it has.  A document's posterior joins the two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import class_model
from reviewlens.llm.tables import stored, table

SITE_LEVELS = (("source",), ("source", "lang"))  # from host to path
REJECT_BELOW = 0.5
_TUNING_FOLDS = 5


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def group_priors(groups: DataFrame, above: Column) -> DataFrame:
    """``groups`` (n, mean, spread: the variance within) with ``prior``, drawn towards ``above``.

    How strongly follows from the data: the variance within groups over the
    variance between their true means (method of moments).
    """
    r = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * (F.col("mean") - above) ** 2).alias("between"),
    ).first()
    strength = 1e9
    if r["n"] and r["groups"] > 1:
        within = r["within"] / r["n"]
        between = (r["between"] - r["groups"] * within) / r["n"]
        strength = min(within / between, 1e9) if between > 0 else 1e9
    weight = F.lit(max(float(strength), 1.0))
    return groups.withColumn("prior", (F.col("n") * F.col("mean") + weight * above) / (F.col("n") + weight))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``evidence`` (the text's own score), ``site_prior``, ``quality`` (0 to 1) and ``rejected`` for every row.

    ``labels`` (doc_id, quality) teach the classifier.  Null texts speak for
    neither side; a null source or language is a group of its own; repeated
    rows score alike; an empty table gives an empty result.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % _TUNING_FOLDS == 0
    model = class_model.fit(
        docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").alias("label")), fold
    )
    columns = list(dict.fromkeys(c for level in SITE_LEVELS for c in level))
    scored = class_model.mean_odds(docs, model, ["doc_id", *columns])
    scored = stored(scored.withColumn("evidence", class_model.probability(model, F.col("odds"))), "quality-scores")
    overall = scored.agg(F.avg("evidence")).first()[0] or 0.5

    priors, keys = None, []
    for level in SITE_LEVELS:
        groups = scored.groupBy(*level).agg(
            F.count("*").alias("n"), F.avg("evidence").alias("mean"), F.var_pop("evidence").alias("spread")
        )
        if priors is None:
            groups, above = stored(groups, "quality-groups"), F.lit(overall)
        else:
            same = [F.col(f"g.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
            upper = priors.select(*keys, F.col("prior").alias("above"))
            groups = groups.alias("g").join(upper.alias("p"), same).select("g.*", "above")
            groups, above = stored(groups, "quality-groups"), F.col("above")
        priors, keys = group_priors(groups, above), list(level)
    priors = stored(priors.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("prior").alias("site_prior")), "quality-priors")

    shift = _logit(F.col("site_prior")) - F.lit(math.log(max(overall, 1e-6) / max(1 - overall, 1e-6)))
    quality = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + shift)))
    return (
        scored.join(priors, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
        .withColumn("quality", quality)
        .select("doc_id", "evidence", "site_prior", "quality", (F.col("quality") < REJECT_BELOW).alias("rejected"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score and verdict of every document."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
