"""Toxicity scores from class-conditional language models.

A text is as toxic as its most toxic passage: the one where the toxic model's
log-likelihood exceeds the ordinary model's by most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import class_model
from reviewlens.llm.tables import table

PASSAGE = 20  # characters, about three words
FOLDS = 5  # of doc_id; the first is held out for testing, the last sets the score's curve


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    Only the text decides a score; ``labels`` (doc_id, toxic) teach the models,
    held-out rows excepted.  Null, empty and very short texts get the score of a
    text that speaks for neither class.  Repeated rows score alike.
    """
    taught = labels.select("doc_id", F.col("toxic").alias("label")).filter(_fold(F.col("doc_id")) != 0)
    model = class_model.fit(docs.select("doc_id", "text"), taught, _fold(F.col("doc_id")) == FOLDS - 1, PASSAGE)
    scored = class_model.mean_odds(docs, model, ["doc_id"])
    score = class_model.probability(model, F.col("odds"))
    return scored.select(
        "doc_id",
        F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "odds",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
