"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import without_benchmark_items
from reviewlens.llm.mixing import mixed_documents
from reviewlens.llm.near_duplicates import near_duplicate_classes
from reviewlens.llm.quality import score_quality
from reviewlens.llm.sharding import shard_documents
from reviewlens.llm.tables import stored, table

SHARDS = 24


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    judged = score_quality(docs, table(spark, data_dir, "labels"))
    rejected = judged.filter("rejected").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["gone"]), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate class.

    Rows that repeat both its doc_id and its text are one document, of which one
    row stays.  Texts without words are copies of each other only in this way.
    """
    classes = stored(near_duplicate_classes(docs), "document-classes")
    copies = classes.filter("doc_id != class_id").select(F.col("doc_id").alias("gone")).distinct()
    kept = docs.join(copies, docs["doc_id"] == copies["gone"], "left_anti")
    again = classes.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    again = again.select(F.col("doc_id").alias("repeated"))
    repeats = docs["doc_id"].eqNullSafe(again["repeated"])
    once = kept.join(again, repeats, "left_semi").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return kept.join(again, repeats, "left_anti").unionByName(once.drop("__text"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without_benchmark_items(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, or parts of them, that bring each source to its target share."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
