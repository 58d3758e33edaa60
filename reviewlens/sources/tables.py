"""Declared schemas and readers for the review tables.

Every table is read with its declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("grade", StringType()),
        StructField("publication", StringType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("review_ref", LongType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("sent_at", TimestampType()),
        StructField("file_no", IntegerType()),
    ]
)

LEXICON_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("valence", DoubleType()),
        StructField("boost", DoubleType()),
        StructField("is_negator", BooleanType()),
    ]
)

LEXICON_RELEASES_SCHEMA = StructType([StructField("released_on", DateType()), *LEXICON_SCHEMA.fields])
STOPWORDS_SCHEMA = StructType([StructField("term", StringType())])
LEMMAS_SCHEMA = StructType([StructField("form", StringType()), StructField("lemma", StringType())])
POS_TAGS_SCHEMA = StructType([StructField("term", StringType()), StructField("tag", StringType())])
EXCLUSIONS_SCHEMA = StructType([StructField("target", IntegerType()), StructField("term", StringType())])

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "lexicon_releases": LEXICON_RELEASES_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "lemmas": LEMMAS_SCHEMA,
    "pos_tags": POS_TAGS_SCHEMA,
    "exclusions": EXCLUSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
