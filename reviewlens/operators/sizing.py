"""Size-checked broadcast of small tables.

Word tables (lexicon, stop list, lemmas, tags, exclusions) are small, but they
are user input, so their size is checked before a broadcast hint is given.
Above the bound the table is joined with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest word table that is broadcast; its hash table takes a small multiple of this.
MAX_BROADCAST_BYTES = 128 * 1024**2


def byte_size(df: DataFrame) -> int:
    """Bytes of all values of a table of strings and numbers, with 16 for each row."""
    values = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    return df.agg(F.coalesce(F.sum(sum(values, F.lit(16))), F.lit(0))).first()[0]


def small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if its size allows."""
    return F.broadcast(df) if byte_size(df) <= MAX_BROADCAST_BYTES else df


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without those whose key is not among ``keys``, if these are few enough to be broadcast.

    Otherwise all rows: dropping some would then cost a shuffle of them all.
    It spares work in queries whose result does not depend on the other rows.
    """
    return rows.join(F.broadcast(keys), keys.columns, "left_semi") if byte_size(keys) <= MAX_BROADCAST_BYTES else rows


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a small intermediate that a
    plan reads more than once.

    Uses Spark's reliable ``checkpoint()`` into the cluster's checkpoint
    folder (shared storage), so later stages read the stored rows instead of
    recomputing the subtree and a lost executor does not force a rerun.
    Without a checkpoint folder (``spark.checkpoint.dir``) Spark raises an error.
    """
    return df.checkpoint(eager=True)
