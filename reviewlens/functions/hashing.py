"""Partition-independent pseudo-random selection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(key: Column, seed: int) -> Column:
    """First eight hex digits of md5('<seed>:<key>') as an unsigned integer.

    The value depends only on the seed and the key, so a sample drawn with it is
    the same under any partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
