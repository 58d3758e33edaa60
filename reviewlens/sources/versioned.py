"""Tables that a rerun replaces as a whole, without deleting anything.

A table is a folder of versions ``v=000001``, ``v=000002``, ...; each version
is a complete Parquet table committed by Spark (``_SUCCESS``).  Readers take
the newest committed version.  Old versions
stay available for rollback until an operator expires them.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.storage import file_system

_VERSION = re.compile(r"^v=(\d{6})$")


def success_markers_written(spark: SparkSession) -> bool:
    """Whether Spark's file commits leave a ``_SUCCESS`` marker (the default)."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return conf.get("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").lower() != "false"


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """All version folders of the table, and whether each finished writing.

    A version is finished when its ``_SUCCESS`` marker exists; on clusters that
    write no markers every version folder counts (Spark moves files into a
    version folder only when its job commits).
    """
    jvm = spark.sparkContext._jvm
    root, fs = file_system(spark, table_dir)
    if not fs.exists(root):
        return {}
    markers = success_markers_written(spark)
    found = {}
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m:
            found[int(m.group(1))] = not markers or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of the table that finished writing, ascending."""
    return sorted(version for version, finished in _versions(spark, table_dir).items() if finished)


def version_path(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, f"v={version:06d}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version, or None for a table never written."""
    versions = committed_versions(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, versions[-1])) if versions else None


def write_version(spark: SparkSession, rows: DataFrame, table_dir: str) -> DataFrame:
    """Write ``rows`` as the table's next version and return it as read back.

    Its number lies above every folder there is, so a version that a crashed
    job left unfinished is neither read nor in the way.
    """
    path = version_path(table_dir, max(_versions(spark, table_dir), default=0) + 1)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
