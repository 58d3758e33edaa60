"""Each run of the scored-table job leaves exactly its own rows."""

from __future__ import annotations

from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.versioned import committed_versions, read_latest, version_path, write_version


def test_rerun_replaces_all_rows(spark):
    table = new_run_dir(spark, "versioned_test")
    write_version(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), table)
    write_version(spark, spark.createDataFrame([(2, "B")], "k bigint, v string"), table)
    assert [tuple(r) for r in read_latest(spark, table).collect()] == [(2, "B")]


def test_retry_after_a_crashed_write(spark):
    table = new_run_dir(spark, "versioned_test")
    rows = spark.createDataFrame([(1, "a")], "k bigint, v string")
    write_version(spark, rows, table)
    crashed = version_path(table, 2)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(crashed)
    assert committed_versions(spark, table) == [1]
    write_version(spark, rows, table)
    assert committed_versions(spark, table) == [1, 3]
    assert [tuple(r) for r in read_latest(spark, table).collect()] == [(1, "a")]
