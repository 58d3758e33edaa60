"""Every query with reference SQL returns the same rows as that SQL in DuckDB,
on the smallest tables and on the small tables with nulls, repeats and odd values."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans.reference import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    query, sql = REFERENCE_SQL[name]
    spark_rows = [tuple(r) for r in query(spark, data_dir).collect()]
    assert_same_rows(spark_rows, duckdb_rows(data_dir, sql))
