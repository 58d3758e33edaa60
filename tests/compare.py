"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("reviews", "feed_lines", "lexicon", "lexicon_releases", "stopwords", "lemmas", "pos_tags", "exclusions")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _key(_round(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=lambda r: _key(_round(r)))
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def _round(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)
