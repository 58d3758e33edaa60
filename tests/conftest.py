"""Shared Spark session and data locations for the test suite.

Tests read the table folders below ``TEST_DATA_DIR`` (which holds sf0.001,
sf0.01 and sf0.1); it has no default.  Jobs that write need a shared folder in
``spark.checkpoint.dir``; when the environment sets none, tests use a fresh
scratch folder.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("reviewlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    existing = SparkSession.getActiveSession()
    session = existing or builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        scratch = tempfile.mkdtemp(prefix="reviewlens-tests-")
        session = builder.config("spark.checkpoint.dir", scratch).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def check_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def lexicon(spark):
    """An invented test lexicon; its valences are not a real word list."""
    from reviewlens.sources.words import clean_lexicon

    rows = [
        ("good", 2.0, None, None),
        ("great", 3.0, None, None),
        ("fun", 2.5, None, None),
        ("best", 3.1, None, None),
        ("love", 3.2, None, None),
        ("awful", -3.0, None, None),
        ("stupid", -2.0, None, None),
        ("pathetic", -2.0, None, None),
        ("worthless", -2.0, None, None),
        ("very", None, 0.293, None),
        ("so", None, 0.293, None),
        ("slightly", None, -0.293, None),
        ("not", None, None, True),
        ("never", None, None, True),
    ]
    raw = spark.createDataFrame(rows, "term string, valence double, boost double, is_negator boolean")
    return clean_lexicon(raw)
