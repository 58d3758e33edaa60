"""CSV exports replace each other; files are read with and without a header."""

from __future__ import annotations

import os

from reviewlens.plans.sentiment import SCORES_CSV_SCHEMA, export_scores_csv, scored_table_dir
from reviewlens.sources.csv_io import read_csv
from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import REVIEWS_SCHEMA


def _tables(spark, small_dir, reviews):
    data = new_run_dir(spark, "csv-test")
    spark.read.parquet(f"{small_dir}/lexicon.parquet").write.parquet(f"{data}/lexicon.parquet")
    spark.createDataFrame(reviews, REVIEWS_SCHEMA).write.parquet(f"{data}/reviews.parquet")
    return data


def test_second_export_takes_the_place_of_the_first(spark, small_dir):
    # Made-up reviews with characters that CSV has to quote.
    text = ' He said "no",\r\nthen left. '
    data = _tables(spark, small_dir, [(1, "80", "A", text, "2024-01-01"), (2, "70", "B", "", "2024-01-02")])
    first = {(r["review_id"], r["text"]) for r in export_scores_csv(spark, data).collect()}
    assert first == {(1, text), (2, None)}
    export_scores_csv(spark, data)
    place = scored_table_dir(spark, data, "scores_csv")
    assert read_csv(spark, place, SCORES_CSV_SCHEMA).count() == 2


def test_file_without_header(spark):
    path = new_run_dir(spark, "csv-test")
    os.makedirs(path)
    with open(f"{path}/scores.csv", "w", encoding="utf-8", newline="") as file:
        file.write('5,"good, very",0.4588\n6,"two\nlines",0\n')
    named = read_csv(spark, path, SCORES_CSV_SCHEMA, header=False)
    assert named.schema == SCORES_CSV_SCHEMA
    assert {tuple(r) for r in named.collect()} == {(5, "good, very", 0.4588), (6, "two\nlines", 0.0)}
    inferred = read_csv(spark, path, header=False)
    assert [t for _, t in inferred.dtypes] == ["int", "string", "double"]
