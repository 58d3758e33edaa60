"""The pipeline's near-duplicate stage keeps one row of each document.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus_jobs import sentence


def test_repeated_rows_stay_once(spark):
    rng = random.Random(23)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (4, None), (4, None), (5, None), (6, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, a), (3, b), (3, c), (4, None), (5, None), (6, "")], key=repr)


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    rng = random.Random(24)
    item = sentence(rng, 40)
    texts = [sentence(rng, 80) for _ in range(40)] + [f"{sentence(rng, 5)} {item} {sentence(rng, 5)}"]
    docs = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate([*texts, texts[0]])]
    # Random letters stand for texts of low quality.
    junk = [" ".join("".join(rng.choices("bcdfghjxyz", k=5)) for _ in range(80)) for _ in range(40)]
    docs += [(100 + i, text, "en", "junk", len(text)) for i, text in enumerate(junk)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(30)] + [(100 + i, 0, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = table
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns, name
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.select("doc_id").collect()} <= set(range(40))
    assert {"shard", "slot"} <= set(result.columns)
