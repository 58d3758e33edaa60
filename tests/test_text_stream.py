"""An unkeyed text stream is split, scored once per piece, and a restart with
no new files stores nothing more."""

from __future__ import annotations

import os

from reviewlens.sources.storage import new_run_dir
from reviewlens.streaming.feed import read_text_stream, score_text_stream, stored_batches


def test_text_stream_scores_every_piece(spark, lexicon):
    run = new_run_dir(spark, "text_stream_test")
    src = os.path.join(run, "in")
    os.makedirs(src)
    # Made-up review lines; the second file holds a blank line.
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("The island is good.\nThe island is not good.\n")
    with open(os.path.join(src, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("Fishing was never so fun.\n\n")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    for _ in range(2):
        score_text_stream(read_text_stream(spark, "text", path=src), lexicon, out, ckpt, timeout_s=300)
    rows = stored_batches(spark, out, "row_id BIGINT, piece INT, text STRING, score DOUBLE").collect()
    scores = sorted((r["text"], r["score"]) for r in rows)
    assert scores == sorted(
        [("The island is good.", 0.4588), ("The island is not good.", -0.357), ("Fishing was never so fun.", 0.804), ("", 0.0)]
    )
