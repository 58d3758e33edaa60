"""When streamed reviews settle, for lines that arrive late, again, or from an earlier file than first seen."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from reviewlens.sources.storage import new_run_dir
from reviewlens.sources.tables import FEED_SCHEMA
from reviewlens.streaming import feed as jobs
from reviewlens.streaming import settling

DAY_1, DAY_2 = datetime(2024, 6, 1, 9), datetime(2024, 6, 4, 9)

# Made-up lines.  Review 7 turns positive with its late line; line 5 of review 8
# is first seen in file 6, then a copy turns up that came in file 3.
FEED = [
    (1, 7, 0, "An awful start.", DAY_1, 2),
    (2, 7, 2, "", DAY_2, 4),
    (4, 8, 0, "great", DAY_1, 2),
    (5, 8, 1, "awful", DAY_1, 6),
    (1, 7, 0, "An awful start.", DAY_1, 5),
    (9, None, 0, "great", DAY_1, 5),
    (3, 7, 1, "Great, great, great fun!", DAY_1, 7),
    (5, 8, 1, "awful", DAY_1, 3),
    (6, 8, 2, "plain", DAY_2, 8),
]


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 4, 7]])
def test_settling_does_not_depend_on_batches(spark, lexicon, cuts):
    run = new_run_dir(spark, "settling-test")
    landing, out, checkpoint = (os.path.join(run, p) for p in ("landing", "out", "checkpoint"))
    for start, end in zip([0, *cuts], [*cuts, len(FEED)]):
        spark.createDataFrame(FEED[start:end], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        settling.score_arrivals(jobs.read_feed_stream(spark, landing), lexicon, out, checkpoint)
    rows = {r["review_ref"]: r for r in settling.settled_scores(settling.stored_scores(spark, out)).collect()}
    assert set(rows) == {7, 8}
    assert [rows[7][c] for c in ("first_file", "last_file", "revisions", "settled_file")] == [2, 7, 1, 7]
    assert rows[7]["first_score"] < 0 < rows[7]["final_score"]
    # Sums 3.0 and 0.0: S / sqrt(S^2 + 15).
    assert tuple(rows[8]) == (8, 2, 8, 0.6124, 0.0, 1, 3)
