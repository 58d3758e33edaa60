"""Nearly repeated lines against the edit distances of all pairs.  All lines are made up for the test."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from reviewlens.llm.line_dedup import MIN_SIMILARITY, edits_within, repeated_lines

SYLLABLES = "ka lo mi ne ru sa ti vo be du".split()


def _edited(rng, words):
    words = list(words)
    for _ in range(rng.randint(1, max(1, len(words) // 12))):
        at, change = rng.randrange(len(words)), rng.choice(["other word", "new word", "lost word", "letter"])
        if change == "other word":
            words[at] = "other"
        elif change == "new word":
            words.insert(at, "new")
        elif change == "lost word":
            del words[at]
        else:
            words[at] = words[at][1:] + "x"
    return words


def test_recall_against_all_pairs(spark):
    rng = random.Random(9)
    lines = []
    for _ in range(120):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(6, 45))]
        lines += [" ".join(words), " ".join(_edited(rng, words))]
    rng.shuffle(lines)
    con = duckdb.connect()
    con.execute("CREATE TABLE lines AS SELECT * FROM (SELECT unnest(range(len($1))) AS i, unnest($1) AS x)", [lines])
    near = con.execute(
        "SELECT max(greatest(a.i, b.i)) FROM lines a JOIN lines b ON a.i < b.i"
        " AND levenshtein(a.x, b.x) <= $1 * greatest(length(a.x), length(b.x)) GROUP BY b.i", [1 - MIN_SIMILARITY]
    ).fetchall()
    wanted = {row[0] for row in near}
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    removed = set(repeated_lines(docs).first()["removed"])
    assert removed <= wanted and len(wanted) > 90
    assert len(removed) >= 0.9 * len(wanted)


def test_a_line_that_most_documents_hold(spark):
    common = "this line stands in each and every document of the site"
    rows = [(i, f"{common}\nown line number {chr(97 + i % 26)}{chr(97 + i // 26)} of this document and no other") for i in range(300)]
    removed = {r["doc_id"]: 0 in r["removed"] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed == {i: i > 0 for i in range(300)}


def test_edit_distance_without_equal_ends(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(120)]
    pairs = [(a, b, most) for a in words[:60] for b in words[60:] if a != b for most in (0, 1, 3)]
    frame = spark.createDataFrame(pairs, "a string, b string, most int")
    made = frame.select("*", edits_within(F.col("a"), F.col("b"), F.col("most")).alias("near"), F.levenshtein("a", "b").alias("edits"))
    assert all(r["near"] == (r["edits"] <= r["most"]) for r in made.collect())
