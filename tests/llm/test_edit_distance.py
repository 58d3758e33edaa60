"""Edit distances in bulk against one at a time.  All strings are made up for the test."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from reviewlens.llm.edit_distance import close_pairs


def _pairs(seed, lengths):
    rng = random.Random(seed)
    for n in lengths:
        a = rng.choices("abcdefghij klm", k=n)
        b = list(a)
        for _ in range(rng.randrange(n // 5 + 2)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
        yield "".join(a), "".join(b)


def test_close_pairs_of_all_lengths():
    pairs = list(_pairs(5, [*range(1, 700, 3), 2100, 3000]))
    a, b = ([p[i] for p in pairs] for i in (0, 1))
    edits = duckdb.execute("SELECT levenshtein(a, b) FROM (SELECT unnest($1) AS a, unnest($2) AS b)", [a, b]).fetchall()
    edits = np.array([row[0] for row in edits])
    for most in (edits - 1, edits, edits + 40, np.full(len(a), 10), np.full(len(a), 300)):
        assert (close_pairs(a, b, most) == (edits <= most)).all()
