"""Hand-worked scoring cases: each phrase exercises one rule of the scorer.

Expected values were worked by hand from the rules with the invented test
lexicon of conftest.py; they are not outputs of any other implementation.
"""

from __future__ import annotations

import math

import pytest

from reviewlens.operators.sentiment import score_texts

CASES = [
    ("The island is good.", 0.4588),
    ("The island is very good.", 0.5095),
    ("The island is slightly awful.", -0.5729),
    ("The island is not good.", -0.3570),
    ("The island isn't very good.", -0.4013),
    ("The island is GOOD.", 0.5766),
    ("The island is good!!!", 0.5962),
    ("Is the island good??", 0.5204),
    ("The music is great but the menus are awful.", -0.6124),
    ("Fishing was never so fun.", 0.8040),
    ("The least fun chapter.", -0.4310),
    ("It is at least fun.", 0.5423),
    ("The story is kind of good.", 0.4033),
    ("Review to follow!", 0.0),
    ("Players loved crafting and love the best island.", 0.8519),
    ("It is good, then not good.", 0.1331),
]


def compound(s: float) -> float:
    return math.floor(s / math.sqrt(s * s + 15) * 1e4 + 0.5) / 1e4


def test_compound_formula_matches_worked_sums():
    assert compound(2.0) == 0.4588
    assert compound((2.5 + 0.293) * 1.5 * 1.25) == 0.8040


@pytest.fixture(scope="module")
def scored(spark, lexicon):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    rows += [(100, None), (101, ""), (102, "   "), (103, "The island is good."), (104, ":) fine")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    return {r["id"]: r for r in score_texts(df, ["id"], "text", lexicon, breakdown=True).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(scored, i):
    assert scored[i]["score"] == pytest.approx(CASES[i][1], abs=1e-9), CASES[i][0]


def test_null_empty_and_repeated_text(scored):
    assert scored[100]["score"] is None and scored[100]["neg"] is None
    assert scored[101]["score"] == 0.0 and scored[102]["score"] == 0.0
    assert (scored[101]["neg"], scored[101]["neu"], scored[101]["pos"]) == (0.0, 0.0, 0.0)
    assert scored[103]["score"] == scored[0]["score"]


def test_shares_sum_to_one(scored):
    for i in range(len(CASES)):
        r = scored[i]
        assert abs(r["neg"] + r["neu"] + r["pos"] - 1.0) <= 0.002
    # "The island is good." : tokens The, island, is, good -> 3 neutral, good 2+1
    r = scored[0]
    assert (r["neg"], r["neu"], r["pos"]) == (0.0, 0.5, 0.5)


# More combinations, each written as the arithmetic of the rules.
MORE_CASES = [
    # Upper-case booster in mixed-case text: boost plus the capitals increment.
    ("The island is VERY good.", 2.0 + (0.293 + 0.733)),
    # "never this" directly before the word.
    ("Never this good.", 2.0 * 1.5),
    # A hedge also lowers a negative word by 0.293.
    ("It was sort of awful.", -3.0 - 0.293),
    # A dampener flips sign on a negative word, then the negator two back scales it.
    ("not slightly awful", (-3.0 + 0.293) * -0.74),
    # Booster three places back is weighted 0.9.
    ("so the island good", 2.0 + 0.293 * 0.9),
    # Emoticons are tokens; "?" counts only from two on.
    ("great :) ?", 3.0),
    # The contrastive "but" lowers what comes before and raises what follows.
    ("BUT good", 2.0 * 1.5 + 0.0),
]


@pytest.fixture(scope="module")
def more_scored(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(MORE_CASES)], "id bigint, text string")
    return {r["id"]: r["score"] for r in score_texts(df, ["id"], "text", lexicon).collect()}


@pytest.mark.parametrize("i", range(len(MORE_CASES)))
def test_more_rule_combinations(more_scored, i):
    text, s = MORE_CASES[i]
    assert more_scored[i] == pytest.approx(compound(s), abs=1e-9), text
