"""Scoring stays fast code, and its tokens are those that the rules describe."""

import re
import string

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import score_texts, scoring_tokens
from reviewlens.plans.sentiment import band_class_crosstab


@pytest.fixture
def whole_plans(spark):
    """Plans are made in one go, so their code can be shown before they run."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_rules_compile(spark, lexicon, whole_plans, capsys):
    """The JVM interprets methods of 8,000 bytes and more for good, which is several times slower."""
    texts = spark.createDataFrame([(1, "Very good, but not great!")], "k int, text string")
    score_texts(texts, ["k"], "text", F.broadcast(lexicon), carry=["text"]).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_reading_reviews_by_grade_band_compiles(spark, small_dir, whole_plans, capsys):
    """Reviews without a band are left out where the texts are read, in code that is short enough to compile."""
    band_class_crosstab(spark, small_dir).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_words_are_prepared_once_for_each_text(spark, lexicon, whole_plans, capsys):
    """Steps on single words run in compiled code, without a lambda, and no text is cut into words twice."""
    texts = spark.createDataFrame([(1, "Very good, but not great!")], "k int, text string")
    score_texts(texts, ["k"], "text", F.broadcast(lexicon), carry=["text"]).explain()
    plan = capsys.readouterr().out
    of_words, of_texts = plan.split("Generate posexplode")
    assert "lambdafunction" not in of_words
    assert plan.count("regexp_extract_all") == of_texts.count("regexp_extract_all") == 1


def test_scoring_tokens_follow_their_description(spark):
    texts = [
        "a I, :) (x) 'tis it's. !!a!! é été, \U0001f600 \U0001f600\U0001f600 --- 5. ab!c $ab ab$ a!b",
        "one two three\x1cfour\u200bfive\nsix,\tseven", "", " ", None, "...good...", "x", "\U0001f600a",
    ]

    def expected(text):
        kept = [w for w in text.split() if len(w) > 1]
        return [s if len(s := w.strip(string.punctuation)) > 1 else w for w in kept]

    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", scoring_tokens(F.col("text")).alias("t"))
    found = {r.i: r.t for r in rows.collect()}
    assert found == {i: None if t is None else expected(t) for i, t in enumerate(texts)}
