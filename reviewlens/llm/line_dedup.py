"""Removing repeated and nearly repeated lines from a corpus.

Lines are compared without case, digits and punctuation.  A line stands for the
set of its pairs of neighbouring words, each pair hashed.  Of two near copies the
smallest of these hashes are mostly the same: a changed word takes away two of
them.  So lines meet that agree in three of their five smallest hashes, in any
three, as pigeonholes demand for two losses.  They are then compared by edit
distance, and of each connected group one occurrence stays.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import linked_groups
from reviewlens.llm.edit_distance import edits_within
from reviewlens.llm.tables import stored, table
from reviewlens.operators.sizing import small

MIN_SIMILARITY = 0.9  # 1 - edit distance / length of the longer line
SMALLEST = 5  # hashes of a line that count
SHARED = 3  # of them that near copies have in common


def line_words(line: Column) -> Column:
    """Runs of letters of ``line`` in lower case."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}]+"), "")


def _lengths_allow(a: Column, b: Column) -> Column:
    """Whether lines of these lengths can reach the similarity: each letter more is an edit."""
    return F.abs(a - b) <= (1 - MIN_SIMILARITY) * F.greatest(a, b) + 1e-6


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, ``line_no`` (from 0), ``norm``, its hash ``node`` and ``least`` hashes for every line that has letters."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = lines.select("doc_id", "line_no", line_words(F.col("line")).alias("words"))
    n = F.size("words") - 1
    pairs = F.when(n > 0, F.zip_with(F.slice("words", 1, n), F.slice("words", 2, n), lambda a, b: F.xxhash64(a, b)))
    least = F.slice(F.sort_array(F.array_distinct(pairs)), 1, SMALLEST)
    normalised = words.select("doc_id", "line_no", F.concat_ws(" ", "words").alias("norm"), least.alias("least"))
    return normalised.withColumn("node", F.xxhash64("norm")).filter("norm != ''")


def line_buckets(lines: DataFrame) -> DataFrame:
    """bucket and node of the lines (node, least) that share a key with another line."""
    # One key for each choice of hashes; a short line has fewer.
    keys = [
        F.when(F.size("least") > chosen[-1], F.xxhash64(*(F.get("least", F.lit(i)) for i in chosen)))
        for chosen in combinations(range(SMALLEST), SHARED)
    ]
    keyed = lines.select("node", F.explode(F.array_compact(F.array(*keys))).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    return keyed.join(small(stored(shared.select("bucket"), "shared-line-keys")), "bucket", "left_semi").distinct()


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) whose edit similarity reaches the threshold."""
    near = (
        pairs.join(lines.select(F.col("node").alias("a"), F.col("size").alias("size_a")), "a")
        .join(lines.select(F.col("node").alias("b"), F.col("size").alias("size_b")), "b")
        .filter(_lengths_allow(F.col("size_a"), F.col("size_b")))
        .select("a", "b")
    )
    of_a = lines.select(F.col("node").alias("a"), F.col("norm").alias("of_a"))
    of_b = lines.select(F.col("node").alias("b"), F.col("norm").alias("of_b"))
    most = F.floor(F.lit(round(1 - MIN_SIMILARITY, 3)) * F.greatest(F.length("of_a"), F.length("of_b"))).cast("int")
    return near.join(of_a, "a").join(of_b, "b").filter(edits_within(F.col("of_a"), F.col("of_b"), most)).select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_lines`` (that have letters) and ``removed``: the numbers of lines kept elsewhere, for every document.

    The first line of a group by (doc_id, line_no) stays; so a document never
    loses the only copy of a line.  Documents without such lines get 0 and an
    empty list.  Rows that repeat a doc_id count as one document; an empty table
    gives an empty result.  Lines of fewer than four words have too few pairs to
    meet near copies: of these only equal ones are repeated.
    """
    lines = stored(document_lines(docs), "lines")
    members = stored(line_buckets(lines), "line-buckets")
    in_question = lines.select("node", "norm").join(small(members.select("node").distinct()), "node", "left_semi")
    norms = in_question.groupBy("node").agg(F.min("norm").alias("norm"))
    compared = stored(norms.withColumn("size", F.length("norm")), "lines-compared")
    groups = linked_groups(
        members, lambda pairs: _similar(pairs, compared), compared.select("node", F.col("size").alias("sketch")), _lengths_allow
    )

    where = F.struct("doc_id", "line_no")
    seen = lines.select("doc_id", "line_no", "node").distinct()
    grouped = seen.join(small(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = grouped.groupBy("component").agg(F.min(where).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    marked = grouped.join(small(stored(kept.select("component", "kept"), "lines-kept")), "component", "left").select(
        "doc_id", F.when(where != F.col("kept"), F.col("line_no")).alias("gone")
    )
    by_document = marked.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.array_sort(F.collect_list("gone")).alias("removed")
    )
    ids = docs.select("doc_id").distinct()
    counted = ids.join(by_document.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return counted.select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the removed lines taken out of ``text``."""
    removed = repeated_lines(docs).select(F.col("doc_id").alias("of"), "removed")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    text = F.when(F.size("removed") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    joined = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("of")))
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines to remove from every document."""
    return repeated_lines(table(spark, data_dir, "documents"))
