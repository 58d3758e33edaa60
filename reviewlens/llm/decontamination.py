"""Finding benchmark items in training documents.

A document is read in windows as long, in words, as each item.  A window's
SimHash is looked up in an index that holds the items under every value near
one of their four blocks; the weighted similarity of the five-word shingles then
decides.  A window that reaches the threshold lacks few of an item's shingles,
so it holds one of the item's rarest; fingerprints are made only for documents
that do, around the shingles shared.  Pairs that hold enough shared shingles, but
that the index misses, are compared without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.simhash import bit_sums, blocks_of, fingerprint, hamming, near_blocks
from reviewlens.llm.tables import stored, table
from reviewlens.operators.sizing import narrowed, small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 21  # bits; at similarity 0.8 shingle sets differ in 10 on average, and hardly ever in more than 21
BLOCK_RADIUS = 3  # bits; all pairs up to 15 bits apart meet, and nearly all up to RADIUS


def word_list(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """Every run of five words, by position; the last four are incomplete (null at the end)."""
    following = [F.expr(f"slice({words}, {k + 1}, size({words}))").alias(f"w{k}") for k in range(SHINGLE_WORDS)]
    return F.arrays_zip(*following)


def _shingle_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``at`` and ``shingle`` (a hash) for every complete shingle of ``words``."""
    each = rows.withColumn("runs", _shingles("words")).select(*keep, F.posexplode("runs").alias("at", "run"))
    parts = [F.col(f"run.w{k}") for k in range(SHINGLE_WORDS)]
    return each.filter(parts[-1].isNotNull()).select(*keep, "at", F.xxhash64(*parts).alias("shingle"))


def _signed(windows: DataFrame, key: list[str]) -> DataFrame:
    """``key``, the list of ``shingles`` and the ``print`` of every window (``key``, words)."""
    return (
        _shingle_rows(windows, key)
        .groupBy(*key)
        .agg(F.collect_list("shingle").alias("shingles"), bit_sums(F.col("shingle")).alias("sums"))
        .select(*key, "shingles", fingerprint(F.col("sums")).alias("print"))
    )


def weighted_similarity(a: str, b: str) -> Column:
    """Shared weight over joint weight of two shingle lists, a shingle weighing as often as it occurs."""
    once = f"size(array_distinct({a})) = size({a}) or size(array_distinct({b})) = size({b})"
    counted = (
        f"aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + "
        f"least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"
    )
    shared = F.expr(f"if({once}, size(array_intersect({a}, {b})), {counted})")
    return shared / (F.size(a) + F.size(b) - shared)


def _document(doc_id: Column, text: Column) -> Column:
    """A key that tells documents apart even where an id is missing or used twice."""
    return F.xxhash64(doc_id, text)


def _rare_shingles(known: DataFrame, hits: DataFrame) -> DataFrame:
    """(item, shingle): as many of each item's rarest shingles as a matching window cannot all lack."""
    counts = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    n_shingles = F.col("n_words") - SHINGLE_WORDS + 1
    shared = F.ceil(MIN_SIMILARITY * n_shingles - 1e-9)  # a document's last windows are shorter and need no more
    by_count = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "shingle")
    ranked = known.join(counts, "shingle", "left").withColumn("nth", F.row_number().over(by_count))
    return ranked.filter(F.col("nth") <= n_shingles - shared + 1).select("item", "shingle").distinct()


def _matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc, doc_id, item_id, n_words, start and similarity of all windows that match an item."""
    parts = (
        items.select("item_id", _document(F.col("item_id"), F.col("text")).alias("item"), word_list(F.col("text")).alias("words"))
        .dropDuplicates(["item"])
        .withColumn("n_words", F.size("words"))
    )
    signed_items = stored(_signed(parts, ["item_id", "item", "n_words"]), "benchmark-items")
    known = stored(_shingle_rows(parts, ["item", "n_words"]).withColumnRenamed("at", "item_at"), "benchmark-shingles")
    texts = docs.select(_document(F.col("doc_id"), F.col("text")).alias("doc"), word_list(F.col("text")).alias("words"))
    hits = _shingle_rows(texts, ["doc"]).join(known.select("shingle").distinct(), "shingle", "left_semi")
    hits = stored(hits.distinct(), "benchmark-hits")
    pairs = hits.join(_rare_shingles(known, hits), "shingle").select("doc", "item").distinct()
    shared = stored(
        hits.join(pairs, "doc").join(known, ["item", "shingle"]).select("doc", "item", "n_words", "at", "item_at"),
        "benchmark-shared",
    )
    # All shared shingles together must reach the threshold, wherever they are.
    enough = stored(
        shared.groupBy("doc", "item", "n_words")
        .agg(F.array_sort(F.collect_set("at")).alias("places"))
        .withColumn("least", F.ceil(MIN_SIMILARITY * (F.col("n_words") - SHINGLE_WORDS + 1) - 1e-9).cast("int"))
        .filter(F.size("places") >= F.col("least")),
        "benchmark-candidates",
    )
    keyed = docs.select("doc_id", "text", _document(F.col("doc_id"), F.col("text")).alias("doc"))
    texts = stored(narrowed(keyed, enough.select("doc").distinct()).dropDuplicates(["doc"]), "benchmark-texts")
    aligned = shared.join(enough, ["doc", "item"], "left_semi").select(
        "doc", "n_words", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start")
    )
    windows = _windows(texts, aligned)
    index = stored(
        signed_items.select("item", "n_words", "print", F.explode(near_blocks(F.col("print"), BLOCK_RADIUS)).alias("block")),
        "benchmark-index",
    )
    meet = (
        windows.select("doc", "n_words", "start", "print", F.explode(F.array(*blocks_of(F.col("print")))).alias("block"))
        .alias("w")
        .join(index.alias("i"), ["n_words", "block"])
        .filter(hamming(F.col("w.print"), F.col("i.print")) <= RADIUS)
        .select("doc", "n_words", "start", "item")
        .distinct()
    )
    found = stored(_alike(meet, windows, signed_items), "benchmark-found")

    # Fingerprints can lie further apart than RADIUS, and an item's parts can stand in another order.  So pairs not
    # found yet are compared in every window that begins with a shared shingle and holds enough of them.
    holds_enough = F.filter(
        "places", lambda at, i: F.get("places", i + F.col("least") - 1) < at + F.col("n_words") - SHINGLE_WORDS + 1
    )
    rest = enough.join(found, ["doc", "item"], "left_anti").select("doc", "item", "n_words", F.explode(holds_enough).alias("start"))
    rest = stored(rest, "benchmark-rest")
    return found.unionByName(_alike(rest, _windows(texts, rest), signed_items)).drop("item")


def _windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """The signed windows (doc_id, doc, n_words, start) that ``starts`` (doc, n_words, start) names."""
    starts = starts.select("doc", "n_words", "start").distinct()
    listed = starts.groupBy("doc").agg(F.collect_list(F.struct("n_words", "start")).alias("windows"))
    cut = "transform(windows, w -> struct(w.n_words, w.start, slice(all_words, w.start + 1, w.n_words) as words))"
    pieces = (
        texts.join(listed, "doc")
        .select("doc_id", "doc", "windows", word_list(F.col("text")).alias("all_words"))
        .select("doc_id", "doc", F.explode(F.expr(cut)).alias("w"))
        .select("doc_id", "doc", "w.n_words", "w.start", "w.words")
    )
    return stored(_signed(pieces, ["doc_id", "doc", "n_words", "start"]), "benchmark-prints")


def _alike(pairs: DataFrame, windows: DataFrame, signed_items: DataFrame) -> DataFrame:
    """The pairs (doc, n_words, start, item) of a window and an item whose similarity reaches the threshold."""
    return (
        pairs.join(windows.withColumnRenamed("shingles", "a").drop("print"), ["doc", "n_words", "start"])
        .join(signed_items.select("item_id", "item", F.col("shingles").alias("b")), "item")
        .withColumn("similarity", weighted_similarity("a", "b"))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
        .select("doc", "doc_id", "item", "item_id", "n_words", "start", "similarity")
    )


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, ``similarity``, ``at`` (first word) and ``n_words`` of the best window for each pair found.

    ``items`` (item_id, text) with fewer than five words, and null texts, match
    nothing.  Rows that repeat an item or a document count once; different texts
    under one id, or without an id, are searched each on its own.  Empty tables
    give an empty result.
    """
    best = F.max(F.struct("similarity", -F.col("start"), "n_words"))
    return _matches(docs, items).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("at"), "best.n_words"
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = stored(_matches(docs, items).select(F.col("doc").alias("__found")).distinct(), "benchmark-documents")
    return docs.join(small(found), _document(docs["doc_id"], docs["text"]) == found["__found"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
