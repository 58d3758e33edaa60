"""Mixing sources to target weights.

The words of each source, in a fixed pseudorandom order of its documents, are
packed into blocks of equal length.  A source's target says how many words it
contributes: every block once per full pass, and in the last pass as many as
are still missing.  Each wanted slot falls into an output shard at random, so
the sources' counts in a shard are multinomial draws given their totals; the
slot's index, passed through the source's permutation, names the block to join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import WORD, stored, table, word_count

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MAX_REPEATS = 3
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
SEED = 17

_BUCKETS = 4096  # parts of a source whose documents are put in order separately
_SLOT_RUN = 4096  # slots made from one row
_SWAPS = 24  # rounds of the permutation


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` and ``target``.

    The targets share all words by weight; what exceeds ``MAX_REPEATS`` times a
    source's size is shared again among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    sources = stored(
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
            "weight", F.get(weights, F.col("source_no") % len(WEIGHTS))
        ),
        "mix-sources",
    )
    cap = F.col("source_size") * MAX_REPEATS
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:  # ends: each turn caps at least one more source
        is_capped = cap <= F.col("weight") * level
        r = sources.agg(
            F.count_if(is_capped).alias("n"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("given"),
            F.sum(F.when(is_capped, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if r["n"] == capped or not r["weight"]:
            break
        level, capped = (total - r["given"]) / r["weight"], r["n"]
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def place_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and the document's first word (``start``) in its source's word stream."""
    rows = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_hash"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit(SEED)).alias("at"),
    ).withColumn("bucket", F.pmod("at", F.lit(_BUCKETS)))
    rows = stored(rows, "mix-documents")
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = stored(
        buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0))), "mix-buckets"
    )
    sources = stored(
        source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))), "mix-targets"
    )
    earlier = (
        Window.partitionBy("source", "bucket").orderBy("at", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("in_bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("d")
    starts = buckets.join(sources, buckets["source"].eqNullSafe(sources["source"])).select(
        buckets["source"], "bucket", "bucket_start", "source_no", "source_size", "target"
    )
    return placed.join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.bucket") == F.col("s.bucket"))
    ).select(
        "d.doc_id",
        "d.source",
        "d.text_hash",
        "d.size",
        "s.source_no",
        "s.source_size",
        "s.target",
        (F.col("bucket_start") + F.col("in_bucket")).alias("start"),
    )


def _permuted(index: Column, count: Column, source_no: Column) -> Column:
    """``index`` under the source's permutation of 0 to ``count`` - 1.

    A swap-or-not shuffle (Hoang, Morris and Rogaway 2012): each round pairs the
    indexes that add up to a secret number, and a hash of the pair tells
    whether the two change places.
    """

    def swapped(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(source_no, turn, F.lit(SEED)) % count - x, count)
        return F.when(F.xxhash64(F.greatest(x, partner), source_no, turn) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAPS)), index, swapped)


def wanted_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """One row per block to write: source_no, turn (pass over the source), block, ``take`` words of it, shard.

    A source's last, shorter block comes last in each pass, so the slots add up
    to the target to the word.
    """
    s = (
        sources.filter("source_size > 0")
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("full_blocks", F.floor(F.col("source_size") / block_words))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("turns", F.floor(F.col("words") / F.col("source_size")))
        .withColumn("rest", F.col("words") - F.col("turns") * F.col("source_size"))
        .withColumn("n", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .filter("n > 0")
    )
    runs = s.withColumn("run", F.explode(F.expr(f"sequence(0L, (n - 1) div {_SLOT_RUN})"))).repartition("source_no", "run")
    slots = runs.withColumn(
        "slot", F.explode(F.expr(f"sequence(run * {_SLOT_RUN}, least(n, (run + 1) * {_SLOT_RUN}) - 1)"))
    )
    index = F.col("slot") % F.col("blocks")
    turn = F.floor(F.col("slot") / F.col("blocks"))
    permuted = _permuted(index, F.greatest("full_blocks", F.lit(1)), F.col("source_no"))
    left = F.when(turn < F.col("turns"), block_words).otherwise(F.col("rest") - index * block_words)
    return slots.select(
        "source_no",
        turn.alias("turn"),
        F.when(index < F.col("full_blocks"), permuted).otherwise(F.col("full_blocks")).alias("block"),
        F.least(left, F.lit(block_words)).alias("take"),
        F.pmod(F.xxhash64("source_no", "slot", F.lit(SEED)), F.lit(shards)).cast("int").alias("shard"),
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their targets, and the spans of them that the mix takes.

    Documents: doc_id, source, text_hash, size (words), source_no, source_size,
    target, start.  Spans: source_no, start (together they name a document that
    has words), turn, shard, block, from_word, n_words.  A null source is a
    source of its own; documents without words are never taken; repeated rows
    are documents of their own; an empty table gives two empty ones.
    """
    placed = stored(place_documents(docs), "mix-placed")
    pieces = placed.filter("size > 0").select(
        "source_no",
        "start",
        "size",
        F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"),
    )
    sources = placed.select("source_no", "source_size", "target").distinct()
    slots = wanted_slots(sources, block_words, shards)
    block_start = F.col("block") * block_words
    first = F.greatest(F.col("start"), block_start)
    last = F.least(F.col("start") + F.col("size"), block_start + F.col("take"))
    spans = (
        # Spark sizes the slots by the few sources they are made from, and would broadcast them.
        slots.hint("merge")
        .join(pieces, ["source_no", "block"])
        .withColumn("from_word", first - F.col("start"))
        .withColumn("n_words", last - first)
        .filter("n_words > 0")
        .select("source_no", "start", "turn", "shard", "block", "from_word", "n_words")
    )
    return placed, spans


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per document and pass that takes words of it.

    ``text`` holds the words taken in that pass, in order and with their white
    space; a pass that takes the whole document keeps the text as it is.
    """
    placed, spans = mix_sources(docs, block_words)
    taken = (
        spans.groupBy("source_no", "start", "turn")
        .agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("spans"), F.sum("n_words").alias("n"))
        .join(placed.select("source_no", "start", "doc_id", "text_hash", "size").filter("size > 0"), ["source_no", "start"])
        .select(
            F.col("doc_id").alias("taken_id"),
            F.col("text_hash").alias("taken_hash"),
            "spans",
            (F.col("n") == F.col("size")).alias("whole"),
        )
    )
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))
    texts = rows.dropDuplicates(["doc_id", "text_hash"])
    pieces = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    cut = F.expr("array_join(flatten(transform(spans, s -> slice(pieces, cast(s.from_word + 1 as int), cast(s.n_words as int)))), '')")
    mixed = (
        texts.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("text_hash") == F.col("taken_hash")))
        .withColumn("pieces", F.when(~F.col("whole"), pieces))
        .withColumn("text", F.when(F.col("whole"), F.col("text")).otherwise(cut))
    )
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast("long"))
    return mixed.select(doc.alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    placed, spans = mix_sources(table(spark, data_dir, "documents"))
    taken = spans.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    with_words = placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    return with_words.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )
