"""Splitting a corpus into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text, then of their id.  The cut
points are found without sorting: each round counts the exact bytes under 4,096
finer key prefixes around every cut point that is still open, until the bytes
below a prefix are close enough to the wanted share.  The rows are then
exchanged once, in pieces much smaller than a shard; the counts of the pieces
before it tell where the slots of a piece begin.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored, table
from reviewlens.operators.sizing import small

ROW_OVERHEAD = 8  # bytes a row takes besides its text
KEY_DIGITS = 32  # 16 hex digits of the text's hash, 16 of the id's
ROUND_DIGITS = 3  # digits settled by one count
TOLERANCE = 0.002  # of a shard's share
PIECE_BYTES = 64 * 1024**2  # of the rows that one task puts in order, or little more


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def sort_key(text: Column, doc_id: Column) -> Column:
    return F.concat(_hex(F.xxhash64(text)), _hex(F.xxhash64(doc_id)))


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """``shards - 1`` ascending keys that part the ``size`` of ``keys`` (key, size) evenly.

    A cut falls between two texts where the tolerance allows it, else between
    two copies of one text.  The driver sees at most 4,096 sums per open cut.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    splitters: dict[int, str] = {}
    open_cuts = {cut: ("", 0) for cut in range(1, shards)}
    for known in range(0, KEY_DIGITS, ROUND_DIGITS):
        if not open_cuts or not total:
            break
        prefixes = sorted({prefix for prefix, _ in open_cuts.values()})
        counted = (
            keys.filter(F.substring("key", 1, known).isin(prefixes))
            .groupBy(F.substring("key", 1, known + ROUND_DIGITS).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .collect()
        )
        bins = sorted((r["prefix"], r["size"], r["n"]) for r in counted)
        still_open = {}
        for cut, (prefix, below) in open_cuts.items():
            wanted = share * cut
            for name, size, n in bins:
                if not name.startswith(prefix):
                    continue
                if below + size < wanted:
                    below += size
                    continue
                before, after = wanted - below, below + size - wanted
                last = n == 1 or known + ROUND_DIGITS >= KEY_DIGITS
                if last or min(before, after) <= tolerance * share:
                    # "G" sorts after every hex digit: the cut lies behind the whole prefix.
                    splitters[cut] = name if before <= after else name + "G"
                else:
                    still_open[cut] = (name, below)
                break
            else:
                splitters[cut] = "G"
        open_cuts = still_open
    return [splitters[cut] for cut in sorted(splitters)]


def _digits(size: int, piece_bytes: int) -> int:
    """Hex digits of a hash that part ``size`` bytes into pieces of at most ``piece_bytes``; one at least."""
    return min(max(ceil(log(max(size, 1) / piece_bytes, 16)), 1), 15)


def copied_texts(keys: DataFrame, digits: int, piece_bytes: int) -> DataFrame:
    """Texts whose copies alone fill more than a piece: ``__copied`` (the hash) and the ``__digits`` that cut them.

    There are at most as many as pieces.  Only parts that are much too large are searched.
    """
    size = F.sum("size").alias("size")
    part = F.substring("key", 1, digits).alias("part")
    heavy = keys.groupBy(part).agg(size).filter(F.col("size") > 4 * piece_bytes).select("part")
    texts = (
        keys.withColumn("part", part)
        .join(F.broadcast(heavy), "part", "left_semi")
        .groupBy(F.substring("key", 1, 16).alias("__copied"))
        .agg(size)
        .filter(F.col("size") > piece_bytes)
    )
    cut = F.least(F.ceil(F.log(F.col("size") / piece_bytes) / log(16)), F.lit(15)).cast("int")
    return texts.select("__copied", F.greatest(cut, F.lit(1)).alias("__digits"))


def shard_documents(docs: DataFrame, shards: int, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``shard_size`` (bytes), ``shard`` (from 0) and ``slot`` (from 0, gapless).

    Shards differ in bytes by little more than one document.  Equal texts lie
    next to each other and share a shard unless a cut falls among them.  One
    task puts about ``piece_bytes`` in order, however large a shard is.  A null
    text has no bytes of its own, and null texts count as equal.  Rows equal in
    text and doc_id stay together.  An empty table stays empty.  Columns named
    like the three new ones are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    key = sort_key(F.col("text"), F.col("doc_id"))
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards)
    below = F.array(*[F.lit(s) for s in splitters]) if splitters else F.array().cast("array<string>")
    shard = F.size(F.filter(below, lambda s: s <= F.col("__key"))).cast("int")
    digits = _digits(keys.agg(F.sum("size")).first()[0] or 0, piece_bytes)
    copied = small(stored(copied_texts(keys, digits, piece_bytes), "shard-copied"))
    piece = ["shard", "__part", "__cut"]

    def placed(rows: DataFrame) -> DataFrame:
        # "G" sorts after every hex digit: a text of its own comes after the others of its part.
        alone = F.coalesce(F.concat(F.lit("G"), "__copied"), F.lit(""))
        return (
            rows.join(copied, F.substring("__key", 1, 16) == F.col("__copied"), "left")
            .withColumn("shard", shard)
            .withColumn("__part", F.concat(F.substring("__key", 1, digits), alone))
            .withColumn("__cut", F.coalesce(F.expr("substring(__key, 17, __digits)"), F.lit("")))
            .drop("__copied", "__digits")
        )

    before = Window.partitionBy("shard").orderBy("__part", "__cut").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys.select(F.col("key").alias("__key"))).groupBy(piece).agg(F.count("*").alias("n"))
    starts = stored(counts.select(*piece, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")), "shard-pieces")
    in_piece = F.row_number().over(Window.partitionBy(piece).orderBy("__key", "doc_id"))
    rows = placed(docs.withColumn("__key", key).withColumn("shard_size", size)).withColumn("__nth", in_piece)
    columns = [c for c in docs.columns if c not in ("shard_size", "shard", "slot")]
    slot = (F.col("__start") + F.col("__nth") - 1).alias("slot")
    return rows.join(starts, piece).select(*[f"`{c}`" for c in columns], "shard_size", "shard", slot)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of nearly equal bytes."""
    placed = shard_documents(
        table(spark, data_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))), 24
    )
    return placed.select(
        "doc_id",
        F.col("shard_size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
