"""Near-duplicate documents by DartMinHash signatures.

A document is its five-word shingles, weighted by how often each occurs.  Every
unit of weight throws darts: points at increasing ranks, hashed to one of the
signature's coordinates.  A coordinate keeps its earliest dart, and two
documents agree there with a probability equal to their weighted Jaccard
similarity.  Documents that agree in a whole band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import linked_groups
from reviewlens.llm.simhash import hamming
from reviewlens.llm.tables import stored, table
from reviewlens.llm.text_arrays import chunks, mixed, range_hashes, words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 16
BAND_ROWS = 5  # with 16 bands, 998 of 1,000 pairs at similarity 0.8 meet in one
COORDINATES = BANDS * BAND_ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 2)  # expected for a document, so few coordinates stay empty
SKETCH_LONGS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, the n-th copy of one counting as another element, and each text's first index.

    Texts of one to four words are a single shingle.
    """
    begins, ends, first = words(data, offsets)
    hashes = range_hashes(_LOWER[data], begins, ends)
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    start = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(start[-1]) - start[text] + first[text]
    shingles = range_hashes(hashes, at, np.minimum(at + SHINGLE_WORDS, first[text + 1]))
    salted = shingles + mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(salted)
    new = np.concatenate([[True], salted[order][1:] != salted[order][:-1]]) if len(at) else np.zeros(0, bool)
    run = np.flatnonzero(new)
    copy = np.empty(len(at), np.uint64)
    copy[order] = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
    return mixed(shingles + copy * np.uint64(0xD1342543DE82EF95)), start


def signatures(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The earliest dart's rank in each coordinate of each text; infinite where no dart fell."""
    n = np.diff(first)
    reach = DARTS / np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    earliest = np.full(len(n) * COORDINATES, np.inf)
    rank, dart = np.zeros(len(elements)), elements
    while len(dart):
        dart = mixed(dart + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        inside = rank <= reach[text]
        dart, rank, text = dart[inside], rank[inside], text[inside]
        coordinate = mixed(dart) % np.uint64(COORDINATES)
        np.minimum.at(earliest, text * COORDINATES + coordinate.astype(np.int64), rank)
    return earliest.reshape(len(n), COORDINATES)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    ranks = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    h = np.zeros(ranks.shape[:2], np.uint64)
    for row in range(BAND_ROWS):
        h = mixed(h * np.uint64(31) + ranks[:, :, row])
    return h.view(np.int64)


def parity_bits(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, 1,024 bits: whether an odd number of its elements falls on the bit.

    Elements that two texts share cancel out, so their bits differ in no more
    places than the texts do in elements.
    """
    n = np.diff(first)
    bits = np.zeros(len(n) * SKETCH_LONGS, np.uint64)
    at = np.repeat(np.arange(len(n)), n) * SKETCH_LONGS + (elements % np.uint64(SKETCH_LONGS)).astype(np.int64)
    np.bitwise_xor.at(bits, at, np.uint64(1) << (elements >> np.uint64(58)))
    return bits.view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def _text_hash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return range_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)


def document_bands(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_hash`` and ``bands`` of every document; without words, both are null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column("text")):
                elements, first = weighted_shingles(data, offsets)
                n, has = len(offsets) - 1, np.diff(first) > 0
                bands = band_hashes(signatures(elements, first)[has])
                edges = np.concatenate([[0], np.cumsum(np.where(has, BANDS, 0))])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(row, n),
                        pa.array(_text_hash(data, offsets), mask=~has),
                        _lists(bands.reshape(-1), edges),
                    ],
                    names=["doc_id", "text_hash", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, text_hash long, bands array<long>")


def document_elements(docs: DataFrame) -> DataFrame:
    """(node, elements, bits) of every document: its text's hash, its weighted shingles as a set, and their parities."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                elements, first = weighted_shingles(data, offsets)
                edges = np.arange(len(offsets)) * SKETCH_LONGS
                yield pa.record_batch(
                    [
                        pa.array(_text_hash(data, offsets)),
                        _lists(elements.view(np.int64), first),
                        _lists(parity_bits(elements, first), edges),
                    ],
                    names=["node", "elements", "bits"],
                )

    return docs.select("text").mapInArrow(cut, "node long, elements array<long>, bits array<long>")


def _similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity reaches the threshold."""
    of_a = elements.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    of_b = elements.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return pairs.join(of_a, "a").join(of_b, "b").filter(common >= MIN_SIMILARITY * either).select("a", "b")


def _may_be_similar(a: Column, b: Column) -> Column:
    """Whether sketches (n, bits) allow the similarity: sets that reach it differ in few elements for their sizes."""
    apart = reduce(add, [hamming(a["bits"][i], b["bits"][i]) for i in range(SKETCH_LONGS)])
    return apart * (1 + MIN_SIMILARITY) <= (a["n"] + b["n"]) * (1 - MIN_SIMILARITY) + 1e-6


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, ``class_id`` and ``text_hash`` for every row of ``docs``.

    Documents linked by similarity 0.8 or more, directly or through others,
    form a class, named by its smallest doc_id; equal texts always do.
    Documents without words are in no class with others: their class_id is
    their own doc_id.  Repeated rows share a class; an empty table gives an
    empty result.
    """
    signed = stored(document_bands(docs), "near-duplicate-bands")
    texts = signed.filter("text_hash is not null").groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    each = texts.select(F.col("text_hash").alias("node"), "doc_id", F.posexplode("bands").alias("band", "value"))
    members = each.select(F.xxhash64("band", "value").alias("bucket"), "node", "doc_id")
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(crowded, "bucket", "left_semi"), "near-duplicate-buckets")
    in_question = members.select(F.col("doc_id").alias("wanted")).distinct()
    elements = stored(
        document_elements(docs.select("doc_id", "text").join(in_question, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")),
        "near-duplicate-elements",
    )
    sketches = elements.select("node", F.struct(F.size("elements").alias("n"), "bits").alias("sketch"))
    groups = linked_groups(
        members.select("bucket", "node"), lambda pairs: _similar(pairs, elements), sketches, _may_be_similar
    )
    named = signed.join(groups, F.col("text_hash") == F.col("node"), "left").select(
        "doc_id", "text_hash", F.coalesce("component", "text_hash").alias("component")
    )
    names = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(names, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "text_hash"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
