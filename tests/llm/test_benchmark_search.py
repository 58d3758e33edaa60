"""The benchmark search against a comparison of every window with every item; permutations and slots.

All texts are made up.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.llm import decontamination, mixing, sharding
from tests.llm.test_corpus_jobs import sentence, shingles


def alike(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_search_matches_brute_force(spark):
    rng = random.Random(21)
    opening = sentence(rng, 12)  # shared by all items and by many documents
    items = [(i, f"{opening} {sentence(rng, rng.randint(20, 60))}") for i in range(12)] + [(None, sentence(rng, 25))]
    docs = [(i, f"{sentence(rng, 20)} {opening} {sentence(rng, 30)}") for i in range(20)]
    for i in range(60):
        words = rng.choice(items)[1].split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "other"
        docs.append((rng.choice([100 + i, 99, None]), f"{sentence(rng, 9)} {' '.join(words)} {sentence(rng, 9)}"))
    docs += [docs[30], (98, None), (97, "")]

    wanted, clean = set(), 0
    for doc_id, text in docs:
        words, found = (text or "").split(" "), set()
        for item_id, item in items:
            n = len(item.split(" "))
            if any(alike(shingles(" ".join(words[i : i + n])), shingles(item)) >= 0.8 for i in range(len(words))):
                found.add((doc_id, item_id))
        wanted |= found
        clean += not found
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = decontamination.find_benchmark_items(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted and len(found) == len(wanted)
    assert 10 < clean == decontamination.without_benchmark_items(table, benchmark).count()


def test_parts_in_another_order_and_cut_ends(spark):
    rng = random.Random(23)
    items = [(i, sentence(rng, 100)) for i in range(8)]
    docs = []
    for i, text in items:
        words = text.split(" ")
        docs.append((i, " ".join([*sentence(rng, 15).split(" "), *words[45:], *words[:45], *sentence(rng, 15).split(" ")])))
        docs.append((10 + i, f"{sentence(rng, 15)} {' '.join(words[:84])}"))  # 80 of 96 shingles
        docs.append((20 + i, f"{sentence(rng, 15)} {' '.join(words[:70])}"))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(table, benchmark).collect()}
    assert found == {(k + i, i) for i in range(8) for k in (0, 10)}


def test_source_order_is_a_permutation(spark):
    for n in (1, 2, 462, 2046, 4097):
        index = spark.range(n).select(mixing._permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("to"), "id")
        to = [r["to"] for r in index.orderBy("id").collect()]
        assert sorted(to) == list(range(n))
        if n > 400:
            steps = Counter((b - a) % n for a, b in zip(to, to[1:]))
            assert max(steps.values()) < 0.02 * n


def test_small_pieces_give_gapless_slots(spark):
    rng = random.Random(22)
    # A third of the rows are copies of one text; one row is repeated as a whole.
    rows = [(i, "copied text " * 9 if i % 3 == 0 else sentence(rng, 20), "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, rows[1], (None, None, None)], "doc_id long, text string, size string")
    placed = sharding.shard_documents(docs, 4, piece_bytes=1500)
    assert set(placed.columns) == {"doc_id", "text", "size", "shard_size", "shard", "slot"}
    shards = {}
    for r in placed.collect():
        shards.setdefault(r["shard"], []).append((r["slot"], r["text"]))
    assert sum(map(len, shards.values())) == 902
    for placed_here in shards.values():
        placed_here.sort(key=lambda x: x[0])
        assert [slot for slot, _ in placed_here] == list(range(len(placed_here)))
        texts = [text for _, text in placed_here]
        runs = 1 + sum(a != b for a, b in zip(texts, texts[1:]))
        assert runs == len(set(texts))  # equal texts lie next to each other
