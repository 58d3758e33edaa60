"""Repairs against a search through all edits.  All conversations here are made up and damaged for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from reviewlens.llm.conversation_repair import cheapest_edits, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, step int"


def every_repair(turns, inserts):
    """(cost, edits) of all ways to repair ``turns`` with up to ``inserts`` new turns."""
    options = []
    for initial, fault in turns:
        stays = 5 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", stays, initial), ("R", 1 + stays, "u"), ("R", 1 + stays, "a")]
        options.append([("D", 2, ""), *kept])
    for k in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), k):
            slots = sorted([*((i, 1, turn) for i, turn in enumerate(options)), *((i, 0, [("I", 5, "u"), ("I", 5, "a")]) for i in places)], key=lambda x: x[:2])
            for chosen in itertools.product(*(slot[2] for slot in slots)):
                if re.fullmatch("(s?(ua)+)?", "".join(x[2] for x in chosen)):
                    yield sum(x[1] for x in chosen), "".join(x[0] for x in chosen)


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(1)
    kinds = [None, None, None, "truncated", "truncated", "blank", "duplicate"]
    for _ in range(250):
        turns = [(rng.choice("suuaa "), rng.choice(kinds)) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == min(every_repair(turns, 2)), turns


def test_long_conversations_take_linear_time():
    rng = random.Random(2)
    turns = [(rng.choice("suuaa"), rng.choice([None, "truncated", "blank"])) for _ in range(100_000)]
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost < 2 * len(turns)


def test_script_and_summary(spark):
    rows = [
        (1, None, "system", "Be kind.", 0),
        (1, 1, "user", "Hello?", 0),
        (1, 2, "user", "Hello?", 0),
        (1, 5, "assistant", "Yes.", 0),
        (1, 6, "user", " \n", 0),
        (2, 3, "assistant", "Lone answer", 0),
        (3, 1, None, "Who?", 0),
        (3, 2, "assistant", "Me! ", 0),
        (4, None, "user", None, 0),
        (None, 1, "user", "A.", 0),
        (None, 2, "assistant", "B", 0),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["conv_id"]: tuple(r)[1:-1] for r in summarise_repairs(turns).collect()}
    assert got == {
        1: (2, 1, 1, 0, 1, 4, "KKDKD"),
        2: (0, 0, 0, 1, 0, 2, "D"),
        3: (0, 0, 0, 0, 1, 1, "RK"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 1, 0, 4, "DD"),
    }
    script = repair_conversations(turns).orderBy("conv_id", "step").collect()
    repaired = [f"{r['role']}:{r['text']}" for r in script if r["conv_id"] == 1 and r["role"]]
    assert repaired == ["system:Be kind.", "user:Hello?", "assistant:Yes."]
    sha = {r["conv_id"]: r["repaired_sha256"] for r in summarise_repairs(turns).collect()}
    assert sha[1] == hashlib.sha256("\n".join(repaired).encode()).hexdigest() and sha[2] == hashlib.sha256().hexdigest()
    assert [r["fault"] for r in script if r["conv_id"] == 1] == [None, None, "duplicate", None, "blank"]


def test_inserted_turns_and_long_texts(spark):
    long = "word " * 100_000 + "."
    rows = [(7, 1, "assistant", long, 0), (7, 2, "user", "So?", 0), (7, 3, "assistant", "x" * 50 + "!", 0), (7, 4, "system", long, 0)]
    script = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    turns = [(r["role"], r["text"]) for r in script if r["role"]]
    assert "".join(role[0] for role, _ in turns) in ("ua", "uaua")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
