"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Each turn may be kept, given another role or
deleted, and empty turns may be inserted.  A depth-first branch and bound finds
the cheapest edits of a conversation; of equally cheap ones, the first by name.

Spark brings each conversation's turns together and in order, without their
texts first and with them after that.  The search runs between the two, so a
task holds some two hundred bytes a turn of one conversation and never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated turn that stays
FAULTS = ("blank", "duplicate", "truncated")
SOUND_PAIRS = {"su", "ua", "au"}

# What the turns so far end in, the role that may follow, and the state after it.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ENDS = (True, False, False, True)
_FAR = 1 << 40  # the cost of what cannot be

_SPACE = r"\x20\x09-\x0D"
_ROWS = 2_000  # of a batch written

SCRIPT_SCHEMA = "step long, edit string, turn {turn}, fault string, found_role string, role string, text string"
SUMMARY_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def choices(state: int, initial: str | None, fault: str | None) -> Iterator[tuple[str, int, int, int]]:
    """The edits of a turn in ``state``, by name: edit, cost, next state, turns used.  No turn is left if ``initial`` is None."""
    if initial is not None:
        yield DELETE, COSTS[DELETE], state, 1
    yield INSERT, COSTS[INSERT], _NEXT[state], 0
    if initial is not None and fault not in ("blank", "duplicate"):
        stays = TRUNCATED_COST if fault == "truncated" else 0
        if initial == "s" and state == _START:
            yield KEEP, stays, _SYSTEM, 1
        if initial == _NEXT_ROLE[state][0]:
            yield KEEP, stays, _NEXT[state], 1
        else:
            yield REROLE, COSTS[REROLE] + stays, _NEXT[state], 1


def suffix_bounds(turns: list[tuple[str, str | None]]) -> array:
    """At 4 * i + state, the least cost of repairing the turns from i on: each suffix is solved from the shorter ones."""
    bounds = array("q", [_FAR]) * (4 * len(turns) + 4)
    for i in range(len(turns), -1, -1):
        here = [0 if i == len(turns) and _ENDS[state] else _FAR for state in range(4)]
        for state in range(4) if i < len(turns) else ():
            used = (cost + bounds[4 * (i + 1) + after] for _, cost, after, one in choices(state, *turns[i]) if one)
            here[state] = min(used)
        for _ in range(2):  # more inserted turns in a row lead nowhere new
            here = [min(cost, COSTS[INSERT] + here[_NEXT[state]]) for state, cost in enumerate(here)]
        bounds[4 * i : 4 * i + 4] = array("q", here)
    return bounds


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and names of the cheapest edits of ``turns`` (a role's initial and the turn's fault), ASCII-least among equals.

    The stack holds prefixes of edits, the most promising on top.  One is given
    up if its cost and the bound of what is left reach the best solution's cost,
    or if its place was reached before at no higher cost: prefixes of equal
    promise are taken by name, so a later one is never better.
    """
    bounds = suffix_bounds(turns)
    reached = array("q", [_FAR]) * len(bounds)
    best, best_edits = _FAR, ""
    edits = bytearray()
    stack = [(0, _START, 0, 0, "")]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        place = 4 * i + state
        if cost + bounds[place] >= best or cost >= reached[place]:
            continue
        reached[place] = cost
        edits[depth:] = edit.encode()
        if i == len(turns) and _ENDS[state]:
            best, best_edits = cost, edits.decode()
            continue
        left = turns[i] if i < len(turns) else (None, None)
        depth += len(edit)
        found = [(i + used, after, cost + price, depth, name) for name, price, after, used in choices(state, *left)]
        found.sort(key=lambda x: (x[2] + bounds[4 * x[0] + x[1]], x[4]), reverse=True)
        stack += found
    return best, best_edits


def _initial(role: str | None) -> str:
    return role[0] if role else " "


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def edit_script(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """conv_id and the columns of the script, edit by edit, from turns that come twice: for the search and with their texts."""
    for conv_id, turns in groupby(_turns(batches), key=itemgetter(0)):
        plain, first = [], None
        for first in turns:
            _, with_text, _, fault, found, _ = first
            if with_text:
                break
            plain.append((_initial(found), fault))
        texts, state = chain([first], turns), _START
        for step, edit in enumerate(cheapest_edits(plain)[1]):
            turn = fault = found = None
            text, role = "", _NEXT_ROLE[state]
            if edit != INSERT:
                _, _, turn, fault, found, text = next(texts)
                role = {KEEP: found, DELETE: None}.get(edit, role)
            yield conv_id, step, edit, turn, fault, found, role, text
            if role is not None:
                state = _SYSTEM if _initial(role) == "s" else _NEXT[state]


def summaries(script: Iterator[tuple]) -> Iterator[tuple]:
    """conv_id and the columns of the summary for each conversation of an edit script."""
    for conv_id, edits in groupby(script, key=itemgetter(0)):
        faults, illegal, cost, audit, sha = dict.fromkeys(FAULTS, 0), 0, 0, bytearray(), hashlib.sha256()
        lowest = highest = before = None
        numbers, between = 0, ""
        for _, _, edit, turn, fault, found, role, text in edits:
            audit += edit.encode()
            cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if fault:
                faults[fault] += 1
            if edit != INSERT:
                illegal += before is not None and before + _initial(found) not in SOUND_PAIRS
                before = _initial(found)
            if turn is not None and turn != highest:
                lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
            if role is not None:
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
        gaps = 0 if lowest is None else highest - lowest + 1 - numbers
        yield conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), sha.hexdigest()


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault, by conversation: first all of them without text, then with it."""
    text, conversation = F.coalesce("text", F.lit("")), Window.partitionBy("conv_id")
    copies = Window.partitionBy("conv_id", "found", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~text.rlike(f"[^{_SPACE}]"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
    )
    placed = (
        turns.select("conv_id", "turn", F.col("role").alias("found"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("fault", fault)
        .withColumn("place", F.row_number().over(conversation.orderBy(F.col("turn").asc_nulls_first(), "found", "text")))
    )
    twice = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"))
    shown = twice.withColumn("text", F.when(F.col("with_text"), F.col("text")))
    return shown.sortWithinPartitions("conv_id", "with_text", "place").select("conv_id", "with_text", "turn", "fault", "found", "text")


def _mapped(turns: DataFrame, rows, schema: str) -> DataFrame:
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {schema}"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(batches)
        while some := list(islice(made, _ROWS)):
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return _ordered_turns(turns).mapInArrow(write, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), one row each.

    ``step`` numbers a conversation's edits.  ``edit`` is K (kept), R (another
    role), D (deleted) or I (inserted, with an empty text).  The rows with a
    ``role`` are the repaired conversation; ``found_role`` and ``fault`` tell how
    the turn was.  A turn's first fault counts: ``blank``, ``duplicate`` (role and
    text stood earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end).

    Turns are taken in order, null ones first, those of one number by role and
    text.  A null text is an empty one; a turn whose role is null or empty cannot
    be kept.  Null conv_ids form one conversation.  Other columns are not read.
    """
    return _mapped(turns, edit_script, SCRIPT_SCHEMA.format(turn=turns.schema["turn"].dataType.simpleString()))


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, turns by fault, neighbours whose roles do not follow each other,
    and the cost, the edits and the SHA-256 of the repaired ``role:text`` lines.

    Turns are read as in ``repair_conversations``, whose edits these are.
    """
    return _mapped(turns, lambda batches: summaries(edit_script(batches)), SUMMARY_SCHEMA)
