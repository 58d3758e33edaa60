"""The order of tool calls that use each other's results.  All calls are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reviewlens.llm.tool_calls import CALL_SCHEMA, PARAMETER_SCHEMA, RESULT_SCHEMA, format_tool_calls, order_calls


def _ordered(spark, rows):
    calls = spark.createDataFrame([(conv, turn, call, "t", "{}", uses) for conv, turn, call, uses in rows], CALL_SCHEMA)
    return {(r["conv_id"], r["call_id"]): r["step"] for r in order_calls(calls).collect()}


def test_long_chains(spark):
    n = 1000
    rows = [(1, i, str(i), [str(i - 1)]) for i in range(n)] + [(2, n - i, str(i), [str(i - 1)]) for i in range(n)]
    steps = _ordered(spark, rows)
    assert {steps[1, str(i)] for i in range(n)} == {0}
    assert [steps[2, str(i)] for i in range(n)] == list(range(n))


def test_random_uses_match_a_plain_walk(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(60):
        n = rng.randint(1, 9)
        for i in range(n):
            few = rng.random() < 0.6
            uses = [str(rng.randrange(n + 1)) for _ in range(rng.randint(0, 1 if few else 3))]
            rows.append((conv, rng.randrange(20), str(i), uses))
    steps = _ordered(spark, rows)

    calls = {(conv, call): (turn, uses) for conv, turn, call, uses in rows}
    uses = {key: {(key[0], u) for u in used if (key[0], u) in calls} for key, (_, used) in calls.items()}
    plain = {key[0] for key in calls} - {key[0] for key, used in uses.items() for u in used if calls[u][0] >= calls[key][0]}
    wanted = {key: 0 if key[0] in plain else None for key in calls}
    for _ in range(10):
        for key, used in uses.items():
            if key[0] not in plain and all(wanted[u] is not None for u in used):
                wanted[key] = max((wanted[u] + 1 for u in used), default=0)
    assert steps == wanted
    assert None in wanted.values() and max(step or 0 for step in wanted.values()) > 2


def test_extra_columns_and_empty_tables(spark):
    calls = spark.createDataFrame([(1, 1, "a", "t", "{}", None)], CALL_SCHEMA).withColumn("result", F.lit(1)).withColumn("step", F.lit(2))
    results = spark.createDataFrame([(1, 2, "a", "done")], RESULT_SCHEMA).withColumn("copies", F.lit(1))
    parameters = spark.createDataFrame([("t", "x", "string", False)], PARAMETER_SCHEMA)
    (row,) = format_tool_calls(calls, results, parameters).collect()
    assert row["step"] == 0 and row["problems"] == [] and '"result":"done"' in row["record"]
    assert format_tool_calls(calls.limit(0), results.limit(0), parameters.limit(0)).count() == 0
