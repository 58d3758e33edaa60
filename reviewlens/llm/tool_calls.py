"""Formatting tool calls for chat training data.

Calls and their results are joined by identifier, put in an order in which
every call follows those whose results it uses, checked against the tools'
schemas and written as canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored
from reviewlens.sources.storage import new_run_dir

CALL_SCHEMA = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, uses array<string>"
RESULT_SCHEMA = "conv_id bigint, turn bigint, call_id string, content string"
PARAMETER_SCHEMA = "tool string, parameter string, type string, required boolean"

# What a JSON value of each schema type is called by schema_of_variant.
_TYPES = {
    "string": "^STRING$",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


KEY = ["conv_id", "call_id"]


def order_calls(calls: DataFrame) -> DataFrame:
    """``calls`` (conv_id, turn, call_id, uses) with ``step``: by (step, turn), every call follows those it uses.

    Turn order will do where calls use only earlier turns: all calls of such a
    conversation have step 0.  Elsewhere a call's step is 0 without uses, else
    one more than that of the last call used.  Identifiers that name no call of
    the conversation are not waited for.  Calls that wait for each other get no
    step.
    """
    turns = calls.dropna(subset=KEY).groupBy(*KEY).agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    named = turns.select("conv_id", F.col("call_id").alias("used"), F.col("last").alias("used_last"))
    uses = calls.select(*KEY, F.explode("uses").alias("used")).distinct().join(named, ["conv_id", "used"]).join(turns, KEY)
    in_turn = F.coalesce(F.col("used_last") < F.col("first"), F.lit(False))
    uses = stored(uses.select(*KEY, "used", in_turn.alias("in_turn")), "call-uses")
    mixed = stored(uses.filter("not in_turn").select("conv_id").distinct(), "call-conversations")
    if mixed.isEmpty():
        return calls.withColumn("step", F.when(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), 0))
    simple = turns.join(mixed, "conv_id", "left_anti").select(*KEY, F.lit(0).alias("step"))
    waiting = _waiting_steps(turns.join(mixed, "conv_id", "left_semi").select(*KEY), uses.join(mixed, "conv_id", "left_semi").select(*KEY, "used"))
    return calls.join(simple.unionByName(waiting), KEY, "left")


def _waiting_steps(ids: DataFrame, uses: DataFrame) -> DataFrame:
    """conv_id, call_id and step of the calls ``ids`` that ``uses`` (with ``used``) do not keep waiting for ever.

    A call that uses one other is a link of a chain.  Links jump to where their
    chain starts, twice as far each time.  What is left are the calls that use
    several others; these wait for each other in rounds.
    """
    counted = uses.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("used").alias("to"))
    links = stored(counted.filter("n = 1").select(*KEY, "to", F.lit(1).alias("far"), F.lit(True).alias("jumps")), "call-links")
    arrived = -1
    # Every distance occurs in a chain, so a turn without arrivals leaves only circles.
    while (now := links.filter("not jumps").count()) > arrived:
        arrived = now
        onward = links.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("far").alias("more"))
        jumped = links.join(onward, ["conv_id", "to"], "left")
        links = stored(
            jumped.select(
                *KEY,
                F.coalesce("next", "to").alias("to"),
                (F.col("far") + F.coalesce("more", F.lit(0))).alias("far"),
                F.col("next").isNotNull().alias("jumps"),
            ),
            "call-links",
        )
    links = links.select(*KEY, "to", "far", "jumps")
    starts = links.select("conv_id", F.col("call_id").alias("used"), "to", "far", "jumps")
    several = uses.join(counted.filter("n > 1").select(*KEY), KEY, "left_semi").join(starts, ["conv_id", "used"], "left")
    reached = F.when(F.coalesce("jumps", F.lit(False)), None).otherwise(F.coalesce("to", "used")).alias("to")
    open_uses = stored(several.select(*KEY, reached, (F.coalesce("far", F.lit(0)) + 1).alias("far")), "call-joints")

    path = new_run_dir(ids.sparkSession, "call-steps")
    ids.join(counted, KEY, "left_anti").select(*KEY, F.lit(0).alias("step")).write.parquet(path)
    done = ids.sparkSession.read.parquet(path)
    while not open_uses.isEmpty():
        known = done.select("conv_id", F.col("call_id").alias("to"), "step")
        ready = open_uses.join(known, ["conv_id", "to"], "left").groupBy(*KEY).agg(
            F.max(F.col("step") + F.col("far")).alias("step"), F.count_if(F.col("step").isNull()).alias("missing")
        )
        ready = stored(ready.filter("missing = 0").select(*KEY, "step"), "call-steps-ready")
        if ready.isEmpty():  # what is left waits for a circle
            break
        ready.write.mode("append").parquet(path)
        done = ids.sparkSession.read.parquet(path)
        open_uses = stored(open_uses.join(ready, KEY, "left_anti"), "call-joints")
    start = done.select("conv_id", F.col("call_id").alias("to"), "step")
    chained = links.filter("not jumps").join(start, ["conv_id", "to"]).select(*KEY, (F.col("step") + F.col("far")).alias("step"))
    return done.unionByName(chained)


def _named(label: str, names: Column) -> Column:
    return F.transform(F.array_sort(names), lambda name: F.concat(F.lit(label), name))


def check_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with ``problems``: unknown tool, unreadable arguments, parameters missing, unknown or mistyped."""
    patterns = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    each = parameters.dropna(subset=["tool", "parameter"]).groupBy("tool", "parameter")
    schemas = stored(
        each.agg(F.min("type").alias("type"), F.max("required").alias("required"))
        .groupBy(F.col("tool").alias("known_tool"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("parameter", patterns[F.col("type")]))).alias("patterns"),
            F.collect_list(F.when(F.col("required"), F.col("parameter"))).alias("required"),
        ),
        "tool-schemas",
    )
    readable = F.try_parse_json("arguments").isNotNull()
    checked = (
        calls.join(schemas, F.col("tool") == F.col("known_tool"), "left")
        .withColumn("given", F.when(readable, F.from_json("arguments", "map<string,variant>")))
        .withColumn("names", F.map_keys("given"))
    )
    mistyped = F.filter(
        "names", lambda name: ~F.rlike(F.schema_of_variant(F.col("given")[name]), F.col("patterns")[name])
    )
    problems = (
        F.when(F.col("known_tool").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("unreadable arguments")))
        .otherwise(
            F.concat(
                _named("missing ", F.array_except("required", "names")),
                _named("unknown ", F.array_except("names", F.map_keys("patterns"))),
                _named("mistyped ", mistyped),
            )
        )
    )
    return checked.withColumn("problems", problems).drop("known_tool", "patterns", "required", "given", "names")


def format_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: conv_id, step, turn, call_id, tool, problems and ``record``, its canonical JSON.

    Within a conversation, (step, turn) is an order in which every call follows
    those it uses.  The first result of an identifier in its conversation
    belongs to all calls that carry it; calls that share an identifier are
    marked as repeated.  A call without conversation or identifier has neither
    step nor result.  A record has its keys in order, no white space and no
    null fields; arguments that are not JSON stay text.  Other columns of the
    three tables are not read; without calls the result is empty.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses")
    answered = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min_by("content", F.struct("turn", "content")).alias("result"))
    copies = calls.groupBy(*KEY).agg(F.count("*").alias("copies"))
    linked = order_calls(check_arguments(calls, parameters)).join(answered, KEY, "left").join(copies, KEY, "left")
    more = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated identifier")),
            F.when(F.col("result").isNull(), F.lit("no result")),
            F.when(F.col("step").isNull(), F.lit("no order")),
        )
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    record = F.to_json(F.struct(arguments.alias("arguments"), "call_id", "result", "tool"))
    return linked.select(
        "conv_id", "step", "turn", "call_id", "tool", F.concat("problems", more).alias("problems"), record.alias("record")
    )
