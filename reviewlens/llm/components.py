"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored

BLOCK_NODES = 1000  # nodes of a bucket that one join key brings together with all others


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each turn, every group joins the smallest group it is linked with, and that
    one's own choice; links within a group go.  Groups at least halve in
    number, and a star of any size is done in one turn.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    groups = stored(
        links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")),
        "components",
    )
    while not links.isEmpty():
        ways = links.union(links.select("b", "a"))
        choice = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "component-choices")
        following = choice.select(F.col("a").alias("to"), F.col("to").alias("next"))
        choice = stored(
            choice.join(following, "to", "left").select("a", F.coalesce("next", "to").alias("to")), "component-choices"
        )
        groups = stored(
            groups.join(choice, F.col("component") == F.col("a"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "components",
        )
        to_b = choice.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = stored(
            links.join(choice, "a").join(to_b, "b").filter("to != to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(),
            "links",
        )
    return groups


def linked_groups(
    members: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    sketches: DataFrame,
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """(node, component) of the nodes that ``similar`` links, directly or through others.

    ``members`` (bucket, node) says which nodes may be alike; ``similar`` takes
    pairs (a, b) and returns those that are.  All nodes of a bucket are first
    compared with three of them, among these the one that meets most others: what
    many texts were copied from is like more of them than they are like each
    other.  Only nodes that this leaves in different components are then compared
    with each other, so a large group of copies costs a few comparisons a node,
    and no link within a bucket is missed.

    ``sketches`` (node, sketch) keeps that second comparison cheap: only pairs
    for which ``may_link(sketch, sketch)`` holds leave the join.  It must hold
    for every pair that ``similar`` accepts.  Large buckets are joined in blocks,
    so that no task has one to itself.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    meets = members.join(sizes, "bucket").groupBy("node").agg(F.sum("n").alias("meets"))
    busiest = F.max(F.struct("meets", "node"))["node"]
    leaders = members.join(meets, "node").groupBy("bucket").agg(
        F.array_distinct(F.array(F.min("node"), F.max("node"), busiest)).alias("leaders")
    )
    shared = stored(members.join(leaders.filter("size(leaders) > 1"), "bucket"), "buckets")
    first = shared.select(F.explode("leaders").alias("a"), F.col("node").alias("b")).filter("a != b").distinct()
    links = stored(similar(first), "similar")
    groups = connected(links)
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("bucket").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"),
    )
    apart = stored(grouped.join(split.filter("low != high"), "bucket").join(sketches, "node"), "buckets")
    x = apart.withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).alias("x")
    y = apart.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).alias("y")
    pairs = (
        x.join(
            y,
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.block") == F.col("y.block"))
            & (F.col("x.component") < F.col("y.component"))
            & may_link(F.col("x.sketch"), F.col("y.sketch")),
        )
        .filter("not array_contains(x.leaders, x.node) and not array_contains(x.leaders, y.node)")
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    more = stored(similar(pairs), "similar")
    return groups if more.isEmpty() else connected(links.union(more))
