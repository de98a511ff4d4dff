"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges may repeat, point either way or join a
    node to itself; edges with a NULL end are ignored, and an empty table gives an empty result.

    Each round orders the nodes at random and points every node at its first neighbour, unless it comes before all of
    them itself. Pointers are followed four steps, and each node is merged into the one it arrives at. On average well
    over half of the nodes vanish per round, on long chains as well as around hubs, and rounds go on until no edge is
    left. The first neighbour is aggregated before the shuffle, and every other step is a plain join that
    adaptive execution can split, so a node with very many edges doesn't fill one task. Each round's tables
    are checkpointed to the shared folder, which keeps the plan short.
    """
    checkpoint_root(edges.sparkSession)
    rest = _between_different(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))).checkpoint()
    merged, number = None, 0
    while merged is None or not rest.isEmpty():
        parents = _parents(rest, number).checkpoint()
        merged = parents if merged is None else _follow(merged, parents)
        rest = _between_different(_relabel(_relabel(rest, parents, "a"), parents, "b")).checkpoint()
        number += 1
    smallest = merged.groupBy("parent").agg(F.min("node").alias("component"))
    return merged.join(smallest, "parent").select("node", "component")


def _between_different(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _parents(edges: DataFrame, number: int) -> DataFrame:
    """``(node, parent)``: the first of a node and its neighbours in this round's order, followed four steps."""
    def place(node: str) -> Column:
        return F.struct(F.xxhash64(F.col(node), F.lit(number)).alias("random"), F.col(node).alias("node"))

    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    ends = ends.union(edges.select(F.col("b"), F.col("a")))
    first = ends.groupBy("node").agg(F.min(place("other")).alias("first"))
    once = first.select("node", F.least("first", place("node"))["node"].alias("parent"))
    twice = _follow(once, once)
    return _follow(twice, twice)


def _follow(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each pointer's target by that target's own parent, where it has one."""
    target = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
    return pointers.join(target, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))


def _relabel(edges: DataFrame, parents: DataFrame, end: str) -> DataFrame:
    target = parents.select(F.col("node").alias(end), F.col("parent").alias("next"))
    other = "b" if end == "a" else "a"
    return edges.join(target, end).select(F.col("next").alias(end), other)
