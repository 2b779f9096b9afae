"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.staging import Staging


def connected_components(edges: DataFrame, a: str, b: str, staging: Staging, name: str = "graph") -> DataFrame:
    """Return (node, component) for every node of an edge; component is its smallest node.

    Contraction: in each round every node moves to its smallest neighbour (or
    itself), and edges between the places moved to form the next, smaller
    graph.  Even rounds order nodes by value, which ends groups joined to
    their smallest member at once; odd rounds order them by a seeded hash, so
    the expected number of edges falls by a constant factor whatever the
    shape, and long chains take few rounds too.  Groupings aggregate before they
    shuffle, so a node with very many edges gathers in no task.  Edges with a
    null end and loops link nothing.
    """
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    left = staging.write(left, f"{name}-edges-0")
    moves = []
    while not left.isEmpty():
        k = len(moves)
        seeded = lambda c: F.xxhash64(F.lit(k), F.col(c)) if k % 2 else F.lit(0).cast("long")
        rank = lambda c: F.struct(seeded(c).alias("h"), F.col(c).alias("node"))
        ends = left.union(left.select("b", "a"))
        nearest = ends.groupBy("a").agg(F.min(rank("b")).alias("m"))
        moved = nearest.select(F.col("a").alias("node"), F.least("m", rank("a"))["node"].alias("to"))
        moved = staging.write(moved, f"{name}-moves-{k}")
        moves.append(moved)
        pairs = (
            left.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
        )
        left = staging.write(
            pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            f"{name}-edges-{k + 1}",
        )
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    placed = moves[0]
    for moved in moves[1:]:
        onward = moved.select(F.col("node").alias("to"), F.col("to").alias("next"))
        placed = placed.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    placed = staging.write(placed, f"{name}-placed")
    smallest = placed.groupBy("to").agg(F.min("node").alias("component"))
    return placed.join(smallest, "to").select("node", "component")
