"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` ``(a, b)``.

    ``component`` is the smallest node of the component. Each round every node joins the
    neighbour that comes first in a random order drawn for that round, and the edges are
    rewritten between the nodes that remain, so the graph shrinks by a constant factor
    whatever its shape. Rounds go on until no edge is left. Loops, repeated edges and
    edges with a null end are ignored.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = materialize(edges.distinct(), "components-edges")
    found, rounds = None, 0
    while found is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(rounds)).alias("h"), F.col(c).alias("n"))
        parents = both.groupBy("a").agg(F.min(rank("b")).alias("m"))
        parents = parents.select(F.col("a").alias("node"), F.least(rank("a"), "m")["n"].alias("parent"))
        parents = materialize(parents, "components-parents")
        if found is None:
            found = parents
        else:
            step = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            found = found.join(step, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
        ends = {c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")) for c in "ab"}
        moved = edges.join(ends["a"], "a").join(ends["b"], "b").where("pa != pb")
        moved = moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()
        edges, rounds = materialize(moved, "components-edges"), rounds + 1
    smallest = found.groupBy("parent").agg(F.min("node").alias("component"))
    return found.join(smallest, "parent").select("node", "component")
