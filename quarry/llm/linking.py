"""Groups of linked items from candidate buckets, without writing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import split_by_key
from quarry.operators.components import connected_components
from quarry.session import materialize


def _rest_of_buckets(placed: DataFrame) -> DataFrame:
    """Each item that lies apart from its bucket's drawn member, with all others of the bucket."""
    apart = placed.where("g != pg").select("key", F.col("id").alias("other"), F.col("g").alias("og"))
    return apart.join(placed.where("id != pivot"), "key").where("g != og and (g = pg or id < other)").select("id", "other")


def _some_of_each(pairs: DataFrame, most: int = 16) -> DataFrame:
    """Up to ``most`` pairs ``(a, b)`` of every item, drawn at random."""
    drawn = pairs.withColumn("h", F.xxhash64("a", "b")).withColumn("end", F.explode(F.array("a", "b")))
    first = F.min(F.struct("h", "a", "b")).alias("m")
    return drawn.groupBy("end", F.pmod("h", F.lit(most)).alias("draw")).agg(first).select("m.a", "m.b").distinct()


def group_linked(
    buckets: DataFrame,
    verify: Callable[[DataFrame, DataFrame], DataFrame],
    remaining: Callable[[DataFrame], DataFrame] = _rest_of_buckets,
) -> DataFrame:
    """``(node, component)`` of all items linked to another one; ``component`` is the smallest.

    ``buckets`` is ``(key, id)``: items that share a key may be linked. ``verify`` takes
    candidate pairs ``(a, b)`` and the ids that occur in any crowded bucket, and returns the
    pairs that are linked.

    First every member is compared with one member of its bucket, the first in a random order
    of all items, so an item meets the same partner in most of its buckets. Groups of similar
    items grow together through that. Members that still lie in another group than the drawn
    one are paired with the rest of the bucket. Of these pairs, a few of each item are verified first,
    which is enough to join large groups with many links between them, and then all that still
    lie in two groups. So no link between two groups is missed, and members of one group
    need no further pairs.

    ``remaining`` can list these last pairs ``(id, other)`` in a way that knows the items. It
    gets ``(key, id, pivot, g, pg)``: the members of buckets where some lie apart, with
    their own group and that of the drawn member.
    """
    drawn = F.struct(F.xxhash64("id").alias("h"), F.col("id"))
    crowds = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(drawn)["id"].alias("pivot")).where("n > 1")
    crowds = materialize(crowds, "crowds")
    crowded = materialize(split_by_key(buckets, crowds, "key")[0].join(crowds, "key"), "crowded-buckets")
    ids = crowded.select("id").distinct()

    pairs = lambda df, x, y: df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where("a < b")
    links = materialize(verify(pairs(crowded, "id", "pivot").distinct(), ids), "bucket-links")
    groups = connected_components(links)

    group_of = lambda column, name: groups.select(F.col("node").alias(column), F.col("component").alias(name))
    placed = crowded.where("n > 2").join(group_of("id", "g"), "id", "left").join(group_of("pivot", "pg"), "pivot", "left")
    placed = placed.select("key", "id", "pivot", F.coalesce("g", "id").alias("g"), F.coalesce("pg", "pivot").alias("pg"))
    placed = materialize(placed, "bucket-groups")
    open_keys = placed.where("g != pg").select("key").distinct()
    rest = pairs(remaining(placed.join(open_keys, "key", "left_semi")), "id", "other")
    rest = materialize(rest.distinct(), "bucket-pairs")
    for choose in (_some_of_each, lambda apart: apart):
        apart = rest.join(group_of("a", "ga"), "a", "left").join(group_of("b", "gb"), "b", "left")
        apart = apart.where(F.coalesce("ga", "a") != F.coalesce("gb", "b")).select("a", "b")
        more = materialize(verify(choose(apart), ids), "bucket-links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links)
    return groups
