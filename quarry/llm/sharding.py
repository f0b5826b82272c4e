"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards. It starts with one shard for
everything; only a shard that exceeds its byte limit is split on one more bit. New
documents therefore move few old ones, and a shard is found from the hash alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

HASH_BITS = 64


def _prefix(bits: Column | str, depth: Column | int) -> Column:
    """The first ``depth`` bits of a bit string."""
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def shard_directory(sized: DataFrame, limit: int, step: int = 8) -> DataFrame:
    """``(shard, depth, shard_bytes, shard_docs)`` for hashed documents ``(bits, bytes)``.

    Sizes are first summed by a prefix a few bits longer than evenly sized shards need.
    Buckets that are still too large at that depth are looked at ``step`` bits deeper,
    until all fit or hold a single hash value.
    """
    total = sized.agg(F.sum("bytes").alias("b")).first().b or 0
    depth, start, done = min(HASH_BITS, max(1, total // limit).bit_length() + step), 0, []
    rest = sized
    while True:
        cells = rest.groupBy(_prefix("bits", depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("docs")
        )
        cells = materialize(cells, "shard-cells")
        nodes = cells.select(F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("depth"), "cell", "bytes", "docs")
        nodes = nodes.groupBy("depth", _prefix("cell", F.col("depth")).alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs")
        )
        nodes = materialize(nodes.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS)), "shard-nodes")
        full = nodes.where("not fits")
        parents = full.select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("_parent"))
        split = nodes.where("fits").withColumn("_parent", _prefix("shard", F.col("depth") - 1))
        done.append(split.join(parents, ["depth", "_parent"], "left_semi").drop("_parent", "fits"))
        if start == 0:
            done.append(nodes.where("fits and depth = 0").drop("fits"))
        deeper = full.where(F.col("depth") == depth).select(F.col("shard").alias("_cell"))
        if depth == HASH_BITS or deeper.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rest = rest.join(deeper, _prefix("bits", depth) == F.col("_cell"), "left_semi")
        start, depth = depth, min(HASH_BITS, depth + step)


def _hashed(docs: DataFrame, key: tuple[str, ...]) -> DataFrame:
    bits = F.lpad(F.bin(F.xxhash64(*key)), HASH_BITS, "0")
    return docs.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).withColumn("bits", bits)


def _placed(hashed: DataFrame, limit: int) -> DataFrame:
    """``hashed`` with the columns of its shard instead of ``bits``."""
    sized = materialize(hashed.select("bits", "bytes"), "shard-hashes")
    directory = materialize(shard_directory(sized, limit), "shard-directory")
    depths = [r.depth for r in directory.select("depth").distinct().collect()]
    # Every document has exactly one prefix in the directory, so the joins never overlap.
    parts = [
        hashed.withColumn("shard", _prefix("bits", d)).join(directory.where(F.col("depth") == d), "shard")
        for d in sorted(depths) or [0]
    ]
    return reduce(DataFrame.unionByName, parts).drop("bits")


def assign_shards(docs: DataFrame, limit: int = 8 << 20, key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``doc_id``, ``bytes`` and the shard of every document: ``shard`` (the hash prefix as
    bits, empty for the only shard), ``depth``, ``shard_bytes`` and ``shard_docs``.

    ``bytes`` is the UTF-8 length, 0 for null texts. The hash covers the columns of ``key``,
    so neither null ids nor copies of a text gather in one shard. Rows equal in all of them
    share a hash and stay together; such rows, or one document above ``limit``, can form a
    shard that exceeds it. No row is left out; an empty table gives an empty result.
    """
    hashed = materialize(_hashed(docs, key).select("doc_id", "bytes", "bits"), "shard-documents")
    return _placed(hashed, limit)


def write_shards(docs: DataFrame, path: str, limit: int = 8 << 20, key: tuple[str, ...] = ("doc_id", "text")) -> None:
    """Write all columns of ``docs`` as Parquet, one folder ``shard=p<bits>`` for each shard."""
    placed = _placed(_hashed(docs, key), limit).drop("bytes", "depth", "shard_bytes", "shard_docs")
    named = placed.withColumn("shard", F.concat(F.lit("p"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
