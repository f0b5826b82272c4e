"""Near-duplicate documents by DartMinHash signatures and a banded join.

Every document is a weighted set of five-word shingles. Darts are thrown at random into
the region that each element's weight spans; the same element gets the same darts in every
document. Each coordinate of the signature keeps the dart that comes earliest. The chance
that two documents keep the same dart is their weighted Jaccard similarity, and the number
of darts needed does not grow with the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.linking import group_linked
from quarry.llm.tables import drop_documents, map_rows, split_by_key
from quarry.session import materialize

BANDS, ROWS = 20, 4


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_words = WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, case ignored. A text with fewer
    words is one shingle; one without words has none."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    return np.unique(_mix(runs))


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` dart ids for a non-empty set of 64-bit elements, of weight 1 unless given.

    The region of an element is a column as high as its weight, cut into cells of height 1.
    Darts reach each cell in the order of a Poisson process; those above the weight miss.
    Throwing goes on, for all elements up to the same time, until every coordinate has one.
    """
    if weights is None:
        cells, heights, total = elements, None, float(len(elements))
    else:
        counts = np.ceil(weights).astype(np.int64)
        level = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        heights, total = np.minimum(1, np.repeat(weights, counts) - level), float(weights.sum())
        cells = np.where(level > 0, _mix(np.repeat(elements, counts) + level.astype(np.uint64)), np.repeat(elements, counts))
    until = size * (math.log(size) + 2) / total
    throws = int(until + 3 * math.sqrt(until)) + 4
    while True:
        darts = _mix(cells[:, None] + np.arange(1, throws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        times = np.cumsum(-np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53), axis=1)
        if times[:, -1].min() < until:
            throws *= 2
            continue
        hit = times < until
        if heights is not None:
            hit &= _mix(darts + np.uint64(1)).astype(np.float64) / 2**64 < heights[:, None]
        ids, order = _mix(darts[hit] + np.uint64(2)), np.argsort(-times[hit])
        found = np.zeros(size, np.uint64)
        filled = np.zeros(size, bool)
        slots = (ids[order] % np.uint64(size)).astype(np.int64)
        found[slots] = ids[order]  # latest first, so the earliest stays
        filled[slots] = True
        if filled.all():
            return found
        until *= 2
        throws = int(until + 3 * math.sqrt(until)) + 4


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    rows = signature.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def pairs_by_rare_shingles(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(id, other)`` of different groups that can still reach ``similarity``.

    Two sets that similar share one of their rarest shingles: with shingles in order of
    frequency, one of the first n - ceil(similarity * n) + 1 of each. A strongly edited copy
    begins with shingles of its own, so it is not compared with a large group at all. What
    follows the first shared shingle must also suffice for the similarity in both sets.
    """
    texts = placed.groupBy("id").agg(F.min("g").alias("g"), F.max(F.col("g") != F.col("pg")).alias("apart"))
    rows = texts.join(sets.withColumnRenamed("row", "id"), "id")
    rows = rows.select("id", "g", "apart", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rows = materialize(rows, "open-shingles")
    rows = rows.join(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")), "shingle")
    place = F.row_number().over(Window.partitionBy("id").orderBy("uses", "shingle"))
    rare = rows.withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1)
    rare = materialize(rare.where("uses > 1").select("id", "g", "apart", "shingle", "n", "place"), "rare-shingles")
    apart = rare.where("apart").select("shingle", F.col("id").alias("other"), F.col("g").alias("og"), F.col("n").alias("size"), F.col("place").alias("at"))
    shared = 1 + F.least(F.col("n") - F.col("place"), F.col("size") - F.col("at"))
    enough = shared >= similarity / (1 + similarity) * (F.col("n") + F.col("size")) - 1e-9
    return apart.join(rare, "shingle").where(F.expr("g != og and (not apart or id < other)") & enough).select("id", "other")


def group_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    Documents whose sets of five-word shingles have a Jaccard similarity of ``similarity``
    or more are linked, and linked documents form a class, named by its smallest doc_id. ``kept``
    marks the document of that id. Equal sets are collapsed before the join. A pair at 0.8
    shares a band with a probability over 0.9999; every pair found is checked exactly, with
    shingles hashed to 32 bits.

    Texts without words (null, empty, blank) equal each other. Rows that share an id are
    one document. Null ids are never ``kept`` when their class holds another id.
    """

    def sign(rows: Iterator[tuple]) -> Iterable[tuple]:
        for row, doc_id, text in rows:
            found = shingles(text)
            short = np.unique((found >> np.uint64(32)).astype(np.uint32)).view(np.int32)
            bands = band_keys(dart_signature(found)) if len(found) else found
            yield row, doc_id, xxhash.xxh3_128_digest(found.tobytes()), bands.tolist(), short.tolist()
        _words.clear()  # the worker lives on for other tasks

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    signed = map_rows(numbered, sign, "row long, doc_id long, same binary, bands array<long>, shingles array<int>")
    signed = materialize(signed, "signatures")
    texts = signed.groupBy("same").agg(F.min(F.struct("row", "bands")).alias("first"))
    texts = materialize(texts.select("same", "first.row", "first.bands"), "distinct-texts")
    sets: list[DataFrame] = []

    def verify(pairs: DataFrame, ids: DataFrame) -> DataFrame:
        if not sets:
            rows = ids.withColumnRenamed("id", "row")
            likely = split_by_key(signed.select("row", "shingles"), rows, "row")[0]
            sets.append(materialize(likely.join(rows, "row", "left_semi"), "candidate-sets"))
        side = lambda c: sets[0].select(F.col("row").alias(c), F.col("shingles").alias(f"s{c}"))
        both = F.size(F.array_intersect("sa", "sb"))
        joined = pairs.join(side("a"), "a").join(side("b"), "b")
        return joined.where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b")

    def remaining(placed: DataFrame) -> DataFrame:
        return pairs_by_rare_shingles(placed, sets[0], similarity)

    linked = group_linked(texts.select(F.explode("bands").alias("key"), F.col("row").alias("id")), verify, remaining)
    classes = texts.join(linked.withColumnRenamed("node", "row"), "row", "left")
    members = signed.select("doc_id", "same").join(classes.select("same", F.coalesce("component", "row").alias("class")), "same")
    members = materialize(members.select("doc_id", "class"), "class-members")
    named = members.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return members.join(named, "class").select("doc_id", "class_id", "class_size", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with all its columns and one document of each class of near-duplicates.

    Rows that share the id of a kept document stay, and so do rows with a null id.
    """
    return drop_documents(docs, group_near_duplicates(docs, similarity).where("not kept"))
