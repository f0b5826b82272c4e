"""Exact distance from every point to its k-th nearest one.

Space is cut into boxes of about equally many distinct points, by halving a bounded sample
again and again. Each box first compares its own points, which bounds how far the wanted
neighbour can be. A point then visits only the other boxes that reach into that distance, and
the smallest distances found anywhere decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

BOX_POINTS = 500  # distinct points wanted in a box
MOST_BOXES = 16_384  # bounds what the driver plans and every task receives
SAMPLE = 16  # sampled points for each box
CHUNK = 2_000_000  # distances held at once


@dataclass
class Boxes:
    """A binary tree of cuts. Inner nodes have an axis and a value; leaves are the boxes."""

    axis: np.ndarray
    value: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @classmethod
    def cut(cls, sample: np.ndarray, boxes: int) -> Boxes:
        """Halve the largest part of ``sample`` along its widest axis until there are ``boxes``
        parts or only equal points are left together."""
        nodes: list[tuple[int, float, int, int]] = [(-1, 0.0, -1, -1)]
        parts = [(0, sample)]
        while parts and len(nodes) < 2 * boxes - 1:
            node, points = parts.pop(0)
            spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
            if not spread.max() > 0:
                continue
            axis = int(spread.argmax())
            order = np.unique(points[:, axis])
            value = float(order[np.searchsorted(order, np.median(points[:, axis]), "left").clip(1)])
            left = points[:, axis] < value
            nodes[node] = (axis, value, len(nodes), len(nodes) + 1)
            parts += [(len(nodes), points[left]), (len(nodes) + 1, points[~left])]
            nodes += [(-1, 0.0, -1, -1)] * 2
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        node = np.zeros(len(points), np.int64)
        while len(inner := np.flatnonzero(self.axis[node] >= 0)):
            at = node[inner]
            low = points[inner, self.axis[at]] < self.value[at]
            node[inner] = np.where(low, self.below[at], self.above[at])
        return node


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _place(boxes: Boxes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("box", pa.array(boxes.find(_vectors(batch["z"]))))

    return run


def _nearest(queries: np.ndarray, points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Squared distances from each query to its ``k`` nearest points; a point of weight w counts
    w times, and missing ones are infinite."""
    k_points = min(k, len(points))
    found = np.full((len(queries), k), np.inf)
    step = max(1, CHUNK // max(1, len(points)))
    for start in range(0, len(queries), step):
        some = queries[start : start + step]
        apart = np.zeros((len(some), len(points)))
        for axis in range(points.shape[1]):
            apart += (some[:, axis, None] - points[:, axis]) ** 2
        near = np.argpartition(apart, k_points - 1, axis=1)[:, :k_points]
        distances = np.take_along_axis(apart, near, axis=1)
        order = np.argsort(distances, axis=1)
        distances, reach = np.take_along_axis(distances, order, axis=1), np.cumsum(weights[np.take_along_axis(near, order, axis=1)], axis=1)
        for place in range(k):  # the first point whose weights add up to more than the place
            at = (reach <= place).sum(axis=1)
            known = at < k_points
            found[start : start + step][known, place] = distances[known, at[known]]
    return found


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _search_own_box(k: int, numbers: np.ndarray, low: np.ndarray, high: np.ndarray, held: np.ndarray):
    """For each point of a box, the distances found there and which other boxes may hold nearer ones.

    ``low`` and ``high`` are the corners of all boxes, ``held`` their numbers of points.
    """

    def run(box: pa.Table) -> pa.Table:
        z, weights = _vectors(box["z"]), box["w"].to_numpy()
        found = _nearest(z, z, weights, k)
        limits = found[:, -1].copy()
        for row in np.flatnonzero(np.isinf(limits)):  # too few points here: go as far as enough boxes lie within
            far = (np.maximum(np.abs(z[row] - low), np.abs(z[row] - high)) ** 2).sum(axis=1)
            order = np.argsort(far)
            enough = np.searchsorted(np.cumsum(held[order]), k)
            limits[row] = far[order[enough]] if enough < len(order) else np.inf
        gaps = (np.maximum(np.maximum(low - z.max(axis=0), z.min(axis=0) - high), 0) ** 2).sum(axis=1)
        around = np.flatnonzero((gaps <= limits.max() * (1 + 1e-9)) & (numbers != box["box"][0].as_py()))
        starts, others = [0], [np.zeros(0, np.int64)]
        for point, limit in zip(z, limits, strict=True):
            gap = (np.maximum(np.maximum(low[around] - point, point - high[around]), 0) ** 2).sum(axis=1)
            others.append(numbers[around[gap <= limit * (1 + 1e-9)]])
            starts.append(starts[-1] + len(others[-1]))
        visits = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(others), pa.int64()))
        return pa.table({"pid": box["pid"], "z": box["z"], "found": _lists(found), "visits": visits})

    return run


def _search_other_box(k: int):
    def run(visitors: pa.Table, box: pa.Table) -> pa.Table:
        if not len(visitors):
            return pa.table({"pid": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.float64()))})
        found = _nearest(_vectors(visitors["z"]), _vectors(box["z"]), box["w"].to_numpy(), k)
        return pa.table({"pid": visitors["pid"], "found": _lists(found)})

    return run


def kth_neighbour_distance(points: DataFrame, k: int) -> DataFrame:
    """``(id, distance)``: how far each point's ``k``-th nearest point is, itself counted as the first.

    ``points`` is ``(id long, z array<double>)`` with complete vectors of one length. Equal
    points are compared once and weighted, so many copies cost nothing. ``distance`` is NULL
    if there are fewer than ``k`` points.
    """
    spark = points.sparkSession
    distinct = points.groupBy("z").agg(F.min("id").alias("pid"), F.count(F.lit(1)).alias("w"))
    distinct = materialize(distinct, "neighbour-points")
    n = distinct.count()
    boxes = min(MOST_BOXES, 1 + n // BOX_POINTS)
    sample = distinct.orderBy(F.xxhash64("z"), "pid").limit(SAMPLE * boxes).select("z").toPandas()["z"]
    if not n:
        return points.select("id", F.lit(None).cast("double").alias("distance"))
    tree = Boxes.cut(np.array(sample.tolist()), boxes)
    placed = distinct.mapInArrow(_place(tree), "z array<double>, pid long, w long, box long")
    placed = materialize(placed, "neighbour-boxes")

    axes = range(len(sample.iloc[0]))
    corners = [f(F.col("z")[a]).alias(f"{name}{a}") for name, f in (("low", F.min), ("high", F.max)) for a in axes]
    held = placed.groupBy("box").agg(F.sum("w").alias("held"), *corners).toPandas()
    low, high = (held[[f"{name}{a}" for a in axes]].to_numpy() for name in ("low", "high"))
    search = _search_own_box(k, held["box"].to_numpy(), low, high, held["held"].to_numpy())
    own = placed.groupBy("box").applyInArrow(search, "pid long, z array<double>, found array<double>, visits array<long>")
    own = materialize(own, "neighbour-visits")

    visitors = own.select("pid", "z", F.explode("visits").alias("to")).groupBy("to")
    elsewhere = visitors.cogroup(placed.groupBy("box")).applyInArrow(_search_other_box(k), "pid long, found array<double>")
    nearest = own.select("pid", "found").unionByName(elsewhere).groupBy("pid")
    nearest = nearest.agg(F.sort_array(F.flatten(F.collect_list("found")))[k - 1].alias("d2"))
    distance = F.when(F.col("d2") < float("inf"), F.sqrt("d2")).alias("distance")
    return points.join(distinct.select("z", "pid"), "z").join(nearest.select("pid", distance), "pid").select("id", "distance")
