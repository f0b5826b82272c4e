"""Density-based clustering (DBSCAN) of many low-dimensional subspaces in one Spark plan.

Rules: neighbours are points at Euclidean distance ``<= eps``, the point itself included;
a core point has at least ``min_samples`` neighbours; clusters are the connected
components of core points linked by neighbourhood, numbered from 0 in order of their
smallest core id; a non-core point takes the lowest cluster number among its core
neighbours, or -1 (noise) when it has none.

How the work stays distributed and avoids all-pairs comparisons:

* Every ``(subspace, point)`` is a row and ``subspace`` is part of every join key, so all
  subspaces run together.
* Identical points are collapsed into one weighted point before any pairing.
* Space is cut into cells of side ``eps / sqrt(d)``: two points of one cell are always
  neighbours, so a cell holding ``min_samples`` points or more is entirely core and its
  points need no neighbour search at all.
* Only points of sparse cells search their neighbourhood (the cells within reach of
  their cell). A dense cell entirely within ``eps`` of such a point is counted as a whole
  instead of point by point.
* Whether points of two dense cells touch is decided by boxes around them that are halved
  along their common border, not by comparing the points.
* Cluster labels are connected components of the much smaller graph of cells that
  hold core points. Every stage is written once to the configured shared checkpoint folder,
  which cuts lineage and lets a lost executor cost a re-read instead of a recomputation.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import materialize

MOST_FEATURES = 8  # the regions around a cell, three for each feature, are listed one by one


def _region(cell: Column) -> Column:
    """The larger cell that ``cell`` lies in, as wide as a neighbour can be away.

    With cells of side ``eps / sqrt(d)`` that is ``1 + sqrt(d)`` cells, rounded down, so all
    cells within reach lie in adjacent regions.
    """
    width = F.when(F.size(cell) < 4, 2).otherwise(3)
    return F.transform(cell, lambda c: F.floor(c / width))


def _adjacent_regions(cell: Column) -> Column:
    """The regions around that of ``cell`` and this one itself, as an array."""
    found = F.array(F.array().cast("array<bigint>"))
    steps = F.array(*[F.lit(v).cast("bigint") for v in (-1, 0, 1)])
    extend = lambda some, c: F.flatten(F.transform(some, lambda r: F.transform(steps, lambda s: F.concat(r, F.array(c + s)))))
    return F.aggregate(_region(cell), found, extend)


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _max_sq_dist_to_box(z: Column, cell: Column, side: Column) -> Column:
    """Squared distance from point ``z`` to the farthest corner of ``cell``'s box."""
    far = F.zip_with(
        z,
        cell,
        lambda v, c: F.greatest(F.abs(v - c.cast("double") * side), F.abs(v - (c + 1).cast("double") * side)),
    )
    return F.aggregate(F.transform(far, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v)


def _min_sq_dist_to_box(z: Column, cell: Column, side: Column) -> Column:
    """Squared distance from point ``z`` to the nearest point of ``cell``'s box."""
    near = F.zip_with(
        z,
        cell,
        lambda v, c: F.greatest(c.cast("double") * side - v, v - (c + 1).cast("double") * side, F.lit(0.0)),
    )
    return F.aggregate(F.transform(near, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v)


def standardize(points: DataFrame, group: str = "subspace", vec: str = "x", out: str = "z") -> DataFrame:
    """Per group, ``(x - mean) / population sd`` for each coordinate; 0 for a constant one.

    Statistics are one row per group, broadcast back to the points.
    """
    dim = points.groupBy(group).agg(F.max(F.size(vec)).alias("_d"))
    aggs = []
    for i in range(MOST_FEATURES):
        xi = F.get(F.col(vec), i)
        aggs += [F.avg(xi).alias(f"_m{i}"), F.stddev_pop(xi).alias(f"_s{i}")]
    stats = points.groupBy(group).agg(*aggs).join(dim, group)
    stats = stats.select(
        group,
        F.slice(F.array(*[F.col(f"_m{i}") for i in range(MOST_FEATURES)]), 1, F.col("_d")).alias("_mean"),
        F.slice(F.array(*[F.col(f"_s{i}") for i in range(MOST_FEATURES)]), 1, F.col("_d")).alias("_sd"),
    )
    joined = points.join(F.broadcast(stats), group)
    z = F.transform(
        F.col(vec),
        lambda v, i: F.when(F.get(F.col("_sd"), i) == 0, F.lit(0.0)).otherwise(
            (v - F.get(F.col("_mean"), i)) / F.get(F.col("_sd"), i)
        ),
    )
    return joined.withColumn(out, z).drop("_mean", "_sd")


def _prepare(points: DataFrame, eps: float, min_samples: int):
    """Weighted distinct points with their cells, the cell table and the sparse-point
    neighbourhood pairs."""
    # Stages below are read several times each; writing them to the shared checkpoint
    # folder keeps every stage computed once and the plans short.
    points = materialize(points.select("subspace", "id", "x"), "dbscan-input")
    std = materialize(standardize(points).select("subspace", "id", "z"), "dbscan-points")
    # Collapse identical standardised points: (subspace, pid) names one weighted point.
    members = std
    distinct = std.groupBy("subspace", "z").agg(F.min("id").alias("pid"), F.count(F.lit(1)).alias("w"))
    side = F.lit(eps) / F.sqrt(F.size("z").cast("double"))
    pts = distinct.withColumn("side", side).withColumn("cell", F.transform("z", lambda v: F.floor(v / F.col("side"))))
    pts = materialize(pts, "dbscan-weighted")
    cells = pts.groupBy("subspace", "cell").agg(F.sum("w").alias("cell_n"), F.first("side").alias("side"))
    cells = materialize(cells.withColumn("dense", F.col("cell_n") >= min_samples), "dbscan-cells")

    sparse = pts.join(cells.where(~F.col("dense")).select("subspace", "cell"), ["subspace", "cell"], "left_semi")
    near = sparse.select(
        "subspace",
        "pid",
        "z",
        "w",
        "side",
        "cell",
        F.explode(_adjacent_regions(F.col("cell"))).alias("region"),
    )
    eps2 = eps * eps
    # Only cells whose box comes within eps of this point can hold neighbours.
    around = cells.select("subspace", _region(F.col("cell")).alias("region"), F.col("cell").alias("ncell"), "cell_n", "dense")
    near = near.join(around, ["subspace", "region"]).drop("region")
    near = near.where(_min_sq_dist_to_box(F.col("z"), F.col("ncell"), F.col("side")) <= eps2)
    # A dense cell wholly within eps of the point counts as a block, without pairing.
    is_block = F.col("dense") & (_max_sq_dist_to_box(F.col("z"), F.col("ncell"), F.col("side")) <= eps2)
    whole = near.where(is_block)
    partial = near.where(~is_block)
    others = pts.select(
        "subspace", F.col("cell").alias("ncell"), F.col("pid").alias("qid"), F.col("z").alias("qz"), F.col("w").alias("qw")
    )
    pairs = (
        partial.select("subspace", "pid", "cell", "z", "ncell", "dense")
        .join(others, ["subspace", "ncell"])
        .where(_sq_dist(F.col("z"), F.col("qz")) <= eps2)
        .select("subspace", "pid", "cell", "qid", "qw", F.col("ncell").alias("qcell"), F.col("dense").alias("qdense"))
    )
    blocks = whole.select(
        "subspace", "pid", "cell", F.lit(None).cast("long").alias("qid"), F.col("cell_n").alias("qw"),
        F.col("ncell").alias("qcell"), F.lit(True).alias("qdense"), F.lit(True).alias("block"),
    )
    # Point pairs and whole-cell blocks come from one neighbour join, written once.
    both = materialize(pairs.withColumn("block", F.lit(False)).unionByName(blocks), "dbscan-neighbours")
    pairs = both.where(~F.col("block")).drop("block")
    block = both.where("block").select("subspace", "pid", "cell", "qcell", F.col("qw").alias("cell_n"))
    return members, pts, cells, pairs, block


def _core_flags(pts: DataFrame, cells: DataFrame, pairs: DataFrame, block: DataFrame, min_samples: int) -> DataFrame:
    """``(subspace, pid, cell, core)`` for every weighted point."""
    counts = (
        pairs.select("subspace", "pid", F.col("qw").alias("k"))
        .unionByName(block.select("subspace", "pid", F.col("cell_n").alias("k")))
        .groupBy("subspace", "pid")
        .agg(F.sum("k").alias("neighbours"))
    )
    with_cell = pts.join(cells.select("subspace", "cell", "dense"), ["subspace", "cell"])
    flagged = with_cell.join(counts, ["subspace", "pid"], "left")
    core = F.col("dense") | (F.coalesce(F.col("neighbours"), F.lit(0)) >= min_samples)
    return materialize(flagged.select("subspace", "pid", "cell", core.alias("core")), "dbscan-core")


def noise_points(points: DataFrame, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """``(subspace, id)`` of every noise point: neither core nor within eps of a core point.

    ``points`` is ``(subspace string, id long, x array<double>)`` with complete vectors;
    coordinates are standardised per subspace before clustering. A subspace may have up to
    ``MOST_FEATURES`` features.
    """
    members, pts, cells, pairs, block = _prepare(points, eps, min_samples)
    flags = _core_flags(pts, cells, pairs, block, min_samples)
    core_q = flags.select("subspace", F.col("pid").alias("qid"), F.col("core").alias("qcore"))
    near_core = (
        pairs.join(core_q, ["subspace", "qid"]).where("qcore").select("subspace", "pid").distinct()
    )
    noise = flags.where(~F.col("core")).join(near_core, ["subspace", "pid"], "left_anti")
    noise_z = noise.join(pts.select("subspace", "pid", "z"), ["subspace", "pid"])
    return members.join(noise_z.select("subspace", "z"), ["subspace", "z"], "left_semi").select("subspace", "id")


def _components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(subspace, node, label)`` for ``nodes`` ``(subspace, node)`` of an undirected graph with
    ``edges`` ``(subspace, a, b)``; ``label`` is the smallest node of the component."""
    named = lambda c: F.struct("subspace", F.col(c).alias("node")).alias(c)
    found = connected_components(edges.select(named("a"), named("b")))
    found = found.select("node.subspace", "node.node", F.col("component.node").alias("label"))
    return nodes.join(found, ["subspace", "node"], "left").select("subspace", "node", F.coalesce("label", "node").alias("label"))


def _box_distances(a: tuple[Column, Column], b: tuple[Column, Column]) -> tuple[Column, Column]:
    """Squared distances of the nearest and the farthest two points that boxes can hold.
    A box is given by its lowest and its highest corner."""
    gap = F.zip_with(F.zip_with(a[0], b[1], lambda x, y: x - y), F.zip_with(b[0], a[1], lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    span = F.zip_with(F.zip_with(a[1], b[0], lambda x, y: x - y), F.zip_with(b[1], a[0], lambda x, y: x - y), lambda x, y: F.greatest(x, y))
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)
    return square(gap), square(span)


def _touching_cells(points: DataFrame, pairs: DataFrame, eps: float) -> DataFrame:
    """``(subspace, cell, qcell)`` for those of ``pairs`` that hold two points within ``eps``.

    The points of both cells are enclosed in boxes. Two boxes whose farthest corners are within
    ``eps`` settle their pair, those that are farther apart are dropped, and all others are
    halved along every axis and looked at again. Only boxes along the border where the
    distance is about ``eps`` are ever split, so cells with many points need no more work than
    that border asks for.
    """
    ends = pairs.select("subspace", "cell").unionByName(pairs.select("subspace", F.col("qcell").alias("cell"))).distinct()
    points = materialize(points.join(ends, ["subspace", "cell"], "left_semi").select("subspace", "side", "z"), "border-points")
    corner = lambda pick: F.filter(F.array(*[pick(F.get("z", F.lit(i))) for i in range(MOST_FEATURES)]), lambda v: v.isNotNull())
    pair = ["subspace", "cell", "qcell"]
    open_boxes = pairs.select(*pair, F.col("cell").alias("a"), F.col("qcell").alias("b"))
    touching = pairs.select(*pair).limit(0)
    for level in itertools.count(1):
        if open_boxes.isEmpty():
            return touching
        part = F.transform("z", lambda v: F.floor(v / F.col("side") * float(2**level)))
        boxes = points.groupBy("subspace", part.alias("part")).agg(corner(F.min).alias("low"), corner(F.max).alias("high"))
        whole = F.transform("part", lambda c: F.floor(c / 2))
        halves = {x: boxes.select("subspace", whole.alias(x), F.struct("part", "low", "high").alias(f"half_{x}")) for x in "ab"}
        found = open_boxes.join(halves["a"], ["subspace", "a"]).join(halves["b"], ["subspace", "b"])
        corners = [(F.col(f"half_{x}.low"), F.col(f"half_{x}.high")) for x in "ab"]
        nearest, farthest = _box_distances(*corners)
        found = found.select(*pair, F.col("half_a.part").alias("a"), F.col("half_b.part").alias("b"), nearest.alias("nearest"), farthest.alias("farthest"))
        found = materialize(found.where(F.col("nearest") <= eps * eps), "border-boxes")
        settled = found.where(F.col("farthest") <= eps * eps).select(*pair).distinct()
        touching = touching.unionByName(settled)
        open_boxes = found.join(settled, pair, "left_anti").drop("nearest", "farthest")


def _dense_cell_edges(pts: DataFrame, cells: DataFrame, eps: float) -> DataFrame:
    """``(subspace, cell, qcell)`` for dense cells holding a pair of points within ``eps``.

    Every point of a dense cell is core, so two dense cells are linked as soon as one
    pair of their points are neighbours. Most linked pairs are settled by comparing only
    each cell's extreme points (the lowest and highest point along every axis: at most
    ``2d`` per cell). ``_touching_cells`` decides the remaining ones.
    """
    eps2 = eps * eps
    dense_cells = cells.where("dense").select("subspace", "cell", "side")
    dense_pts = pts.join(dense_cells.select("subspace", "cell"), ["subspace", "cell"], "left_semi").select(
        "subspace", "cell", "side", "z"
    )
    # Candidate pairs: dense cells within reach, each unordered pair once.
    edge = lambda cell: (F.transform(cell, lambda c: c * F.col("side")), F.transform(cell, lambda c: (c + 1) * F.col("side")))
    regions = dense_cells.select("subspace", F.col("cell").alias("qcell"), _region(F.col("cell")).alias("region"))
    cand = dense_cells.withColumn("region", F.explode(_adjacent_regions(F.col("cell")))).join(regions, ["subspace", "region"])
    cand = cand.where((F.col("cell") < F.col("qcell")) & (_box_distances(edge(F.col("cell")), edge(F.col("qcell")))[0] <= eps2 * (1 + 1e-9)))
    cand = cand.select("subspace", "cell", "qcell")
    ext = []
    for i in range(MOST_FEATURES):
        key = F.get(F.col("z"), i)
        ext += [F.min_by("z", key).alias(f"lo{i}"), F.max_by("z", key).alias(f"hi{i}")]
    extremes = dense_pts.groupBy("subspace", "cell").agg(*ext)
    reps = extremes.select(
        "subspace",
        "cell",
        F.explode(
            F.filter(F.array(*[F.col(f"{e}{i}") for i in range(MOST_FEATURES) for e in ("lo", "hi")]), lambda v: v.isNotNull())
        ).alias("rz"),
    ).distinct()
    rep_a = reps.select("subspace", "cell", F.col("rz").alias("az"))
    rep_b = reps.select("subspace", F.col("cell").alias("qcell"), F.col("rz").alias("bz"))
    settled = (
        cand.join(rep_a, ["subspace", "cell"])
        .join(rep_b, ["subspace", "qcell"])
        .where(_sq_dist(F.col("az"), F.col("bz")) <= eps2)
        .select("subspace", "cell", "qcell")
        .distinct()
    )
    open_pairs = cand.join(settled, ["subspace", "cell", "qcell"], "left_anti")
    return settled.unionByName(_touching_cells(dense_pts, open_pairs, eps))


def cluster_labels(points: DataFrame, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """``(subspace, id, label)`` for every point: cluster number from 0, or -1 for noise."""
    members, pts, cells, pairs, block = _prepare(points, eps, min_samples)
    flags = _core_flags(pts, cells, pairs, block, min_samples)
    core_pts = flags.where("core")

    # Graph nodes: cells holding core points, named by their smallest core point id.
    node_of_cell = core_pts.groupBy("subspace", "cell").agg(F.min("pid").alias("node"))
    core_q = flags.select("subspace", F.col("pid").alias("qid"), F.col("core").alias("qcore"))
    core_pairs = (
        pairs.join(core_q, ["subspace", "qid"])
        .where("qcore")
        .join(core_pts.select("subspace", "pid"), ["subspace", "pid"], "left_semi")
    )
    cell_edges = core_pairs.select("subspace", "cell", "qcell").unionByName(
        block.join(core_pts.select("subspace", "pid"), ["subspace", "pid"], "left_semi").select("subspace", "cell", "qcell")
    )
    dense_edges = _dense_cell_edges(pts, cells, eps)
    cell_edges = cell_edges.unionByName(dense_edges).where(F.col("cell") != F.col("qcell")).distinct()
    na = node_of_cell.select("subspace", "cell", F.col("node").alias("a"))
    nb = node_of_cell.select("subspace", F.col("cell").alias("qcell"), F.col("node").alias("b"))
    edges = cell_edges.join(na, ["subspace", "cell"]).join(nb, ["subspace", "qcell"]).select("subspace", "a", "b")
    comps = _components(edges, node_of_cell.select("subspace", "node"))

    # Cluster numbers: components ordered by their smallest core id, from 0.
    roots = comps.select("subspace", "label").distinct()
    numbered = roots.withColumn(
        "cluster", (F.row_number().over(Window.partitionBy("subspace").orderBy("label")) - 1).cast("int")
    )
    cell_cluster = (
        node_of_cell.join(comps, ["subspace", "node"]).join(numbered, ["subspace", "label"]).select("subspace", "cell", "cluster")
    )
    core_label = core_pts.join(cell_cluster, ["subspace", "cell"]).select("subspace", "pid", "cluster")
    # Border points: lowest cluster among core neighbours.
    core_lab_q = core_label.select("subspace", F.col("pid").alias("qid"), F.col("cluster").alias("qcluster"))
    border = (
        pairs.join(flags.where(~F.col("core")).select("subspace", "pid"), ["subspace", "pid"], "left_semi")
        .join(core_lab_q, ["subspace", "qid"])
        .groupBy("subspace", "pid")
        .agg(F.min("qcluster").alias("cluster"))
    )
    point_label = core_label.unionByName(border)
    labelled = flags.join(point_label, ["subspace", "pid"], "left").select(
        "subspace", "pid", F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("label")
    )
    labelled_z = labelled.join(pts.select("subspace", "pid", "z"), ["subspace", "pid"])
    return members.join(labelled_z.select("subspace", "z", "label"), ["subspace", "z"]).select("subspace", "id", "label")
