"""Density-based clustering against a brute-force implementation."""

import numpy as np
import pytest

from brute_force import dbscan_labels
from quarry.operators import density
from quarry.plans import book_jobs
from support import data_dir


def points(spark, rows):
    return spark.createDataFrame(rows, "subspace string, id long, x array<double>")


def test_border_point_and_noise_unscaled_case(spark):
    # One feature, standardised before clustering: the far point is noise and the
    # point at 0.85 joins the cluster as a border point.
    xs = [0.0, 0.1, 0.2, 0.3, 0.4, 0.85, 5.0]
    rows = [("s", i, [x, 0.0]) for i, x in enumerate(xs)]
    expected = dbscan_labels(np.arange(len(xs)), np.array([[x, 0.0] for x in xs]), 0.5, 5)
    got = {r.id: r.label for r in density.cluster_labels(points(spark, rows), 0.5, 5).collect()}
    assert got == expected
    noise = {r.id for r in density.noise_points(points(spark, rows), 0.5, 5).collect()}
    assert noise == {i for i, lab in expected.items() if lab == -1}


def test_random_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for s, d in [("two", 2), ("three", 3)]:
        blob = np.concatenate([rng.normal(0, 0.3, (120, d)), rng.normal(2.5, 0.4, (80, d)), rng.uniform(-4, 4, (40, d))])
        blob = np.concatenate([blob, blob[:15]])  # repeated points
        for i, x in enumerate(blob):
            rows.append((s, i, [float(v) for v in x]))
    got = {(r.subspace, r.id): r.label for r in density.cluster_labels(points(spark, rows), 0.5, 5).collect()}
    for s in ("two", "three"):
        pts = [(i, x) for sub, i, x in rows if sub == s]
        expected = dbscan_labels(np.array([i for i, _ in pts]), np.array([x for _, x in pts]), 0.5, 5)
        assert {i: got[(s, i)] for i, _ in pts} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_book_subspaces_match_brute_force(spark, folder):
    d = data_dir(folder)
    pts = book_jobs.subspace_points(book_jobs.features(spark, d), [2, 3]).toPandas()
    expected = {}
    for s, g in pts.groupby("subspace"):
        labels = dbscan_labels(g["id"].to_numpy(), np.stack(g["x"].to_numpy()), 0.5, 5)
        expected.update({(s, i): lab for i, lab in labels.items()})
    got = {(r.subspace, r.book_id): r.label for r in book_jobs.book_cluster_labels(spark, d).collect()}
    assert got == expected
    assert len({s for s, _ in got}) == 20


@pytest.mark.parametrize("d", [1, 4, 5])
def test_other_numbers_of_features(spark, d):
    rng = np.random.default_rng(d)
    blobs = [rng.normal(0, 0.1, (90, d)), rng.normal(3, 0.15, (60, d)), rng.uniform(-2, 6, (25, d))]
    x = np.concatenate(blobs)
    rows = [("s", i, v) for i, v in enumerate(x.tolist())]
    got = {r.id: r.label for r in density.cluster_labels(points(spark, rows), 0.5, 5).collect()}
    assert got == dbscan_labels(np.arange(len(x)), x, 0.5, 5)


def test_dense_cells_just_apart_and_just_touching(spark):
    """Long rows of points with a gap a little below and a little above the radius."""
    for gap, clusters in ((0.499, 1), (0.501, 2)):
        row = np.linspace(0, 3, 400)
        x = np.concatenate([np.column_stack([row, np.zeros(400)]), np.column_stack([row, np.full(400, gap)])])
        eps = 0.5 / float(x[:, 1].std())  # the radius after standardising the second feature
        df = points(spark, [("s", i, v) for i, v in enumerate(x.tolist())])
        assert {r.label for r in density.cluster_labels(df, eps, 5).collect()} == set(range(clusters))


def test_density_report_carries_type_codes(spark):
    d = data_dir("sf0.001")
    report = book_jobs.run_density_outliers(spark, d, 2)
    codes = report.type_codes.collect()
    assert sorted(r.type_code for r in codes) == list(range(len(codes)))
    assert {r.subspace.count(",") for r in report.noise.collect()} <= {1}
