"""Distances to the k-th nearest point against comparing all pairs."""

import numpy as np
import pytest

from quarry.operators import neighbours
from quarry.operators.neighbours import kth_neighbour_distance

SCHEMA = "id long, z array<double>"


def all_pairs(z, k):
    apart = np.sqrt(sum((z[:, a, None] - z[:, a]) ** 2 for a in range(z.shape[1])))
    return np.sort(apart, axis=1)[:, k - 1]


def clouds():
    rng = np.random.default_rng(4)
    even = rng.random((400, 5))
    tail = np.column_stack([rng.lognormal(0, 2, 400), rng.integers(0, 3, 400), rng.integers(0, 4, 400)]).astype(float)
    copies = np.repeat(rng.random((30, 2)), rng.integers(1, 9, 30), axis=0)
    lumps = np.concatenate([rng.normal(c, 0.01, (100, 2)) for c in (0, 1, 50)] + [[[1e6, 0.0], [-1e6, 3.0]]])
    return {"even": even, "tail": tail, "copies": copies, "lumps": lumps, "line": np.arange(200.0)[:, None], "same": np.ones((50, 3))}


@pytest.mark.parametrize("name", clouds())
def test_equals_all_pairs(spark, monkeypatch, name):
    monkeypatch.setattr(neighbours, "BOX_POINTS", 20)
    z = clouds()[name]
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(z)], SCHEMA)
    got = {r.id: r.distance for r in kth_neighbour_distance(df, 5).collect()}
    assert [got[k] for k in range(len(z))] == pytest.approx(all_pairs(z, 5).tolist(), rel=1e-12, abs=1e-12)


def test_too_few_points(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], SCHEMA)
    assert {r.id: r.distance for r in kth_neighbour_distance(df, 2).collect()} == {1: 5.0, 2: 5.0}
    assert {r.id: r.distance for r in kth_neighbour_distance(df, 3).collect()} == {1: None, 2: None}
    assert kth_neighbour_distance(df.limit(0), 3).collect() == []
