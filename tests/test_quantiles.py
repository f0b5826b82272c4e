"""Exact quantiles against NumPy, with ties, heavy tails and groups without values."""

import numpy as np
import pytest

from quarry.operators.quantiles import exact_quantiles

WANTED = [0.0, 0.05, 0.25, 0.5, 0.75, 0.999, 1.0]


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "tail": rng.lognormal(0, 3, 60_001),
        "ties": rng.integers(0, 4, 10_000).astype(float),
        "one": np.array([7.5]),
        "two": np.array([-1.0, 2.0]),
        "constant": np.full(999, 3.25),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [("none", None), ("two", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "feature string, value double")
    got = {r.feature: r for r in exact_quantiles(df, WANTED, "feature", "value").collect()}
    assert set(got) == {*groups, "none"}
    for name, values in groups.items():
        assert got[name].n == len(values)
        assert got[name].quantiles == pytest.approx(np.quantile(values, WANTED).tolist(), rel=1e-12)
    assert got["none"].n == 0 and got["none"].quantiles == [None] * len(WANTED)


def test_quantiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "feature string, value double")
    assert exact_quantiles(df, [0.5], "feature", "value").collect() == []
