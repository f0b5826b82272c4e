"""Cross-validation against separate dense fits for every fold."""

import numpy as np
import pytest

from quarry.operators.cross_validation import cross_validate

CANDIDATES, ITEMS = 6, 20


def matrix():
    """Made-up visits: users of two tastes, one without evidence, one without candidates."""
    rng = np.random.default_rng(8)
    taste = rng.random((2, ITEMS)) * 0.6
    cells = (rng.random((43, ITEMS)) < taste[rng.integers(0, 2, 43)]).astype(int)
    cells[3, CANDIDATES:] = 0
    cells[3, 0] = cells[4, CANDIDATES] = 1
    cells[4, :CANDIDATES] = 0
    return cells[cells.any(axis=1)]


def cosine(a, b):
    length = np.linalg.norm(a) * np.linalg.norm(b)
    return a @ b / length if length else 0.0


def dense_figures(cells, folds, rank, p):
    hits = {m: [0, 0, 0] for m in ("user", "item", "latent", "ensemble")}
    for fold in range(folds):
        held = np.arange(len(cells)) % folds == fold
        train = cells[~held].astype(float)
        _, sizes, axes = np.linalg.svd(train, full_matrices=False)
        axes = axes[:rank][sizes[:rank] > 1e-9]
        for row in cells[held]:
            known = np.where(np.arange(ITEMS) < CANDIDATES, 0, row).astype(float)
            scores = {
                "user": [sum(cosine(known[CANDIDATES:], u[CANDIDATES:]) * u[c] for u in train) for c in range(CANDIDATES)],
                "item": [sum(cosine(train[:, c], train[:, x]) * known[x] for x in range(CANDIDATES, ITEMS)) for c in range(CANDIDATES)],
                "latent": (known @ axes.T @ axes)[:CANDIDATES],
            }
            scores["ensemble"] = np.mean([scores[m] for m in ("user", "item", "latent")], axis=0)
            for model, values in scores.items():
                chosen = np.array(values) - np.quantile(values, p) > 1e-9
                truth = row[:CANDIDATES] != 0
                for k, right in enumerate((chosen & truth, chosen & ~truth, ~chosen & truth)):
                    hits[model][k] += int(right.sum())
    return hits


def test_equals_separate_fits(spark):
    cells = matrix()
    rows = [(100 - 2 * u if u % 2 else 200 + u, i, 1) for u, row in enumerate(cells) for i in np.flatnonzero(row).tolist()]
    order = np.argsort([100 - 2 * u if u % 2 else 200 + u for u in range(len(cells))])
    visits = spark.createDataFrame(rows, "user_id long, business_id long, rating int")
    got = {r.model: r for r in cross_validate(visits, 5, CANDIDATES, 3, 0.8).collect()}
    expected = dense_figures(cells[order], 5, 3, 0.8)
    assert set(got) == set(expected)
    for model, (tp, fp, fn) in expected.items():
        r = got[model]
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert r.precision == pytest.approx(tp / (tp + fp)) and r.recall == pytest.approx(tp / (tp + fn))
        assert r.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))
