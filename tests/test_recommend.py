"""Recommenders on small hand-checked matrices and against dense NumPy algebra."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute_force import cosine_rows, dense_matrix
from quarry.operators import recommend as rec
from quarry.plans import recommender_jobs as jobs
from support import data_dir


def cells(spark, rows):
    return spark.createDataFrame(rows, "user_id long, business_id long, rating int")


def matrix_cells(mat):
    return [(u, i, int(v)) for u, row in enumerate(mat) for i, v in enumerate(row) if v]


def test_small_user_and_item_scores(spark):
    # Target user 0 is [0, 1, 1]; item 0 is the only candidate.
    train = cells(spark, matrix_cells([[0, 1, 1], [1, 1, 0], [1, 0, 1], [0, 1, 1]]))
    user = rec.user_based_scores_for(train, 0, n_candidates=1).first()
    item = rec.item_based_scores_for(train, 0, n_candidates=1).first()
    assert user.score == pytest.approx(1.414214, abs=1e-6)
    assert item.score == pytest.approx(1.0)


def test_percentile_flags(spark):
    scores = spark.createDataFrame([(1, i, float(i)) for i in range(100)] + [(2, i, 1.0) for i in range(100)],
                                   "user_id long, business_id long, score double")
    flags = rec.flag_above_percentile(scores).groupBy("user_id").agg(F.sum("flag").alias("n"))
    assert {r.user_id: r.n for r in flags.collect()} == {1: 5, 2: 0}


def test_top_k_ties_by_id_descending(spark):
    scores = spark.createDataFrame([(i, s) for i, s in enumerate([1.0, 3.0, 3.0, 2.0, 3.0 + 1e-13])],
                                   "business_id long, score double")
    got = [r.business_id for r in rec.top_k(scores, 3).orderBy("rank").collect()]
    assert got == [4, 2, 1]


def test_dense_rows_round_trip(spark):
    rows = [(5, 0, 1), (5, 999, 1), (7, 3, 1)]
    got = {r.user_id: r.ratings for r in rec.dense_rows(cells(spark, rows)).collect()}
    assert len(got[5]) == 1000 and got[5][0] == 1 and got[5][999] == 1 and sum(got[5]) == 2
    assert sum(got[7]) == 1 and got[7][3] == 1


def test_stored_zeros_and_repeats_are_cleaned(spark):
    raw = cells(spark, [(1, 2, 1), (1, 2, 1), (1, 3, 0)])
    assert rec.clean_interactions(raw).collect() == [(1, 2, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_held_out_scores_match_numpy(spark, folder):
    d = data_dir(folder)
    train_cells = [tuple(r) for r in spark.read.parquet(f"{d}/user_business.parquet").collect()]
    test_raw = [tuple(r) for r in spark.read.parquet(f"{d}/test_user_business.parquet").collect()]
    users, R = dense_matrix(train_cells)
    tusers = sorted({u for u, _, _ in test_raw})
    _, Tm = dense_matrix(test_raw, tusers)
    C, E = slice(0, 100), slice(100, 1000)
    user = cosine_rows(Tm[:, E], R[:, E]) @ R[:, C]
    item = Tm[:, E] @ cosine_rows(R[:, C].T, R[:, E].T).T
    vals, vecs = np.linalg.eigh(R.T @ R)
    V = vecs[:, np.argsort(vals)[::-1][:10]]
    latent = (Tm @ V @ V.T)[:, C]
    pos = {u: n for n, u in enumerate(tusers)}
    got = jobs.ensemble_scores(spark, d).collect()
    assert len(got) == 100 * len(tusers)
    for r in got:
        i, c = pos[r.user_id], r.business_id
        assert r.user_score == pytest.approx(user[i, c], abs=1e-9)
        assert r.item_score == pytest.approx(item[i, c], abs=1e-9)
        assert r.latent_score == pytest.approx(latent[i, c], abs=1e-7)
        assert r.score == pytest.approx((user[i, c] + item[i, c] + latent[i, c]) / 3, abs=1e-7)
    sigma = [r.sigma for r in jobs.truncated_svd(spark, d).orderBy("component").collect()]
    assert sigma == pytest.approx(np.sqrt(np.sort(vals)[::-1][:10]), abs=1e-9)


def test_single_user_top_five(spark):
    d = data_dir("sf0.001")
    train_cells = [tuple(r) for r in spark.read.parquet(f"{d}/user_business.parquet").collect()]
    users, R = dense_matrix(train_cells)
    t = 3
    others = np.arange(len(users)) != t
    C, E = slice(0, 100), slice(100, 1000)
    expected = {
        "user_based_top5": cosine_rows(R[t : t + 1, E], R[others][:, E])[0] @ R[others][:, C],
        "item_based_top5": cosine_rows(R[others][:, C].T, R[others].T) @ R[t],
    }
    for name, s in expected.items():
        got = [(r.business_id, r.score) for r in getattr(jobs, name)(spark, d).orderBy("rank").collect()]
        best = sorted(range(100), key=lambda c: (-round(s[c], 9), -c))[:5]
        assert [b for b, _ in got] == best
        assert [v for _, v in got] == pytest.approx([s[c] for c in best], abs=1e-9)


def test_positional_latent_uses_training_rows_by_rank(spark):
    d = data_dir("sf0.001")
    train_cells = [tuple(r) for r in spark.read.parquet(f"{d}/user_business.parquet").collect()]
    test_raw = [tuple(r) for r in spark.read.parquet(f"{d}/test_user_business.parquet").collect()]
    users, R = dense_matrix(train_cells)
    tusers = sorted({u for u, _, _ in test_raw})
    vals, vecs = np.linalg.eigh(R.T @ R)
    V = vecs[:, np.argsort(vals)[::-1][:10]]
    expected = (R[: len(tusers)] @ V @ V.T)[:, :100]
    pos = {u: n for n, u in enumerate(tusers)}
    got = jobs.ensemble_positional_scores(spark, d).collect()
    assert len(got) == 100 * len(tusers)
    for r in got:
        assert r.latent_score == pytest.approx(expected[pos[r.user_id], r.business_id], abs=1e-7)
    with pytest.raises(ValueError):
        jobs.latent_scores(spark, d, latent="other")


def test_distributed_svd_path_matches_numpy(spark):
    rng = np.random.default_rng(3)
    mat = (rng.random((40, 25)) < 0.3).astype(int)
    train = cells(spark, matrix_cells(mat))
    sigma, factors = rec.truncated_svd(train, k=4, method="distributed")
    expected = np.linalg.svd(mat.astype(float), compute_uv=False)[:4]
    assert [r.sigma for r in sigma.orderBy("component").collect()] == pytest.approx(expected, abs=1e-6)
    exact, _ = rec.truncated_svd(train, k=4)
    assert [r.sigma for r in exact.orderBy("component").collect()] == pytest.approx(expected, abs=1e-9)
    assert factors.count() == 4 * len({c for row in mat for c, v in enumerate(row) if v})


@pytest.mark.parametrize("method", ["gram", "distributed"])
def test_svd_returns_no_more_components_than_the_rank(spark, method):
    rng = np.random.default_rng(5)
    mat = (rng.integers(0, 3, (40, 3)) @ rng.integers(0, 3, (3, 25))).astype(int)
    sigma, factors = rec.truncated_svd(cells(spark, matrix_cells(mat)), k=10, method=method)
    expected = np.linalg.svd(mat.astype(float), compute_uv=False)[:3]
    assert [r.sigma for r in sigma.orderBy("component").collect()] == pytest.approx(expected, rel=1e-6)
    assert factors.select("component").distinct().count() == 3


@pytest.mark.parametrize("block", [7, 4000])
def test_user_similarity_equals_numpy_in_any_blocks(spark, block):
    rng = np.random.default_rng(5)
    test, train = (rng.integers(0, 4, (n, 60)) * (rng.random((n, 60)) < 0.1) for n in (15, 40))
    got = rec.user_similarity(cells(spark, matrix_cells(test)), cells(spark, matrix_cells(train)), 10, block)
    wanted = cosine_rows(test[:, 10:].astype(float), train[:, 10:].astype(float))
    found = {(r.test_user_id, r.user_id): r.similarity for r in got.collect()}
    assert found == pytest.approx({(int(t), int(u)): wanted[t, u] for t, u in np.argwhere(wanted > 0)})


def test_user_similarity_never_shuffles_pairs(spark, capsys):
    jobs.user_similarity(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Join" not in plan and plan.index("MapInArrow") < plan.index("Exchange")
