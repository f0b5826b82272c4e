"""How well the recommenders recover candidate visits of users they were not fitted on.

Every recommender here scores a candidate for a user by adding up one weight for each of the
user's evidence visits. The weights come from sums over pairs of businesses that the same user
visited. These sums are made once, kept apart by fold; the model of a fold adds up the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals
from quarry.operators.recommend import ITEM, RATING, USER, candidate_grid, is_candidate

MODELS = ("user", "item", "latent", "ensemble")
MARGIN = 1e-9  # a recommended score exceeds the user's percentile by more than this
BROADCAST_ROWS = 1_000_000  # weights are sent to every task only up to this many rows


def assign_folds(visits: DataFrame, folds: int) -> DataFrame:
    """``(user_id, fold)``: users dealt to the folds in turn, in the order of their ids."""
    users = visits.select(USER).distinct().withColumn("one", F.lit(1).cast("long"))
    ranked = running_totals(users, [USER], "one", "rank")
    return ranked.select(USER, F.pmod("rank", F.lit(folds)).cast("int").alias("fold"))


def pair_sums(visits: DataFrame, folds: int, n_candidates: int) -> pd.DataFrame:
    """For businesses ``i <= j`` and each fold, sums over its users of ``r_i r_j`` (``g0``, ...)
    and, for a candidate i and an evidence business j, of the same divided by the length of the
    user's evidence row (``m0``, ...). ``visits`` has a ``fold`` column. The result grows with
    the number of businesses squared, not with users."""
    evidence = F.when(~is_candidate(n_candidates=n_candidates), F.col(RATING).cast("double") ** 2)
    lengths = visits.groupBy(USER).agg(F.sqrt(F.sum(evidence)).alias("length"))
    left = visits.join(lengths, USER).select(USER, "fold", "length", F.col(ITEM).alias("i"), F.col(RATING).alias("ri"))
    right = visits.select(USER, F.col(ITEM).alias("j"), F.col(RATING).alias("rj"))
    product = (F.col("ri") * F.col("rj")).cast("double")
    crossing = (F.col("i") < n_candidates) & (F.col("j") >= n_candidates)
    sums = []
    for f in range(folds):
        sums.append(F.sum(F.when(F.col("fold") == f, product)).alias(f"g{f}"))
        sums.append(F.sum(F.when((F.col("fold") == f) & crossing, product / F.col("length"))).alias(f"m{f}"))
    return left.join(right, USER).where("i <= j").groupBy("i", "j").agg(*sums).toPandas().fillna(0.0)


def fold_weights(sums: pd.DataFrame, folds: int, n_candidates: int, rank: int) -> pd.DataFrame:
    """``(fold, x, c, user, item, latent)``: what a visit to evidence business x adds to the score
    of candidate c in each model, before the user-based score is divided by the length of the
    user's own evidence row."""
    ids = np.union1d(sums["i"], sums["j"])
    i, j = np.searchsorted(ids, sums["i"]), np.searchsorted(ids, sums["j"])
    candidate = ids < n_candidates
    frames = []
    for fold in range(folds):
        others = [f for f in range(folds) if f != fold]
        gram, shared = np.zeros((2, len(ids), len(ids)))
        gram[i, j] = gram[j, i] = sums[[f"g{f}" for f in others]].sum(axis=1)
        shared[j, i] = sums[[f"m{f}" for f in others]].sum(axis=1)
        lengths = np.sqrt(np.diag(gram))
        scale = np.outer(lengths, lengths)
        cosine = np.divide(gram, scale, out=np.zeros_like(gram), where=scale > 0)
        values, vectors = np.linalg.eigh(gram)
        vectors = vectors[:, ::-1][:, :rank][:, values[::-1][:rank] > 1e-9 * max(values.max(), 1)]
        tables = [t[np.ix_(~candidate, candidate)] for t in (shared, cosine, vectors @ vectors.T)]
        x, c = np.meshgrid(ids[~candidate], ids[candidate], indexing="ij")
        columns = {"fold": fold, "x": x.ravel(), "c": c.ravel()}
        frames.append(pd.DataFrame(columns | {m: t.ravel() for m, t in zip(MODELS, tables)}))
    return pd.concat(frames)


def cross_validate(visits: DataFrame, folds: int = 5, n_candidates: int = 100, rank: int = 10, p: float = 0.95) -> DataFrame:
    """``(model, tp, fp, fn, precision, recall, f1)``, pooled over all folds.

    ``visits`` holds one row for each non-zero cell. The users of each fold are scored by models
    of the other folds from their evidence visits alone. A candidate is recommended if its score
    exceeds the ``p`` percentile of the user's candidates, and right if the user visited it.
    Undefined ratios are 0.
    """
    spark = visits.sparkSession
    visits = visits.join(assign_folds(visits, folds), USER)
    weights = fold_weights(pair_sums(visits, folds, n_candidates), folds, n_candidates, rank)
    table = spark.createDataFrame(weights, "fold int, x long, c long, user double, item double, latent double")
    if len(weights) <= BROADCAST_ROWS:
        table = F.broadcast(table)

    evidence = visits.where(~is_candidate(n_candidates=n_candidates))
    lengths = evidence.groupBy(USER).agg(F.sqrt(F.sum(F.col(RATING).cast("double") ** 2)).alias("length"))
    added = evidence.join(lengths, USER).withColumnRenamed(ITEM, "x").join(table, ["fold", "x"])
    r = F.col(RATING)
    added = added.select(USER, "c", (r * F.col("user") / F.col("length")).alias("user"), (r * F.col("item")).alias("item"), (r * F.col("latent")).alias("latent"), F.lit(0).alias("visited"))
    none = [F.lit(0.0).alias(m) for m in MODELS[:3]]
    every = candidate_grid(visits.select(USER).distinct(), n_candidates).select(USER, F.col(ITEM).alias("c"), *none, F.lit(0).alias("visited"))
    truth = visits.where(is_candidate(n_candidates=n_candidates)).select(USER, F.col(ITEM).alias("c"), *none, F.lit(1).alias("visited"))
    scores = added.unionByName(every).unionByName(truth).groupBy(USER, "c")
    scores = scores.agg(*[F.sum(m).alias(m) for m in MODELS[:3]], F.max("visited").alias("visited"))
    scores = scores.withColumn("ensemble", (F.col("user") + F.col("item") + F.col("latent")) / 3)

    own = Window.partitionBy(USER)
    chosen = scores.select("visited", *[(F.col(m) - F.percentile(m, p).over(own) > MARGIN).alias(m) for m in MODELS])
    visited = F.col("visited") == 1
    figures = [
        F.struct(
            F.lit(m).alias("model"),
            F.count_if(F.col(m) & visited).alias("tp"),
            F.count_if(F.col(m) & ~visited).alias("fp"),
            F.count_if(~F.col(m) & visited).alias("fn"),
        )
        for m in MODELS
    ]
    counts = chosen.agg(F.array(*figures).alias("models")).select(F.inline("models"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*", ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1")
    )
