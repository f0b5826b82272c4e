"""Collaborative-filtering recommenders on a sparse ``(user_id, business_id, rating)`` matrix.

Scores are plain sums (no centring, neighbour cut or normalisation by total similarity);
``cos(a, b) = a.b / (|a| |b|)``, 0 when either vector is all zero.

No user-by-user or item-by-item matrix over all users is ever kept; the similarities of users
are passed on block by block. Every other product is a
sparse join on the shared index followed by a grouped sum, and the algebra is arranged so
that the large side is joined only with tables whose size is bounded by the number of
items (candidates x evidence), never by the number of users:

* user-based: ``sum_u cos(t, u) R[u, c] = (1/|t|) sum_x t[x] M[x, c]`` with
  ``M[x, c] = sum_u R[u, x] R[u, c] / |R_u|`` over evidence items x;
* item-based: ``(N^T N) r = N^T (N r)`` for column-normalised N, or an explicit
  candidate-by-evidence similarity table;
* latent: the rank-k reconstruction of row t is ``t V V^T``, so only the item factors
  are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER, ITEM, RATING = "user_id", "business_id", "rating"
SCORE_DIGITS = 9


def clean_interactions(df: DataFrame) -> DataFrame:
    """One entry per non-zero cell; repeated deliveries of a cell count once."""
    return df.where(F.col(RATING) != 0).dropDuplicates([USER, ITEM]).select(USER, ITEM, RATING)


def is_candidate(item: str = ITEM, n_candidates: int = 100):
    """Candidate items are the first ``n_candidates`` ids; the rest are evidence."""
    return F.col(item) < n_candidates


def candidate_grid(users: DataFrame, n_candidates: int = 100) -> DataFrame:
    """Every ``(user_id, business_id)`` of the given users and the candidate items."""
    ids = F.sequence(F.lit(0).cast("long"), F.lit(n_candidates - 1).cast("long"))
    return users.select(USER, F.explode(ids).alias(ITEM))


def complete_scores(users: DataFrame, scores: DataFrame, n_candidates: int = 100, score: str = "score") -> DataFrame:
    """Give every user and candidate a score, 0 where nothing contributed."""
    grid = candidate_grid(users, n_candidates)
    return grid.join(scores, [USER, ITEM], "left").select(USER, ITEM, F.coalesce(F.col(score), F.lit(0.0)).alias(score))


def row_norms(entries: DataFrame, key: str) -> DataFrame:
    """``(key, norm)``: Euclidean norm of each row (or column) of the sparse matrix."""
    return entries.groupBy(key).agg(F.sqrt(F.sum(F.col(RATING).cast("double") ** 2)).alias("norm"))


def _dense(rows: pa.Table, columns: np.ndarray) -> np.ndarray:
    """The entries of sparse ``rows`` in some ``columns``, given in ascending order."""
    items = rows["items"].combine_chunks()
    items, sizes = items.flatten().to_numpy(), items.value_lengths().to_numpy()
    ratings = rows["ratings"].combine_chunks().flatten().to_numpy()
    place = np.minimum(np.searchsorted(columns, items), len(columns) - 1)
    known = columns[place] == items
    out = np.zeros((len(sizes), len(columns)))
    np.add.at(out, (np.repeat(np.arange(len(sizes)), sizes)[known], place[known]), ratings[known])
    return out


def _cosines(test: pa.Table, train: pa.Table, width: int = 1024) -> Iterator[pa.RecordBatch]:
    """Positive similarities of all rows of ``test`` with all of ``train``, about a million
    pairs at a time. Shared columns are multiplied as dense stretches of ``width``."""
    items = np.unique(test["items"].combine_chunks().flatten().to_numpy())
    users, lengths = test["user"].to_numpy(), test["norm"].to_numpy()
    size = max(1, (1 << 20) // len(users))
    for start in range(0, len(train), size):
        some = train.slice(start, size)
        dots = np.zeros((len(some), len(users)))
        for first in range(0, len(items), width):
            columns = items[first : first + width]
            dots += _dense(some, columns) @ _dense(test, columns).T
        row, column = np.nonzero(dots > 0)
        similarity = dots[row, column] / (lengths[column] * some["norm"].to_numpy()[row])
        found = [users[column], some["user"].to_numpy()[row], similarity]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["test_user_id", USER, "similarity"])


def _multiply_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarities within each cell, whose held-out rows come before its training rows."""
    cell, held = None, []
    for batch in batches:
        cells, trained = batch["cell"].to_numpy(), batch["trained"].to_numpy()
        edges = np.flatnonzero(np.diff(2 * cells + trained, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            part = pa.Table.from_batches([batch.slice(start, end - start)])
            if cells[start] != cell:
                cell, held = cells[start], []
            if not trained[start]:
                held.append(part)
            elif held:
                held = [pa.concat_tables(held)]
                yield from _cosines(held[0], part)


def user_similarity(test: DataFrame, train: DataFrame, n_candidates: int = 100, block: int = 4000) -> DataFrame:
    """``(test_user_id, user_id, similarity)`` over evidence items, for pairs sharing one.

    Nearly every pair of users shares an item, and many share several. So the pairs are never
    shuffled: users of both kinds are dealt to blocks of about ``block``, each pair of blocks
    meets in one cell, and the task that holds the cell multiplies the two sparse matrices.
    """

    def rows(entries: DataFrame) -> DataFrame:
        known = entries.where(~is_candidate(n_candidates=n_candidates) & F.col(USER).isNotNull() & F.col(RATING).isNotNull())
        rating = F.col(RATING).cast("double")
        per_user = known.groupBy(F.col(USER).cast("long").alias("user")).agg(
            F.sqrt(F.sum(rating**2)).alias("norm"),
            F.collect_list(F.struct(F.col(ITEM).cast("long").alias("item"), rating.alias("rating"))).alias("e"),
        )
        return per_user.select("user", "norm", F.col("e.item").alias("items"), F.col("e.rating").alias("ratings"))

    blocks = [max(1, -(-df.select(USER).distinct().count() // block)) for df in (test, train)]
    own = F.pmod(F.xxhash64("user"), F.lit(blocks[0])), F.pmod(F.xxhash64("user"), F.lit(blocks[1]))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    held = rows(test).select("*", own[0].alias("i"), every[1].alias("j"), F.lit(0).alias("trained"))
    known = rows(train).select("*", every[0].alias("i"), own[1].alias("j"), F.lit(1).alias("trained"))
    cells = held.unionByName(known).withColumn("cell", F.col("i") * blocks[1] + F.col("j")).drop("i", "j")
    cells = cells.repartition(blocks[0] * blocks[1], "cell").sortWithinPartitions("cell", "trained")
    return cells.mapInArrow(_multiply_cells, f"test_user_id long, {USER} long, similarity double")


def item_similarity(train: DataFrame, n_candidates: int = 100) -> DataFrame:
    """``(candidate_id, evidence_id, similarity)`` between item columns, for positive pairs.

    The join is on the user: each user contributes only the pairs of their own visits.
    """
    norms = row_norms(train, ITEM)
    c = train.where(is_candidate(n_candidates=n_candidates)).select(
        USER, F.col(ITEM).alias("candidate_id"), F.col(RATING).alias("rc")
    )
    e = train.where(~is_candidate(n_candidates=n_candidates)).select(
        USER, F.col(ITEM).alias("evidence_id"), F.col(RATING).alias("re")
    )
    dots = c.join(e, USER).groupBy("candidate_id", "evidence_id").agg(F.sum(F.col("rc") * F.col("re")).alias("dot"))
    cn = norms.select(F.col(ITEM).alias("candidate_id"), F.col("norm").alias("cn"))
    en = norms.select(F.col(ITEM).alias("evidence_id"), F.col("norm").alias("en"))
    sim = F.col("dot") / (F.col("cn") * F.col("en"))
    return (
        dots.join(cn, "candidate_id")
        .join(en, "evidence_id")
        .select("candidate_id", "evidence_id", sim.alias("similarity"))
        .where(F.col("similarity") > 0)
    )


def user_based_scores(
    test: DataFrame, train: DataFrame, n_candidates: int = 100, users: DataFrame | None = None
) -> DataFrame:
    """``(user_id, business_id, score)`` for every test user (``users``, by default those
    with visits) and candidate.

    ``M[x, c] = sum_u R[u, x] R[u, c] / |R_u on E|`` is aggregated once from the training
    visits (a join on the user, pairing only each user's own visits); its size is bounded
    by evidence x candidates, so Spark sends it to the test users' evidence visits while it is small.
    """
    r_e = train.where(~is_candidate(n_candidates=n_candidates))
    r_c = train.where(is_candidate(n_candidates=n_candidates))
    u_n = row_norms(r_e, USER)
    weighted = r_e.join(u_n, USER).select(USER, F.col(ITEM).alias("x"), (F.col(RATING) / F.col("norm")).alias("wx"))
    m = (
        weighted.join(r_c.select(USER, F.col(ITEM).alias("c"), F.col(RATING).alias("rc")), USER)
        .groupBy("x", "c")
        .agg(F.sum(F.col("wx") * F.col("rc")).alias("m"))
    )
    t_e = test.where(~is_candidate(n_candidates=n_candidates))
    t_n = row_norms(t_e, USER)
    partial = (
        t_e.select(USER, F.col(ITEM).alias("x"), F.col(RATING).alias("rt"))
        .join(m, "x")
        .groupBy(USER, "c")
        .agg(F.sum(F.col("rt") * F.col("m")).alias("s"))
    )
    scores = partial.join(t_n, USER).select(USER, F.col("c").alias(ITEM), (F.col("s") / F.col("norm")).alias("score"))
    return complete_scores(test.select(USER).distinct() if users is None else users, scores, n_candidates)


def item_based_holdout_scores(
    test: DataFrame, train: DataFrame, n_candidates: int = 100, users: DataFrame | None = None
) -> DataFrame:
    """``(user_id, business_id, score)``: ``sum_{x in E} cos(c, x) r_t[x]`` with similarities
    over all training users (the similarity table is bounded by candidates x evidence)."""
    sims = item_similarity(train, n_candidates)
    t_e = test.where(~is_candidate(n_candidates=n_candidates))
    scores = (
        t_e.select(USER, F.col(ITEM).alias("evidence_id"), F.col(RATING).alias("rt"))
        .join(sims, "evidence_id")
        .groupBy(USER, F.col("candidate_id").alias(ITEM))
        .agg(F.sum(F.col("rt") * F.col("similarity")).alias("score"))
    )
    return complete_scores(test.select(USER).distinct() if users is None else users, scores, n_candidates)


def item_based_scores_for(train: DataFrame, target: int, n_candidates: int = 100) -> DataFrame:
    """``(business_id, score)`` for one training user: ``sum over all items x`` of
    ``cos(c, x) * max(R[t, x], 0)``, with column similarities over every other user.

    Computed as ``N^T (N r)``: first each other user's weight ``y_u = sum_x N[u, x] r[x]``,
    then ``score(c) = sum_u N[u, c] y_u`` — two sparse join-and-sum steps.
    """
    others = train.where(F.col(USER) != target)
    col_norm = row_norms(others, ITEM)
    n = others.join(col_norm, ITEM).select(USER, ITEM, (F.col(RATING) / F.col("norm")).alias("nv"))
    r = train.where(F.col(USER) == target).select(ITEM, F.greatest(F.col(RATING), F.lit(0)).alias("r"))
    # One user's row holds at most one entry per item.
    y = n.join(r, ITEM).groupBy(USER).agg(F.sum(F.col("nv") * F.col("r")).alias("y"))
    scores = (
        n.where(is_candidate(n_candidates=n_candidates))
        .join(y, USER)
        .groupBy(ITEM)
        .agg(F.sum(F.col("nv") * F.col("y")).alias("score"))
    )
    grid = train.sparkSession.range(n_candidates).select(F.col("id").alias(ITEM))
    return grid.join(scores, ITEM, "left").select(ITEM, F.coalesce("score", F.lit(0.0)).alias("score"))


def user_based_scores_for(train: DataFrame, target: int, n_candidates: int = 100) -> DataFrame:
    """``(business_id, score)`` for one training user: ``sum over other users u`` of
    ``cos(R_t on E, R_u on E) * R[u, c]``."""
    r_e = train.where(~is_candidate(n_candidates=n_candidates))
    t_e = r_e.where(F.col(USER) == target).select(ITEM, F.col(RATING).alias("rt"))
    t_norm = t_e.agg(F.sqrt(F.sum(F.col("rt").cast("double") ** 2)).alias("t_norm"))
    others = r_e.where(F.col(USER) != target)
    u_n = row_norms(others, USER)
    # The target's row holds at most one entry per item.
    dots = others.join(t_e, ITEM).groupBy(USER).agg(F.sum(F.col(RATING) * F.col("rt")).alias("dot"))
    t_len = t_norm.scalar()
    sims = dots.join(u_n, USER).select(USER, (F.col("dot") / (F.col("norm") * t_len)).alias("sim"))
    r_c = train.where(is_candidate(n_candidates=n_candidates) & (F.col(USER) != target))
    scores = r_c.join(sims, USER).groupBy(ITEM).agg(F.sum(F.col("sim") * F.col(RATING)).alias("score"))
    grid = train.sparkSession.range(n_candidates).select(F.col("id").alias(ITEM))
    return grid.join(scores, ITEM, "left").select(ITEM, F.coalesce("score", F.lit(0.0)).alias("score"))


def gram_matrix(train: DataFrame, upper: bool = False) -> DataFrame:
    """``(i, j, g)``: entries of ``R^T R``; each user contributes the pairs of its own visits.
    ``upper`` keeps only ``i <= j`` (the matrix is symmetric)."""
    a = train.select(USER, F.col(ITEM).alias("i"), F.col(RATING).alias("ri"))
    b = train.select(USER, F.col(ITEM).alias("j"), F.col(RATING).alias("rj"))
    pairs = a.join(b, USER)
    if upper:
        pairs = pairs.where(F.col("i") <= F.col("j"))
    return pairs.groupBy("i", "j").agg(F.sum(F.col("ri") * F.col("rj")).cast("double").alias("g"))


def truncated_svd(train: DataFrame, k: int = 10, method: str = "gram"):
    """Top ``k`` singular values of the uncentred matrix and the item factors.

    Returns ``(sigma, factors)``: ``(component int, sigma double)`` in descending order and
    ``(business_id, component, value)``; fewer than ``k`` where the matrix has a lower rank.

    ``method="gram"`` aggregates the item-by-item matrix ``R^T R`` on the cluster and
    decomposes it on the driver: memory grows with the square of the number of items, never
    with that of users. ``method="distributed"`` runs MLlib's ``RowMatrix.computeSVD`` over
    the sparse user rows, for catalogues too large for that.
    """
    spark: SparkSession = train.sparkSession
    sigma, vectors, ids = {"gram": _svd_from_gram, "distributed": _svd_distributed}[method](train, k)
    unsure = [c for c in range(len(sigma)) if sigma[c] < 1e-4 * sigma[0]]
    if unsure:  # squaring the matrix hides small values in rounding noise
        sigma[unsure] = _lengths(train, vectors[:, unsure], ids)
    keep = [c for c in np.argsort(-sigma, kind="stable") if sigma[c] > 1e-11 * sigma.max()]
    sig_rows = [(i + 1, float(sigma[c])) for i, c in enumerate(keep)]
    fac_rows = [(int(ids[r]), i + 1, float(vectors[r, c])) for i, c in enumerate(keep) for r in range(len(ids))]
    sig_df = spark.createDataFrame(sig_rows, "component int, sigma double")
    fac_df = spark.createDataFrame(fac_rows, "business_id long, component int, value double")
    return sig_df, fac_df


def _lengths(train: DataFrame, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The length of ``R v`` for each column ``v``."""
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors, strict=True)]
    factors = train.sparkSession.createDataFrame(rows, f"{ITEM} long, v array<double>")
    columns = range(vectors.shape[1])
    products = train.join(factors, ITEM).groupBy(USER).agg(*[F.sum(F.col(RATING) * F.col("v")[c]).alias(f"p{c}") for c in columns])
    return np.sqrt(np.array(products.agg(*[F.sum(F.col(f"p{c}") * F.col(f"p{c}")) for c in columns]).first(), float))


def _svd_from_gram(train: DataFrame, k: int):
    # Upper triangle only (i <= j): half the pairs; Arrow moves the columns in bulk.
    g = gram_matrix(train, upper=True).toArrow()
    gi = g.column("i").to_numpy()
    gj = g.column("j").to_numpy()
    gv = g.column("g").to_numpy()
    ids = np.union1d(gi, gj)
    pi, pj = np.searchsorted(ids, gi), np.searchsorted(ids, gj)
    mat = np.zeros((len(ids), len(ids)))
    mat[pi, pj] = gv
    mat[pj, pi] = gv
    vals, vecs = np.linalg.eigh(mat)
    order = np.argsort(vals)[::-1][:k]
    sigma = np.sqrt(np.clip(vals[order], 0.0, None))
    return sigma, vecs[:, order], ids


def _svd_distributed(train: DataFrame, k: int):
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    ids = np.array([r[0] for r in train.select(ITEM).distinct().orderBy(ITEM).collect()], dtype=np.int64)
    index = train.sparkSession.createDataFrame([(int(v), n) for n, v in enumerate(ids)], "business_id long, col int")
    rows = (
        train.join(index, ITEM)
        .groupBy(USER)
        .agg(F.sort_array(F.collect_list(F.struct("col", F.col(RATING).cast("double").alias("v")))).alias("e"))
    )
    size = len(ids)
    rdd = rows.rdd.map(lambda r: Vectors.sparse(size, [e[0] for e in r.e], [e[1] for e in r.e]))
    svd = RowMatrix(rdd).computeSVD(k, computeU=False)
    return np.array(svd.s.toArray()), svd.V.toArray(), ids


def latent_scores(rows: DataFrame, factors: DataFrame, users: DataFrame, n_candidates: int = 100) -> DataFrame:
    """``(user_id, business_id, score)``: ``(r_t V V^T)[c]`` for the given users' rows.

    The factor table has items x k rows.
    """
    proj = (
        rows.join(factors, ITEM)
        .groupBy(USER, "component")
        .agg(F.sum(F.col(RATING) * F.col("value")).alias("p"))
    )
    vc = factors.where(is_candidate(n_candidates=n_candidates)).select(F.col(ITEM).alias("c"), "component", F.col("value").alias("vc"))
    scores = proj.join(vc, "component").groupBy(USER, F.col("c").alias(ITEM)).agg(F.sum(F.col("p") * F.col("vc")).alias("score"))
    return complete_scores(users, scores, n_candidates)


def positional_rows(train: DataFrame, users: DataFrame) -> DataFrame:
    """Training rows paired with ``users`` by rank: the i-th smallest user id of ``users``
    gets the row of the i-th smallest training user id, under the former's id.

    Only as many training users as there are ``users`` are ranked (a top-k over the
    distinct training ids), so no window ever spans all users.
    """
    n = users.count()
    ranked_users = users.orderBy(USER).limit(n).withColumn("_rank", F.row_number().over(Window.orderBy(USER)))
    first_train = train.select(USER).distinct().orderBy(USER).limit(n)
    ranked_train = first_train.withColumn("_rank", F.row_number().over(Window.orderBy(USER)))
    pairs = ranked_users.select(F.col(USER).alias("_target"), "_rank").join(ranked_train, "_rank")
    rows = train.join(pairs.select(USER, "_target"), USER)
    return rows.select(F.col("_target").alias(USER), ITEM, RATING)


def top_k(scores: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """Best ``k`` by score (compared to 9 decimal places), ties by business id descending;
    ``rank`` 1 is best. ``by`` ranks within each group instead of overall."""
    order = [F.round("score", SCORE_DIGITS).desc(), F.col(ITEM).desc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def flag_above_percentile(scores: DataFrame, p: float = 0.95) -> DataFrame:
    """``flag`` 1 where the score is strictly above its user's interpolated ``p``
    percentile (scores compared to 9 decimal places), else 0."""
    thresholds = scores.groupBy(USER).agg(F.percentile("score", p).alias("threshold"))
    joined = scores.join(thresholds, USER)
    above = F.round("score", SCORE_DIGITS) > F.round("threshold", SCORE_DIGITS)
    return joined.withColumn("flag", F.when(above, 1).otherwise(0).cast("int")).drop("threshold")


def dense_rows(entries: DataFrame, n_items: int = 1000) -> DataFrame:
    """``(user_id, ratings array<int>)``: each user's row over items ``0 .. n_items - 1``.

    A user's row is gathered from that user's own entries only (at most ``n_items``).
    """
    per_user = entries.groupBy(USER).agg(F.map_from_entries(F.collect_list(F.struct(ITEM, RATING))).alias("m"))
    positions = F.sequence(F.lit(0).cast("long"), F.lit(n_items - 1).cast("long"))

    def expand(m):
        return F.transform(positions, lambda i: F.coalesce(m[i], F.lit(0)))

    # The optimizer folds the map into the aggregate's output, where a reference inside
    # the per-position lambda would rebuild it for every position. Binding it to a lambda
    # variable of a one-element array builds it once per user.
    row = F.transform(F.array(F.col("m")), expand)[0]
    return per_user.select(USER, row.cast(T.ArrayType(T.IntegerType())).alias("ratings"))
