"""Recommender jobs over business visits: the training matrix ``user_business``, the
held-out users ``test_user_business`` and the business names ``businesses``.

Candidates are businesses 0-99, evidence the others. Single-user jobs take the target as
an argument; by default it is the user in row 3 of the training matrix written in
``user_id`` order (the fourth-smallest user id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as rec
from quarry.operators.cross_validation import cross_validate
from quarry.sources import read_lookup, read_matrix, read_table, table_path, write_ordered_lines
from quarry.sources.readers import columns_by_name
from quarry.sources.schemas import TABLES

N_CANDIDATES = 100
N_ITEMS = 1000
RANK = 10
DEFAULT_TARGET_ROW = 3


def training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training visits: one entry per non-zero user-business cell."""
    return rec.clean_interactions(read_table(spark, tables_dir, "user_business"))


def held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out users' visits: one entry per non-zero cell."""
    return rec.clean_interactions(read_table(spark, tables_dir, "test_user_business"))


def held_out_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out user, including one whose only cells are stored zeros."""
    return read_table(spark, tables_dir, "test_user_business").select("user_id").distinct()


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business display names by id (names are not unique; always join on the id)."""
    return read_table(spark, tables_dir, "businesses").select("business_id", "name")


def import_visits(spark: SparkSession, matrix_path: str, names_path: str) -> DataFrame:
    """Visits from a headerless user-by-business matrix file, with names from a file of one name a line.

    ``user_id`` and ``business_id`` are positions counted from 0. A business without a line in
    the names file has no name.
    """
    visits = read_matrix(spark, matrix_path).withColumn("rating", F.col("rating").cast("int"))
    named = visits.join(read_lookup(spark, names_path), "business_id", "left")
    return named.select("user_id", "business_id", "rating", "name")


def import_tables(
    spark: SparkSession, matrix_path: str, names_path: str, tables_dir: str, held_out_path: str | None = None
) -> None:
    """Turn matrix and names files into the tables that all jobs here read.

    ``held_out_path`` is the matrix of held-out users, without which only the single-user jobs
    run. Tables that exist already are not replaced: the import fails.
    """
    save = lambda df, name: columns_by_name(df, TABLES[name]).write.parquet(table_path(tables_dir, name))
    save(read_matrix(spark, matrix_path), "user_business")
    save(read_lookup(spark, names_path), "businesses")
    if held_out_path:
        save(read_matrix(spark, held_out_path), "test_user_business")


def default_target(train: DataFrame, row: int = DEFAULT_TARGET_ROW) -> int:
    """The user in 0-based ``row`` of the training matrix in ``user_id`` order."""
    first = train.select("user_id").distinct().orderBy("user_id").limit(row + 1)
    return int(first.agg(F.max("user_id")).first()[0])


def interaction_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sparse training matrix."""
    return training(spark, tables_dir)


def interaction_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out cells with their user role and candidate/evidence item role."""
    cells = training(spark, tables_dir).withColumn("user_role", F.lit("train")).unionByName(
        held_out(spark, tables_dir).withColumn("user_role", F.lit("test"))
    )
    item_role = F.when(rec.is_candidate(n_candidates=N_CANDIDATES), "candidate").otherwise("evidence")
    return cells.withColumn("item_role", item_role)


def dense_interaction_rows(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Each training user's 1,000-wide visit row; optionally written as headerless
    comma-separated lines in ``user_id`` order."""
    rows = rec.dense_rows(training(spark, tables_dir), N_ITEMS)
    if output_path:
        write_ordered_lines(rows.withColumn("line", F.array_join("ratings", ",")), "user_id", "line", output_path)
    return rows


def user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine over evidence businesses between each held-out and each training user."""
    return rec.user_similarity(held_out(spark, tables_dir), training(spark, tables_dir), N_CANDIDATES)


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine between candidate and evidence business columns over all training users."""
    return rec.item_similarity(training(spark, tables_dir), N_CANDIDATES)


def user_based_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-based scores of every candidate for every held-out user."""
    test = held_out(spark, tables_dir)
    return rec.user_based_scores(test, training(spark, tables_dir), N_CANDIDATES, held_out_users(spark, tables_dir))


def item_based_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-based scores of every candidate for every held-out user, from evidence visits."""
    test = held_out(spark, tables_dir)
    return rec.item_based_holdout_scores(
        test, training(spark, tables_dir), N_CANDIDATES, held_out_users(spark, tables_dir)
    )


def item_based_scores(spark: SparkSession, tables_dir: str, target: int | None = None) -> DataFrame:
    """Item-based scores of every candidate for one training user."""
    train = training(spark, tables_dir)
    t = default_target(train) if target is None else target
    return rec.item_based_scores_for(train, t, N_CANDIDATES)


def truncated_svd(
    spark: SparkSession, tables_dir: str, k: int = RANK, factors_path: str | None = None
) -> DataFrame:
    """The ``k`` largest singular values of the training matrix; the business factors
    ``(business_id, component, value)`` are written to ``factors_path`` when given."""
    sigma, factors = rec.truncated_svd(training(spark, tables_dir), k)
    if factors_path:
        factors.write.mode("overwrite").parquet(factors_path)
    return sigma


def _factors(spark: SparkSession, tables_dir: str, k: int = RANK) -> DataFrame:
    return rec.truncated_svd(training(spark, tables_dir), k)[1]


def latent_scores(spark: SparkSession, tables_dir: str, k: int = RANK, latent: str = "projected") -> DataFrame:
    """Latent scores of every candidate for every held-out user: ``r_t V V^T``.

    ``latent="positional"`` instead reconstructs the training row at the held-out
    user's rank (by ``user_id``), which ignores the held-out user's own visits.
    """
    factors = _factors(spark, tables_dir, k)
    users = held_out_users(spark, tables_dir)
    if latent == "projected":
        rows = held_out(spark, tables_dir)
    elif latent == "positional":
        rows = rec.positional_rows(training(spark, tables_dir), users)
    else:
        raise ValueError(f"unknown latent mode {latent!r}; expected 'projected' or 'positional'")
    return rec.latent_scores(rows, factors, users, N_CANDIDATES)


def ensemble_scores(spark: SparkSession, tables_dir: str, k: int = RANK, latent: str = "projected") -> DataFrame:
    """User-based, item-based and latent scores per held-out user and candidate, and
    their plain mean (no rescaling)."""
    keys = ["user_id", "business_id"]
    user = user_based_scores(spark, tables_dir).withColumnRenamed("score", "user_score")
    item = item_based_holdout_scores(spark, tables_dir).withColumnRenamed("score", "item_score")
    latent = latent_scores(spark, tables_dir, k, latent).withColumnRenamed("score", "latent_score")
    joined = user.join(item, keys).join(latent, keys)
    mean = (F.col("user_score") + F.col("item_score") + F.col("latent_score")) / 3.0
    return joined.select(*keys, "user_score", "item_score", "latent_score", mean.alias("score"))


def ensemble_positional_scores(spark: SparkSession, tables_dir: str, k: int = RANK) -> DataFrame:
    """Ensemble scores whose latent term is the training row at each held-out user's rank
    by ``user_id`` (a positional pairing of the two user lists), for comparison with the
    projected default."""
    return ensemble_scores(spark, tables_dir, k, latent="positional")


def ensemble_top5_per_user(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five best candidates per held-out user by ensemble score, with names."""
    scores = ensemble_scores(spark, tables_dir).select("user_id", "business_id", "score")
    best = rec.top_k(scores, k, by=["user_id"])
    return best.join(names(spark, tables_dir), "business_id", "left").select(
        "user_id", "rank", "business_id", "name", "score"
    )


def ensemble_submission_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, p: float = 0.95
) -> DataFrame:
    """Flag each held-out user's candidates scoring strictly above the user's ``p``
    percentile; optionally write one line of 100 comma-separated 0/1 flags per user in
    ``user_id`` order (a rerun replaces earlier output)."""
    scores = ensemble_scores(spark, tables_dir).select("user_id", "business_id", "score")
    flagged = rec.flag_above_percentile(scores, p)
    if output_path:
        lines = flagged.groupBy("user_id").agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("business_id", "flag"))), lambda s: s["flag"]), ","
            ).alias("line")
        )
        write_ordered_lines(lines, "user_id", "line", output_path)
    return flagged


def _top5_report(spark: SparkSession, tables_dir: str, scores: DataFrame, k: int = 5) -> DataFrame:
    best = rec.top_k(scores, k)
    return best.join(names(spark, tables_dir), "business_id", "left").select(
        "rank", "business_id", "name", "score"
    )


def user_based_top5(spark: SparkSession, tables_dir: str, target: int | None = None) -> DataFrame:
    """Top five candidates for one training user by user-based scores, with names."""
    train = training(spark, tables_dir)
    t = default_target(train) if target is None else target
    return _top5_report(spark, tables_dir, rec.user_based_scores_for(train, t, N_CANDIDATES))


def item_based_top5(spark: SparkSession, tables_dir: str, target: int | None = None) -> DataFrame:
    """Top five candidates for one training user by item-based scores, with names."""
    train = training(spark, tables_dir)
    t = default_target(train) if target is None else target
    return _top5_report(spark, tables_dir, rec.item_based_scores_for(train, t, N_CANDIDATES))


def latent_top5(spark: SparkSession, tables_dir: str, target: int | None = None, k: int = RANK) -> DataFrame:
    """Top five candidates for one training user from the rank-``k`` reconstruction."""
    train = training(spark, tables_dir)
    t = default_target(train) if target is None else target
    factors = rec.truncated_svd(train, k)[1]
    row = train.where(F.col("user_id") == t)
    users = spark.createDataFrame([(t,)], "user_id long")
    scores = rec.latent_scores(row, factors, users, N_CANDIDATES).select("business_id", "score")
    return _top5_report(spark, tables_dir, scores)


def recommender_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5, k: int = RANK) -> DataFrame:
    """How well each recommender recovers withheld candidate visits of the training users."""
    visits = training(spark, tables_dir).where(F.col("business_id").between(0, N_ITEMS - 1))
    return cross_validate(visits, folds, N_CANDIDATES, k)
