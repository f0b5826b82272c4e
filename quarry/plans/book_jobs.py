"""Book listing jobs: parse numbers scraped as text, number the binding types, profile
each feature, and find outliers by IQR fences and by density (DBSCAN) in every pair and
triple of the five features.

Listings repeated whole share ``book_id`` and count once. Every job takes a folder of tables,
or in its place the path of a CSV file of listings, whose name ends with ``.csv``.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.values import parse_grouped_decimal
from quarry.operators import density
from quarry.operators import profile as prof
from quarry.operators.hypothesis import attach_row
from quarry.operators.neighbours import kth_neighbour_distance
from quarry.session import materialize
from quarry.sources import read_csv, read_table
from quarry.sources.schemas import TABLES

NUMERIC = ["rating", "reviews", "number_of_pages", "price"]
FEATURES = ["price", "number_of_pages", "rating", "reviews", "type_code"]
EPS = 0.5
MIN_SAMPLES = 5


def import_books(spark: SparkSession, csv_path: str) -> DataFrame:
    """One row for each book of a CSV file with a header, its texts exactly as written.

    Descriptions may hold line breaks, commas and quotes. Empty fields are NULL.
    """
    return read_csv(spark, csv_path, TABLES["books"], multi_line=True).dropDuplicates(["book_id"])


def books(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct book listings, every listing field as text.

    Repeated listings are identical copies, so a hash ``distinct`` over the requested
    columns (with ``book_id``) leaves one row per book without sorting.
    """
    df = import_books(spark, tables_dir) if tables_dir.lower().endswith(".csv") else read_table(spark, tables_dir, "books")
    if columns is not None:
        df = df.select("book_id", *[c for c in columns if c != "book_id"])
    return df.distinct()


def parse_numbers(df: DataFrame) -> DataFrame:
    """Replace the numeric text fields by doubles (commas dropped, junk to NULL)."""
    return df.withColumns({c: parse_grouped_decimal(c) for c in NUMERIC})


def type_codes(df: DataFrame) -> DataFrame:
    """``(type, type_code, first_book_id, books)``: each distinct exact type text numbered
    0, 1, ... in order of the smallest book id carrying it. NULL type has no code.

    The distinct types are aggregated first; only that small table is ordered.
    """
    per_type = df.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.min("book_id").alias("first_book_id"), F.count(F.lit(1)).alias("books")
    )
    code = F.row_number().over(Window.orderBy("first_book_id")) - 1
    return per_type.select("type", code.cast("int").alias("type_code"), "first_book_id", "books")


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(book_id, price, number_of_pages, rating, reviews, type_code)`` per distinct book."""
    df = parse_numbers(books(spark, tables_dir, NUMERIC + ["type"]))
    codes = type_codes(df).select("type", "type_code")
    # One row per distinct binding type.
    return df.join(codes, "type", "left").select("book_id", *FEATURES)


def book_numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers parsed from the listing text, one row per book."""
    return parse_numbers(books(spark, tables_dir, NUMERIC)).select("book_id", *NUMERIC)


def book_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binding-type code mapping with first book and number of books per type."""
    return type_codes(books(spark, tables_dir, ["type"]))


def standard_scores(df: DataFrame) -> DataFrame:
    """``df`` with a column ``z_<feature>`` for each feature: (value - mean) / population sd,
    or 0 for a constant one."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES])
    joined = attach_row(df, stats)
    z = [
        F.when(F.col(f"s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(f"z_{c}")
        for c in FEATURES
    ]
    return joined.select(*df.columns, *z)


def book_standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard scores of the five features over the books complete in all of them."""
    complete = features(spark, tables_dir).dropna(subset=FEATURES)
    return standard_scores(complete).select("book_id", *[f"z_{c}" for c in FEATURES])


def book_isolation_report(spark: SparkSession, tables_dir: str, neighbours: int = MIN_SAMPLES) -> DataFrame:
    """How isolated every complete book is: its distance to the ``neighbours``-th nearest book.

    Features are standardised and the book itself counts as the first, so a book is a core
    point of a density clustering exactly if the radius is at least ``distance``.
    """
    scores = standard_scores(features(spark, tables_dir).dropna(subset=FEATURES))
    scores = materialize(scores.select("book_id", *FEATURES, F.array(*[f"z_{c}" for c in FEATURES]).alias("z")), "book-scores")
    distances = kth_neighbour_distance(scores.select(F.col("book_id").alias("id"), "z"), neighbours)
    return scores.join(distances.withColumnRenamed("id", "book_id"), "book_id").select("book_id", *FEATURES, "distance")


def _numeric_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = parse_numbers(books(spark, tables_dir, NUMERIC))
    return prof.to_long(df, ["book_id"], {c: c for c in NUMERIC})


def book_boxplot_stats(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each numeric feature."""
    return prof.box_plot_stats(_numeric_long(spark, tables_dir), k=k)


def book_iqr_outlier_report(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Every book and numeric feature whose value lies strictly outside the IQR fences."""
    out = prof.iqr_outliers(_numeric_long(spark, tables_dir), k=k)
    return out.select("book_id", "feature", "value", "lower_fence", "upper_fence")


def subspaces(size: int) -> list[list[str]]:
    """All feature subsets of ``size`` in lexicographic order of feature positions."""
    return [list(c) for c in itertools.combinations(FEATURES, size)]


def subspace_points(feats: DataFrame, sizes: list[int]) -> DataFrame:
    """``(subspace, id, x)``: every book complete in a subspace, once per subspace."""
    entries = []
    for size in sizes:
        for cols in subspaces(size):
            complete = F.lit(True)
            for c in cols:
                complete = complete & F.col(c).isNotNull()
            entries.append(
                F.when(complete, F.struct(F.lit(",".join(cols)).alias("subspace"), F.array(*[F.col(c).cast("double") for c in cols]).alias("x")))
            )
    exploded = feats.select(F.col("book_id").alias("id"), F.explode(F.array(*entries)).alias("p"))
    return exploded.where(F.col("p").isNotNull()).select("p.subspace", "id", "p.x")


def _noise_report(spark: SparkSession, tables_dir: str, size: int, eps: float, min_samples: int) -> DataFrame:
    pts = subspace_points(features(spark, tables_dir), [size])
    noise = density.noise_points(pts, eps, min_samples)
    out = noise.join(pts, ["subspace", "id"])
    return out.select(
        "subspace", F.col("id").alias("book_id"), *[F.col("x")[i].alias(f"value_{i + 1}") for i in range(size)]
    )


def book_pair_density_outliers(
    spark: SparkSession, tables_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """DBSCAN noise points in each of the ten feature pairs, with unscaled values."""
    return _noise_report(spark, tables_dir, 2, eps, min_samples)


def book_triple_density_outliers(
    spark: SparkSession, tables_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """DBSCAN noise points in each of the ten feature triples, with unscaled values."""
    return _noise_report(spark, tables_dir, 3, eps, min_samples)


def book_cluster_labels(
    spark: SparkSession, tables_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """DBSCAN cluster label of every complete book in each pair and triple of features."""
    pts = subspace_points(features(spark, tables_dir), [2, 3])
    labels = density.cluster_labels(pts, eps, min_samples)
    return labels.select("subspace", F.col("id").alias("book_id"), "label")


def book_outlier_consensus(
    spark: SparkSession, tables_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES, k: float = 1.5
) -> DataFrame:
    """Books flagged in many views: the number of subspaces (of 20) where the book is
    density noise, and the number of numeric features where it is an IQR outlier."""
    pts = subspace_points(features(spark, tables_dir), [2, 3])
    noise = density.noise_points(pts, eps, min_samples)
    n_noise = noise.groupBy(F.col("id").alias("book_id")).agg(F.count(F.lit(1)).cast("int").alias("noise_subspaces"))
    iqr = prof.iqr_outliers(_numeric_long(spark, tables_dir), k=k)
    n_iqr = iqr.groupBy("book_id").agg(F.count(F.lit(1)).cast("int").alias("iqr_features"))
    both = n_noise.join(n_iqr, "book_id", "full")
    return both.select(
        "book_id",
        F.coalesce("noise_subspaces", F.lit(0)).alias("noise_subspaces"),
        F.coalesce("iqr_features", F.lit(0)).alias("iqr_features"),
    )


@dataclass
class DensityOutlierReport:
    """Noise points of one family of subspaces and the type-code mapping they used."""

    noise: DataFrame
    type_codes: DataFrame


def run_density_outliers(
    spark: SparkSession, tables_dir: str, size: int, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DensityOutlierReport:
    """The density outlier job for feature pairs (``size`` 2) or triples (3): the noise
    points with unscaled values, and the binding-type codes used as the fifth feature."""
    return DensityOutlierReport(
        noise=_noise_report(spark, tables_dir, size, eps, min_samples),
        type_codes=book_type_codes(spark, tables_dir),
    )
