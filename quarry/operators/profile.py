"""Column profiles: summary statistics, quartiles and fences, skewness, histograms,
box-plot numbers, contingency tables and threshold flags.

Operators work on a long layout ``(group, value)``: several features are profiled in one
pass by unpivoting them first and grouping by the feature name. Per-group statistics are
one row per group, so joining them back to the values is a broadcast of a table whose
size is the number of groups, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import adjusted_skewness, skew_direction
from quarry.operators.quantiles import exact_quantiles


def to_long(df: DataFrame, ids: list[str], features: dict[str, str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``{feature_name: column}`` into ``(*ids, name, value)``."""
    renamed = df.select(*ids, *[F.col(c).alias(f) for f, c in features.items()])
    return renamed.unpivot(ids, list(features), name, value)


def summary_stats(long: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """``(group, n_valid, n_missing, median, mean, min, max, sd)``; NULL values are missing."""
    v = F.col(value)
    moments = long.groupBy(group).agg(
        F.count(v).alias("n_valid"),
        F.count_if(v.isNull()).alias("n_missing"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("sd"),
    )
    medians = exact_quantiles(long, [0.5], group, value).select(group, F.col("quantiles")[0].alias("median"))
    return moments.join(medians, group).select(group, "n_valid", "n_missing", "median", "mean", "min", "max", "sd")


def quartiles(long: DataFrame, group: str = "feature", value: str = "value", approx_accuracy: int | None = None) -> DataFrame:
    """``(group, n, q1, median, q3)`` of the non-NULL values.

    Exact quartiles interpolate linearly at position ``q (n - 1)``. With
    ``approx_accuracy`` the quantile sketch is used instead; each returned value is an
    observed value whose rank is within ``n / approx_accuracy`` of the exact rank.
    """
    if approx_accuracy is None:
        agg = exact_quantiles(long, [0.25, 0.5, 0.75], group, value).withColumnRenamed("quantiles", "qs")
    else:
        v = F.col(value)
        qs = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy)
        agg = long.groupBy(group).agg(F.count(v).alias("n"), qs.alias("qs"))
    return agg.select(
        group,
        "n",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )


def iqr_fences(long: DataFrame, group: str = "feature", value: str = "value", k: float = 1.5, approx_accuracy: int | None = None) -> DataFrame:
    """``(group, n, q1, median, q3, iqr, lower_fence, upper_fence)``."""
    q = quartiles(long, group, value, approx_accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "*",
        iqr.alias("iqr"),
        (F.col("q1") - k * iqr).alias("lower_fence"),
        (F.col("q3") + k * iqr).alias("upper_fence"),
    )


def iqr_outliers(long: DataFrame, group: str = "feature", value: str = "value", k: float = 1.5) -> DataFrame:
    """Rows of ``long`` whose value lies strictly outside their group's fences, with the
    fences attached. NULL values are never outliers."""
    fences = iqr_fences(long, group, value, k).select(group, "lower_fence", "upper_fence")
    v = F.col(value)
    joined = long.where(v.isNotNull()).join(F.broadcast(fences), group)
    return joined.where((v < F.col("lower_fence")) | (v > F.col("upper_fence")))


def box_plot_stats(long: DataFrame, group: str = "feature", value: str = "value", k: float = 1.5) -> DataFrame:
    """``(group, n, q1, median, q3, lower_whisker, upper_whisker, outliers)``.

    Whiskers are the most extreme values still inside the fences.
    """
    fences = iqr_fences(long, group, value, k)
    v = F.col(value)
    joined = long.where(v.isNotNull()).join(F.broadcast(fences.select(group, "lower_fence", "upper_fence")), group)
    inside_lo = v >= F.col("lower_fence")
    inside_hi = v <= F.col("upper_fence")
    extremes = joined.groupBy(group).agg(
        F.min(F.when(inside_lo, v)).alias("lower_whisker"),
        F.max(F.when(inside_hi, v)).alias("upper_whisker"),
        F.count_if(~inside_lo | ~inside_hi).alias("outliers"),
    )
    return fences.join(extremes, group, "left").select(
        group,
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    )


def skewness(long: DataFrame, group: str = "feature", value: str = "value") -> DataFrame:
    """``(group, n, skewness, direction)`` with the bias-adjusted sample skewness."""
    v = F.col(value)
    agg = long.groupBy(group).agg(
        F.count(v).alias("n"), F.skewness(v).alias("g1"), F.min(v).alias("lo"), F.max(v).alias("hi")
    )
    skew = adjusted_skewness(F.col("n"), F.col("g1"), F.col("lo"), F.col("hi"))
    return agg.select(group, "n", skew.alias("skewness")).withColumn("direction", skew_direction(F.col("skewness")))


def equal_width_histogram(long: DataFrame, group: str = "feature", value: str = "value", bins: int = 30) -> DataFrame:
    """``(group, bin, lower, upper, n)`` over each group's own range, empty bins included.

    Edges are ``e_i = lo + i * ((hi - lo) / bins)``; a value's bin is the number of edges
    ``e_0 .. e_{bins-1}`` that are ``<=`` it, minus 1, so the maximum lands in the last
    bin. A constant group widens its range by 0.5 each way. Groups without values have
    no rows.
    """
    v = F.col(value)
    rng = long.groupBy(group).agg(F.min(v).alias("mn"), F.max(v).alias("mx")).where(F.col("mn").isNotNull())
    rng = rng.select(
        group,
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * F.col("width")

    binned = long.where(v.isNotNull()).join(F.broadcast(rng), group)
    binned = binned.select(
        group, (F.size(F.filter(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: edge(i) <= v)) - 1).alias("bin")
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(group, "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(group, "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"))
    return grid.join(counts, [group, "bin"], "left").select(
        group,
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """``(a, b, n)`` for every pair of observed levels of ``a`` and ``b``, zero cells included.

    The grid is built from the observed level sets, which are collected per column in one
    aggregation (the columns are categorical: their level sets are small).
    """
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    levels = counts.agg(F.collect_set(a).alias("la"), F.collect_set(b).alias("lb"))
    grid = levels.select(F.explode("la").alias(a), "lb").select(a, F.explode("lb").alias(b))
    return grid.join(counts, [a, b], "left").select(a, b, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def mean_plus_sd_threshold(df: DataFrame, value: str, k: float = 1.0) -> DataFrame:
    """One row: ``threshold = mean + k * sample sd`` of the non-NULL values."""
    v = F.col(value)
    return df.agg((F.avg(v) + k * F.stddev_samp(v)).alias("threshold"))
