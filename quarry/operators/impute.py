"""Single-value imputation: fill every missing value of a column with one statistic of
its valid values (median, mean, or one seeded uniform draw between min and max)."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.hypothesis import attach_row
from quarry.operators.quantiles import exact_quantiles

METHODS = ("median", "mean", "random")


def seeded_uniform(seed: int) -> float:
    """The job's single uniform draw in [0, 1) for ``seed``; the same seed gives the same u."""
    return random.Random(seed).random()


def fill_values(df: DataFrame, valid: str, seed: int = 42) -> DataFrame:
    """One row with the fill of each method from the non-NULL values of column ``valid``:
    ``median`` (interpolated), ``mean`` and ``random = min + u * (max - min)``."""
    v = F.col(valid)
    u = seeded_uniform(seed)
    agg = df.agg(F.avg(v).alias("mean"), F.min(v).alias("mn"), F.max(v).alias("mx"))
    # A plain constant as the group would drop out of the join keys and leave nested loops.
    long = df.select(F.explode(F.array(F.lit(valid))).alias("feature"), v.cast("double").alias("v"))
    middle = exact_quantiles(long, [0.5], "feature", "v")
    agg = attach_row(agg, middle.agg(F.first(F.col("quantiles")[0]).alias("median")))
    return agg.select("median", "mean", (F.col("mn") + F.lit(u) * (F.col("mx") - F.col("mn"))).alias("random"))


def impute(df: DataFrame, valid: str, method: str, seed: int = 42, out: str = "filled") -> DataFrame:
    """Add column ``out``: the valid value where present, else the method's fill value.

    ``valid`` must already hold NULL for every missing spelling. Valid values are never
    changed; the original columns are kept.
    """
    if method not in METHODS:
        raise ValueError(f"unknown imputation method {method!r}; expected one of {METHODS}")
    fills = fill_values(df, valid, seed).select(F.col(method).alias("_fill"))
    return attach_row(df, fills).withColumn(out, F.coalesce(F.col(valid), F.col("_fill"))).drop("_fill")


def impute_all(df: DataFrame, valid: str, seed: int = 42) -> DataFrame:
    """Add ``median_fill``, ``mean_fill`` and ``random_fill`` side by side, from one pass
    of statistics."""
    fills = fill_values(df, valid, seed).select(*[F.col(m).alias(f"_{m}") for m in METHODS])
    out = attach_row(df, fills)
    for m in METHODS:
        out = out.withColumn(f"{m}_fill", F.coalesce(F.col(valid), F.col(f"_{m}")))
    return out.drop(*[f"_{m}" for m in METHODS])
