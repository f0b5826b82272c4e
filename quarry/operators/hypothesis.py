"""Hypothesis tests. Spark reduces the data to a few moments or cell counts; the test
statistic and its p-value are expressions on that one small row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import chi_square_upper_tail, pooled_t, student_t_two_sided_p


def t_test_groups(df: DataFrame, value: str, side_a: str) -> DataFrame:
    """Two-sample Student's t (pooled variance) of ``value`` between rows where the boolean
    column ``side_a`` is true (side a) and false (side b). NULL values are ignored.

    One row ``(n_a, n_b, mean_a, mean_b, t, dof, p)``; ``t > 0`` when side a has the larger
    mean, ``p`` two-sided.
    """
    v = F.col(value)
    a = F.col(side_a)
    m = df.where(v.isNotNull()).agg(
        F.count_if(a).alias("n_a"),
        F.count_if(~a).alias("n_b"),
        F.avg(F.when(a, v)).alias("mean_a"),
        F.avg(F.when(~a, v)).alias("mean_b"),
        F.var_samp(F.when(a, v)).alias("var_a"),
        F.var_samp(F.when(~a, v)).alias("var_b"),
    )
    t = pooled_t(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    dof = F.col("n_a") + F.col("n_b") - 2
    return m.select(
        "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.cast("long").alias("dof")
    ).withColumn("p", student_t_two_sided_p(F.col("t"), F.col("dof").cast("double")))


def t_test_against_moments(
    df: DataFrame, value: str, mean: float = 3.85, sd: float = 1.25, n: int = 400
) -> DataFrame:
    """Student's t of a population given by its moments (side a) against the non-NULL
    values of ``value`` (side b). One row ``(n_b, mean_b, t, dof, p)``."""
    v = F.col(value)
    m = df.agg(F.count(v).alias("n_b"), F.avg(v).alias("mean_b"), F.var_samp(v).alias("var_b"))
    t = pooled_t(F.lit(float(n)), F.lit(float(mean)), F.lit(float(sd) ** 2), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    dof = F.lit(n) + F.col("n_b") - 2
    return m.select("n_b", "mean_b", t.alias("t"), dof.cast("long").alias("dof")).withColumn(
        "p", student_t_two_sided_p(F.col("t"), F.col("dof").cast("double"))
    )


def chi_square_test(table: DataFrame, a: str, b: str, n: str = "n", yates: bool = True) -> DataFrame:
    """Chi-square test of independence from a complete contingency table ``(a, b, n)``.

    Degrees of freedom count observed levels; at one degree of freedom each deviation
    shrinks by ``min(0.5, |obs - exp|)`` (Yates). Zero degrees of freedom give statistic 0
    and p 1. One row ``(chi_square, dof, p)``.
    """
    cells = table.select(a, b, F.col(n).cast("double").alias("obs"))
    rows = cells.groupBy(a).agg(F.sum("obs").alias("row_total"))
    cols = cells.groupBy(b).agg(F.sum("obs").alias("col_total"))
    totals = cells.agg(
        F.sum("obs").alias("total"),
        ((F.countDistinct(a) - 1) * (F.countDistinct(b) - 1)).alias("dof"),
    )
    # Margins have one row per level of a categorical column.
    full = attach_row(cells.join(F.broadcast(rows), a).join(F.broadcast(cols), b), totals)
    exp = F.col("row_total") * F.col("col_total") / F.col("total")
    dev = F.abs(F.col("obs") - exp)
    if yates:
        dev = F.when(F.col("dof") == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    out = full.groupBy("dof").agg(F.sum(dev * dev / exp).alias("stat"))
    out = out.select(
        F.when(F.col("dof") <= 0, F.lit(0.0)).otherwise(F.col("stat")).alias("chi_square"),
        F.col("dof").cast("long").alias("dof"),
    )
    return out.withColumn("p", chi_square_upper_tail(F.col("chi_square"), F.col("dof").cast("double")))


def expected_counts(table: DataFrame, a: str, b: str, n: str = "n") -> DataFrame:
    """The contingency table ``(a, b, n)`` with ``expected = row total x column total / N``,
    the counts independence would give."""
    cells = table.select(a, b, F.col(n))
    rows = cells.groupBy(a).agg(F.sum(n).alias("_row"))
    cols = cells.groupBy(b).agg(F.sum(n).alias("_col"))
    total = cells.agg(F.sum(n).alias("_total"))
    # Margins have one row per level of a categorical column.
    full = attach_row(cells.join(F.broadcast(rows), a).join(F.broadcast(cols), b), total)
    expected = F.col("_row").cast("double") * F.col("_col") / F.col("_total")
    return full.select(a, b, n, expected.alias("expected"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a global aggregate to every row of ``df``.

    ``one_row`` must be an ungrouped aggregation (exactly one row). It is evaluated once
    as a scalar subquery whose value is substituted into ``df``'s projection: no join.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])
