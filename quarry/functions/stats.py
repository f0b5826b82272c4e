"""Statistical expressions evaluated on the JVM.

Tail probabilities call Apache Commons Math, which ships with Spark, through the SQL
``reflect`` function, so p-values are computed next to the aggregates that feed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p of Student's t: ``I_{dof/(dof+t^2)}(dof/2, 1/2)``; NULL for dof < 1."""
    x = dof / (dof + t * t)
    p = _reflect_double(_BETA, "regularizedBeta", x, dof / 2.0, F.lit(0.5))
    return F.when((dof >= 1) & t.isNotNull() & ~F.isnan(t), p)


def chi_square_upper_tail(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution, ``Q(dof/2, stat/2)``; 1 when dof is 0."""
    q = _reflect_double(_GAMMA, "regularizedGammaQ", dof / 2.0, stat / 2.0)
    return F.when(dof <= 0, F.lit(1.0)).otherwise(q)


def adjusted_skewness(n: Column, g1: Column, lo: Column, hi: Column) -> Column:
    """Bias-adjusted sample skewness ``G1 = g1 * sqrt(n (n-1)) / (n-2)``.

    ``g1`` is the population skewness m3 / m2^1.5 (Spark's ``skewness``). NULL for n < 3,
    0 for a constant column (``lo == hi``).
    """
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n.cast("double") * (n - 1)) / (n - 2))
    )


def skew_direction(skew: Column) -> Column:
    """'right' above 0, 'left' below 0, 'symmetric' at 0, NULL when undefined."""
    return F.when(skew > 0, "right").when(skew < 0, "left").when(skew == 0, "symmetric")


def pooled_t(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> Column:
    """Student's two-sample t with pooled sample variance, positive when ``a`` is larger.

    NULL instead of an error when a side is empty, there are no degrees of freedom, or
    both sides are constant.
    """
    dof = (n_a + n_b - 2).cast("double")
    s2 = F.try_divide((n_a - 1) * var_a + (n_b - 1) * var_b, dof)
    scale = F.try_add(F.try_divide(F.lit(1.0), n_a.cast("double")), F.try_divide(F.lit(1.0), n_b.cast("double")))
    return F.try_divide(mean_a - mean_b, F.sqrt(s2 * scale))
