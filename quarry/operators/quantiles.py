"""Exact quantiles of columns too large to sort in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000  # the sketch is off by at most one rank in so many


def exact_quantiles(long: DataFrame, probabilities: list[float], group: str, value: str) -> DataFrame:
    """``(group, n, quantiles)``: for each group the number of its values and, in the order
    of ``probabilities``, the values interpolated at position ``p * (n - 1)``.

    A first pass sketches the distribution, which gives two values close to each wanted rank,
    one on either side. The second pass counts how many rows lie below and above them and how
    often each value between them occurs, so only a few in ``ACCURACY`` rows are ever sorted,
    and the result is exact. NULL values don't count; a group without any has ``n`` 0 and NULL
    quantiles. Rows with a NULL group are left out.
    """
    margin = 3 / ACCURACY
    marks = [min(1.0, max(0.0, p + side)) for p in probabilities for side in (-margin, margin)]
    v = F.col(value)
    sketch = long.where(F.col(group).isNotNull()).groupBy(group)
    sketch = sketch.agg(F.count(v).alias("n"), F.percentile_approx(v, marks, ACCURACY).alias("_marks"))

    low = lambda k: F.col("_marks")[2 * k]
    high = lambda k: F.col("_marks")[2 * k + 1]
    side = lambda k: F.when(v < low(k), -1).when(v > high(k), 1).otherwise(0)
    places = [F.struct(F.lit(k).alias("k"), side(k).alias("side"), F.when(side(k) == 0, v).alias("at")) for k in range(len(probabilities))]
    near = long.where(v.isNotNull()).join(sketch, group).select(group, "n", v.alias("v"), F.explode(F.array(*places)).alias("_near"))
    counts = near.groupBy(group, "n", "_near.k", "_near.side", "_near.at")
    counts = counts.agg(F.count(F.lit(1)).alias("_rows"), F.min("v").alias("least"), F.max("v").alias("most"))

    upwards = Window.partitionBy(group, "k").orderBy("side", "at")
    counts = counts.withColumn("_to", F.sum("_rows").over(upwards.rowsBetween(Window.unboundedPreceding, 0)))
    position = F.array(*[F.lit(float(p)) for p in probabilities])[F.col("k")] * (F.col("n") - 1)
    lower, higher = F.floor(position), F.ceil(position)

    def ranked(rank: Column) -> Column:
        """The value at ``rank``, known between the two marks and right beside them."""
        first, last = F.col("_to") - F.col("_rows") == rank, F.col("_to") - 1 == rank
        inside = (F.col("side") == 0) & (F.col("_to") - F.col("_rows") <= rank) & (rank < F.col("_to"))
        return F.max(F.when(inside, F.col("at")).when((F.col("side") == 1) & first, F.col("least")).when((F.col("side") == -1) & last, F.col("most")))

    found = counts.groupBy(group, "k", "n").agg(ranked(lower).alias("a"), ranked(higher).alias("b"))
    between = (higher - position) * F.col("a") + (position - lower) * F.col("b")
    lost = F.col("a").isNull() | F.col("b").isNull()
    exact = F.when(lost, F.raise_error(F.lit("the sketch misses a quantile"))).when(F.col("a") == F.col("b"), F.col("a")).otherwise(between)
    found = found.select(group, "k", exact.cast("double").alias("q")).groupBy(group)
    found = found.agg(F.sort_array(F.collect_list(F.struct("k", "q"))).alias("_found"))
    none = F.array(*[F.lit(None).cast("double")] * len(probabilities))
    return sketch.join(found, group, "left").select(group, "n", F.coalesce(F.col("_found.q"), none).alias("quantiles"))
