"""Gap filling of ordered series: forward fill, backward fill and linear interpolation by
row position, for every key at once.

A window over a whole key puts the whole series on one task, which fails when one key
holds a large share of all rows. Here each key's series is cut into order-preserving
segments (for example one hour of readings). Windows run per ``(key, segment)``; a small
per-segment summary (row count, first and last valid value with their positions) is then
scanned per key to carry the last value before each segment and the first value after it
across segment boundaries. Results are identical to a single window over the whole key.

Segments are dealt to as many tasks as the number of rows asks for, so a task needs the same
memory however long the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASK_ROWS = 200_000  # rows that a task sorts at a time, on average


def _tasks(df: DataFrame) -> int:
    """Tasks for the rows of ``df``, at least as many as the session's shuffles have."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-df.count() // TASK_ROWS))


def time_segment(ts: str, seconds: int) -> Column:
    """Segment number of a timestamp: whole periods of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def _point(pos: Column, value: Column) -> Column:
    return F.struct(pos.alias("pos"), value.alias("v"))


def _with_nearest_valid(
    df: DataFrame, key: str, order: list[str], value: str, segment: Column | None, dedup_on: str | None, tasks: int
) -> DataFrame:
    """Add each row's position in its series, ``_at``, counted from 1, and the nearest valid
    values with their positions: ``_p`` at or before the row, ``_n`` at or after it."""
    # A struct is never NULL itself, and equals another one with NULL in the same places. So
    # NULL keys and segments form series of their own, which the join below finds again.
    seg_expr = segment if segment is not None else F.lit(0)
    rows = df.withColumn("_seg", F.struct(F.col(key).alias("key"), seg_expr.alias("number"))).repartition(tasks, "_seg")
    if dedup_on is not None:
        # Clustered by _seg already, so this needs no further shuffle.
        rows = rows.dropDuplicates(["_seg", dedup_on])

    part = Window.partitionBy("_seg")
    asc = part.orderBy(*[F.col(c).asc() for c in order])
    desc = part.orderBy(*[F.col(c).desc() for c in order])
    running = Window.unboundedPreceding, Window.currentRow
    valid = F.col(value).isNotNull()

    local = rows.withColumn("_pos", F.row_number().over(asc))
    here = F.when(valid, _point(F.col("_pos"), F.col(value)))
    local = local.withColumns(
        {
            "_prev": F.last(here, ignorenulls=True).over(asc.rowsBetween(*running)),
            "_next": F.last(here, ignorenulls=True).over(desc.rowsBetween(*running)),
            "_cnt": F.count(F.lit(1)).over(part),
            "_last": F.max(here).over(part),
            "_first": F.min(here).over(part),
        }
    )

    # One row per (key, segment); rows are already clustered that way, so no shuffle.
    summary = local.groupBy("_seg").agg(
        F.first("_cnt").alias("_cnt"), F.first("_last").alias("_last"), F.first("_first").alias("_first")
    )
    by_seg = Window.partitionBy("_seg.key").orderBy("_seg.number")
    by_seg_desc = Window.partitionBy("_seg.key").orderBy(F.col("_seg.number").desc())
    before = Window.unboundedPreceding, -1
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_cnt").over(by_seg.rowsBetween(*before)), F.lit(0)))
    last_g = F.when(F.col("_last").isNotNull(), _point(F.col("_offset") + F.col("_last.pos"), F.col("_last.v")))
    first_g = F.when(F.col("_first").isNotNull(), _point(F.col("_offset") + F.col("_first.pos"), F.col("_first.v")))
    carry = summary.select(
        "_seg",
        "_offset",
        F.last(last_g, ignorenulls=True).over(by_seg.rowsBetween(*before)).alias("_carry_prev"),
        F.last(first_g, ignorenulls=True).over(by_seg_desc.rowsBetween(*before)).alias("_carry_next"),
    )

    out = local.join(carry, "_seg")
    gpos = F.col("_offset") + F.col("_pos")
    local_prev = F.when(F.col("_prev").isNotNull(), _point(F.col("_offset") + F.col("_prev.pos"), F.col("_prev.v")))
    local_next = F.when(F.col("_next").isNotNull(), _point(F.col("_offset") + F.col("_next.pos"), F.col("_next.v")))
    out = out.withColumns(
        {"_p": F.coalesce(local_prev, F.col("_carry_prev")), "_n": F.coalesce(local_next, F.col("_carry_next"))}
    )
    helpers = ["_seg", "_pos", "_prev", "_next", "_cnt", "_last", "_first", "_offset", "_carry_prev", "_carry_next"]
    return out.withColumn("_at", gpos).drop(*helpers)


def fill_gaps(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    segment: Column | None = None,
    dedup_on: str | None = None,
) -> DataFrame:
    """Add ``forward_fill``, ``backward_fill`` and ``linear_fill`` of ``value`` per ``key``.

    ``order`` must order each key's rows uniquely; ``value`` holds NULL where missing.
    ``segment`` must be non-decreasing along ``order`` within a key (NULL or omitted means
    one segment per key). ``dedup_on`` drops rows repeated under that id; copies must be
    identical, so they share key and segment and are removed inside the same shuffle.

    * forward: latest valid value at or before the row, NULL before the first;
    * backward: next valid value at or after the row, NULL after the last;
    * linear: between valid rows at positions i < k < j, ``v_i + (v_j - v_i)(k - i)/(j - i)``;
      the last valid value after the last; NULL before the first.
    """
    out = _with_nearest_valid(df, key, order, value, segment, dedup_on, _tasks(df))
    valid, gpos = F.col(value).isNotNull(), F.col("_at")
    pv, pp, nv, np_ = F.col("_p.v"), F.col("_p.pos"), F.col("_n.v"), F.col("_n.pos")
    linear = (
        F.when(valid, F.col(value))
        .when(F.col("_p").isNull(), F.lit(None).cast("double"))
        .when(F.col("_n").isNull(), pv)
        .otherwise(pv + (nv - pv) * (gpos - pp).cast("double") / (np_ - pp).cast("double"))
    )
    out = out.withColumns({"forward_fill": pv, "backward_fill": nv, "linear_fill": linear})
    return out.drop("_at", "_p", "_n")


def next_valid(
    df: DataFrame, key: str, order: list[str], value: str, segment: Column | None = None, dedup_on: str | None = None
) -> DataFrame:
    """Add ``next_valid``, the first valid ``value`` at or after each row, which may be of any
    type. Arguments are those of ``fill_gaps``."""
    out = _with_nearest_valid(df, key, order, value, segment, dedup_on, _tasks(df))
    return out.withColumn("next_valid", F.col("_n.v")).drop("_at", "_p", "_n")


def fill_errors(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    gaps: list[int],
    segment: Column | None = None,
    dedup_on: str | None = None,
    block: int = 10_000,
) -> DataFrame:
    """How far each way of filling gaps is off when valid values are hidden.

    Every valid value is estimated from its series without the readings closer than ``gap``
    positions: forward from the last valid value that remains before it, backward from the
    first one after it, and linearly between both (or forward if nothing follows). Arguments
    are those of ``fill_gaps``.

    Returns a row for each method and gap: ``estimates``, ``mean_abs_error``, ``rmse`` and
    ``max_abs_error``; the errors are NULL if nothing could be estimated.

    What is valid up to ``gap`` positions before a row is what the row ``gap`` places earlier
    knows. Series are therefore cut anew into blocks of ``block`` positions that also hold the
    rows just outside them, and no task needs a whole series.
    """
    columns = dict.fromkeys([key, *order, value, *([dedup_on] if dedup_on else [])])
    tasks = _tasks(df)
    rows = _with_nearest_valid(df.select(*columns), key, order, value, segment, dedup_on, tasks)
    rows = rows.select(key, F.col(value).cast("double").alias("v"), "_at", "_p", "_n")
    widest = max(gaps)
    reached = F.sequence(F.floor((F.col("_at") - widest) / block), F.floor((F.col("_at") + widest) / block))
    rows = rows.withColumn("_block", F.explode(reached)).repartition(tasks, key, "_block")
    series = Window.partitionBy(key, "_block").orderBy("_at")
    rows = rows.withColumns(
        {f"_before{g}": F.lag("_p", g).over(series) for g in gaps} | {f"_after{g}": F.lead("_n", g).over(series) for g in gaps}
    )
    inside = rows.where((F.col("_block") == F.floor(F.col("_at") / block)) & F.col("v").isNotNull())

    results = []
    for g in gaps:
        i, j = F.col(f"_before{g}"), F.col(f"_after{g}")
        share = (F.col("_at") - i.pos) / (j.pos - i.pos)
        between = F.when(j.isNull(), i.v).otherwise(i.v + (j.v - i.v) * share)
        for method, estimate in (("forward_fill", i.v), ("backward_fill", j.v), ("linear_fill", between)):
            off = F.abs(estimate - F.col("v"))
            figures = [F.count(off), F.avg(off), F.sqrt(F.avg(off * off)), F.max(off)]
            names = ["estimates", "mean_abs_error", "rmse", "max_abs_error"]
            named = [f.alias(n) for f, n in zip(figures, names, strict=True)]
            results.append(F.struct(F.lit(method).alias("method"), F.lit(g).alias("gap"), *named))
    return inside.agg(F.array(*results).alias("results")).select(F.inline("results"))
