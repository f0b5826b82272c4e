"""Gap filling per key, within and across segment boundaries."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quarry.operators import series as operators
from quarry.operators.series import fill_errors, fill_gaps, time_segment

T0 = dt.datetime(2026, 3, 2)


def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, ts timestamp, rid long, v double")


def test_small_series(spark):
    values = [None, 1.0, None, None, 4.0, None]
    rows = [("a", T0 + dt.timedelta(minutes=i), i, v) for i, v in enumerate(values)]
    rows += [("empty", T0 + dt.timedelta(minutes=i), 100 + i, None) for i in range(3)]
    out = fill_gaps(frame(spark, rows), "key", ["ts", "rid"], "v", time_segment("ts", 120)).orderBy("rid").collect()
    a = [r for r in out if r.key == "a"]
    assert [r.forward_fill for r in a] == [None, 1, 1, 1, 4, 4]
    assert [r.backward_fill for r in a] == [1, 1, 4, 4, 4, None]
    assert [r.linear_fill for r in a] == [None, 1, 2, 3, 4, 4]
    assert all(r.forward_fill is None and r.linear_fill is None for r in out if r.key == "empty")


def test_segments_agree_with_pandas(spark):
    rng = np.random.default_rng(11)
    rows = []
    rid = 0
    for key, n in [("heavy", 400), ("light", 37), ("sparse", 25)]:
        minutes = np.sort(rng.integers(0, 600, n))
        for m in minutes:
            v = None if rng.random() < (0.9 if key == "sparse" else 0.4) else float(rng.normal())
            rows.append((key, T0 + dt.timedelta(minutes=int(m)), rid, v))
            rid += 1
    df = frame(spark, rows)
    segmented = fill_gaps(df, "key", ["ts", "rid"], "v", time_segment("ts", 1800)).toPandas()
    whole = fill_gaps(df, "key", ["ts", "rid"], "v").toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "ts", "rid", "v"]).sort_values(["key", "ts", "rid"])
    pdf["ff"] = pdf.groupby("key")["v"].ffill()
    pdf["bf"] = pdf.groupby("key")["v"].bfill()
    pdf["lin"] = pdf.groupby("key")["v"].transform(lambda s: s.reset_index(drop=True).interpolate().set_axis(s.index))
    for got in (segmented, whole):
        merged = pdf.merge(got, on="rid")
        for ours, theirs in [("forward_fill", "ff"), ("backward_fill", "bf"), ("linear_fill", "lin")]:
            assert np.allclose(merged[ours].astype(float), merged[theirs].astype(float), equal_nan=True), ours


def test_repeated_deliveries_are_dropped(spark):
    rows = [("a", T0, 1, None), ("a", T0, 1, None), ("a", T0 + dt.timedelta(minutes=1), 2, 5.0)]
    out = fill_gaps(frame(spark, rows), "key", ["ts", "rid"], "v", time_segment("ts", 60), dedup_on="rid").collect()
    assert sorted((r.rid, r.backward_fill) for r in out) == [(1, 5.0), (2, 5.0)]


def hidden_value_errors(series, gap):
    """Errors of the three fills when each valid value is estimated without its surroundings."""
    off = {"forward_fill": [], "backward_fill": [], "linear_fill": []}
    for values in series:
        known = [k for k, v in enumerate(values) if v is not None]
        for k in known:
            i = max((x for x in known if x <= k - gap), default=None)
            j = min((x for x in known if x >= k + gap), default=None)
            if j is not None:
                off["backward_fill"].append(abs(values[j] - values[k]))
            if i is not None:
                off["forward_fill"].append(abs(values[i] - values[k]))
                line = values[i] if j is None else values[i] + (values[j] - values[i]) * (k - i) / (j - i)
                off["linear_fill"].append(abs(line - values[k]))
    return off


@pytest.mark.parametrize("block", [7, 10_000])
def test_fill_errors_equal_a_plain_loop(spark, block):
    rng = np.random.default_rng(3)
    series = [[None if rng.random() < 0.3 else float(v) for v in np.cumsum(rng.normal(size=n))] for n in (300, 70, 12, 1)]
    series.append([None] * 40 + [1.0] + [None] * 25 + [3.0])
    rows = [(str(s), T0 + dt.timedelta(minutes=5 * k), 1000 * s + k, v) for s, values in enumerate(series) for k, v in enumerate(values)]
    df = frame(spark, rows + rows[10:40])
    got = fill_errors(df, "key", ["ts", "rid"], "v", [1, 10, 60], time_segment("ts", 3600), "rid", block)
    got = {(r.method, r.gap): r for r in got.collect()}
    assert len(got) == 9
    for gap in (1, 10, 60):
        for method, off in hidden_value_errors(series, gap).items():
            r = got[method, gap]
            assert r.estimates == len(off)
            assert (r.mean_abs_error, r.rmse, r.max_abs_error) == pytest.approx((np.mean(off), np.sqrt(np.mean(np.square(off))), max(off)))


def test_fill_errors_without_estimates(spark):
    got = fill_errors(frame(spark, [("a", T0, 1, 2.0)]), "key", ["ts", "rid"], "v", [1]).collect()
    assert [(r.estimates, r.mean_abs_error, r.max_abs_error) for r in got] == [(0, None, None)] * 3


@pytest.mark.parametrize("fill", [fill_gaps, lambda *args: fill_errors(*args[:4], [1], args[4])])
def test_longer_tables_get_more_tasks(spark, monkeypatch, capsys, fill):
    monkeypatch.setattr(operators, "TASK_ROWS", 10)
    rows = [("a", T0 + dt.timedelta(minutes=k), k, float(k)) for k in range(300)]
    fill(frame(spark, rows), "key", ["ts", "rid"], "v", time_segment("ts", 600)).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "_seg" in line and "Exchange hashpartitioning" in line]
    assert shuffles and all(", 30)" in line for line in shuffles if "_seg.key" not in line and "_seg#" in line)
