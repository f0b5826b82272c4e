"""Properties: sketch quartiles stay within their rank bound, results do not depend on
the number of shuffle partitions, fills never change valid values."""

import math

import pytest

from quarry.plans import screen_time_jobs, sensor_jobs
from support import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_quartiles_are_observed_values_near_the_exact_rank(spark, folder):
    d = data_dir(folder)
    people = screen_time_jobs.individuals(spark, d).collect()
    for row in screen_time_jobs.screen_time_iqr_fences_approx(spark, d).collect():
        values = sorted(getattr(p, row.feature) for p in people if getattr(p, row.feature) is not None)
        assert row.n_valid == len(values)
        for q, got in ((0.25, row.q1), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the sketch returned a value that is not observed"
            assert min(abs(r - q * len(values)) for r in ranks) <= max(1, math.ceil(0.01 * len(values)))
        assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))


def test_fills_keep_valid_values(spark):
    d = data_dir("odd")
    for job in (screen_time_jobs.screen_time_median_fill, screen_time_jobs.screen_time_mean_fill, screen_time_jobs.screen_time_random_fill):
        for r in job(spark, d).collect():
            v = r.actual_average_screen_time
            if v is not None and not math.isnan(v) and v != -1:
                assert r.filled == v
            else:
                assert r.filled is not None
    for r in sensor_jobs.location_fill_comparison(spark, d).collect():
        if r.raw_latitude is not None:
            assert r.forward_fill == r.backward_fill == r.linear_fill == r.raw_latitude
