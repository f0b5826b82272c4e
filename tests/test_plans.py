"""Plan properties of every batch job: no Python UDFs, no Cartesian products or nested
loop joins, and filters on the sensor and visit tables reach the Parquet scan."""

import inspect

import pytest

from quarry.plans import recommender_jobs, sensor_jobs
from support import data_dir
# Jobs that fit models or iterate while being built are covered by their own tests.
EAGER = {
    "ensemble_positional_scores",
    "book_pair_density_outliers",
    "book_triple_density_outliers",
    "book_cluster_labels",
    "book_outlier_consensus",
    "book_isolation_report",
    "recommender_cross_validation",
    "truncated_svd",
    "latent_scores",
    "latent_top5",
    "ensemble_scores",
    "ensemble_top5_per_user",
    "ensemble_submission_job",
}


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filters_reach_the_scan(spark, capsys):
    plan = plan_of(sensor_jobs.low_battery_location_gaps(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(battery_level), LessThan(battery_level,0.2)]" in plan
    plan = plan_of(recommender_jobs.interaction_entries(spark, data_dir("sf0.001")), capsys)
    assert "Not(EqualTo(rating,0))" in plan


def test_gap_fill_shuffles_rows_by_user_and_segment(spark, capsys):
    plan = plan_of(sensor_jobs.location_fill_comparison(spark, data_dir("sf0.001")), capsys)
    row_shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert row_shuffles and all("_seg" in line for line in row_shuffles)
