"""Profiles, imputation and tests of significance on small hand-checked cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.stats import chi_square_upper_tail, student_t_two_sided_p
from quarry.functions.values import missing_spelling, parse_grouped_decimal, valid_or_null
from quarry.operators import hypothesis as tests
from quarry.operators import impute as imp
from quarry.operators import profile as prof
from quarry.plans import screen_time_jobs

SAMPLE = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 20.0]


def long(spark, values, feature="x"):
    return spark.createDataFrame([(i, feature, v) for i, v in enumerate(values)], "id long, feature string, value double")


def test_quartiles_fences_and_outliers(spark):
    f = prof.iqr_fences(long(spark, SAMPLE)).first()
    assert (f.q1, f.median, f.q3) == (2.0, 3.0, 4.5)
    assert (f.lower_fence, f.upper_fence) == (-1.75, 8.25)
    out = prof.iqr_outliers(long(spark, SAMPLE + [None])).collect()
    assert [r.value for r in out] == [20.0]


def test_summary_statistics(spark):
    s = prof.summary_stats(long(spark, SAMPLE + [None])).first()
    assert (s.n_valid, s.n_missing, s.median, s.min, s.max) == (7, 1, 3.0, 1.0, 20.0)
    assert s.mean == pytest.approx(5.285714, abs=1e-6)
    assert s.sd == pytest.approx(6.626067, abs=1e-6)


def test_adjusted_skewness_and_edges(spark):
    df = long(spark, SAMPLE).unionByName(long(spark, [3.0, 3.0, 3.0], "flat")).unionByName(long(spark, [1.0, 2.0], "short"))
    got = {r.feature: (r.skewness, r.direction) for r in prof.skewness(df).collect()}
    assert got["x"][0] == pytest.approx(2.423872, abs=1e-6) and got["x"][1] == "right"
    assert got["flat"] == (0.0, "symmetric")
    assert got["short"] == (None, None)


def test_histogram_matches_numpy_and_keeps_empty_bins(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.exponential(2.0, 500)] + [0.0, 3.0]
    h = prof.equal_width_histogram(long(spark, values)).orderBy("bin").collect()
    counts, _ = np.histogram(values, bins=30)
    assert [r.n for r in h] == list(counts)
    assert len(h) == 30 and sum(r.n for r in h) == len(values)
    const = prof.equal_width_histogram(long(spark, [5.0, 5.0])).orderBy("bin").collect()
    assert const[0].lower == 4.5 and const[-1].upper == pytest.approx(5.5) and sum(r.n for r in const) == 2


def test_contingency_includes_zero_cells(spark):
    df = spark.createDataFrame([(True, False), (True, False), (False, True)], "a boolean, b boolean")
    got = {(r.a, r.b): r.n for r in prof.contingency_table(df, "a", "b").collect()}
    assert got == {(True, False): 2, (True, True): 0, (False, False): 0, (False, True): 1}


def test_p_values_at_known_points(spark):
    row = spark.range(1).select(
        student_t_two_sided_p(F.lit(2.0), F.lit(8.0)).alias("t"),
        chi_square_upper_tail(F.lit(3.841459), F.lit(1.0)).alias("c"),
        chi_square_upper_tail(F.lit(0.0), F.lit(0.0)).alias("z"),
    ).first()
    assert row.t == pytest.approx(0.080516, abs=1e-6)
    assert row.c == pytest.approx(0.05, abs=1e-6)
    assert row.z == 1.0


def test_chi_square_with_and_without_yates(spark):
    cells = [(0, 0, 10), (0, 1, 20), (1, 0, 20), (1, 1, 10)]
    df = spark.createDataFrame(cells, "a int, b int, n long")
    assert tests.chi_square_test(df, "a", "b").first().chi_square == pytest.approx(5.4)
    assert tests.chi_square_test(df, "a", "b", yates=False).first().chi_square == pytest.approx(6.666667, abs=1e-6)
    one_level = spark.createDataFrame([(0, 0, 4), (0, 1, 6)], "a int, b int, n long")
    r = tests.chi_square_test(one_level, "a", "b").first()
    assert (r.chi_square, r.dof, r.p) == (0.0, 0, 1.0)


def test_pooled_t_test_matches_formula(spark):
    a, b = [5.1, 4.9, 6.2, 5.8, 6.0], [4.1, 4.5, 3.9, 5.0, 4.2, 4.4]
    df = spark.createDataFrame([(v, True) for v in a] + [(v, False) for v in b], "v double, a boolean")
    r = tests.t_test_groups(df, "v", "a").first()
    s2 = ((len(a) - 1) * np.var(a, ddof=1) + (len(b) - 1) * np.var(b, ddof=1)) / (len(a) + len(b) - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    assert r.t == pytest.approx(t) and r.dof == 9 and 0 < r.p < 0.05


def test_t_against_moments(spark):
    df = spark.createDataFrame([(v,) for v in [3.0, 4.0, 5.0]], "v double")
    r = tests.t_test_against_moments(df, "v", mean=4.0, sd=1.0, n=3).first()
    assert (r.n_b, r.mean_b, r.t, r.dof, r.p) == (3, 4.0, 0.0, 4, 1.0)


def test_missing_spellings_and_validity(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (float("nan"),), (None,)], "v double")
    got = [(r.s, r.v) for r in df.select(missing_spelling("v").alias("s"), valid_or_null("v").alias("v")).collect()]
    assert got == [(None, 1.0), ("sentinel", None), ("nan", None), ("null", None)]


def test_numbers_written_as_text(spark):
    texts = ["1,234", " 12.5 ", "", "n/a", "1d", "300f", "$19.99", "-", "free", "1e3", "-.5", None, "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_grouped_decimal("t").alias("v")).collect()]
    assert got == [1234.0, 12.5, None, None, None, None, None, None, None, 1000.0, -0.5, None, None]


def test_imputation_fills_only_missing_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, None, 3.0, None, 10.0])], "id long, v double")
    med = {r.id: r.filled for r in imp.impute(df, "v", "median").collect()}
    mean = {r.id: r.filled for r in imp.impute(df, "v", "mean").collect()}
    rnd = {r.id: r.filled for r in imp.impute(df, "v", "random", seed=3).collect()}
    assert med == {0: 1.0, 1: 3.0, 2: 3.0, 3: 3.0, 4: 10.0}
    assert mean[1] == mean[3] == pytest.approx(14 / 3)
    assert rnd[1] == rnd[3] == pytest.approx(1.0 + imp.seeded_uniform(3) * 9.0)
    assert imp.seeded_uniform(3) == imp.seeded_uniform(3)
    with pytest.raises(ValueError):
        imp.impute(df, "v", "mode")


def test_screen_time_profiles_hold_every_report(spark):
    from quarry.plans import screen_time_jobs as jobs
    from support import data_dir

    d = data_dir("odd")
    actual = jobs.run_actual_screen_time_profile(spark, d)
    people = jobs.individuals(spark, d)
    n_valid = people.where("actual IS NOT NULL").count()
    assert sum(r.n for r in actual.histogram.collect()) == n_valid
    assert actual.missing_rows.count() == people.count() - n_valid
    assert actual.filled.count() == people.count()
    assert actual.filled.where("median_fill IS NULL OR mean_fill IS NULL OR random_fill IS NULL").count() == 0
    assert {r.method for r in actual.report.collect()} == {"median", "mean", "random"}
    perceived = jobs.run_perceived_screen_time_profile(spark, d)
    table = perceived.table.collect()
    assert sum(r.n for r in table) == n_valid
    assert sum(r.expected for r in table) == pytest.approx(n_valid)
    assert perceived.report.count() == 1


def test_t_tests_give_null_instead_of_failing(spark):
    only_b = spark.createDataFrame([(1.0, False), (2.0, False), (4.0, False)], "v double, a boolean")
    r = tests.t_test_groups(only_b, "v", "a").first()
    assert (r.n_a, r.t, r.p) == (0, None, None)
    flat = spark.createDataFrame([(2.0, True), (2.0, True), (2.0, False), (2.0, False)], "v double, a boolean")
    assert tests.t_test_groups(flat, "v", "a").first().t is None
    empty = spark.createDataFrame([(None,)], "v double")
    r = tests.t_test_against_moments(empty, "v").first()
    assert (r.n_b, r.t, r.p) == (0, None, None)


def test_perception_report_compares_both_screen_times(spark, tmp_path):
    rows = [(1, 2.0, 1.0), (2, 3.0, 3.0), (3, 4.0, 2.0), (4, 20.0, 12.0), (5, -1.0, 9.0), (6, 3.0, None)]
    schema = "person_id long, actual_average_screen_time double, perceived_average_screen_time double"
    people = spark.createDataFrame(rows, schema).selectExpr("*", "cast(null as string) uuid")
    people.write.parquet(str(tmp_path / "individuals.parquet"))
    got = {r.segment: r for r in screen_time_jobs.screen_time_perception_report(spark, str(tmp_path)).collect()}
    assert {s: r.n for s, r in got.items()} == {"all": 4, "intense": 1, "other": 3}
    assert got["all"].mean_gap == pytest.approx(-2.75)
    assert got["all"].t == pytest.approx(-2.75 / (3.593976442141304 / 2))
    assert got["all"].dof == 3 and 0.2 < got["all"].p < 0.25
    assert got["other"].correlation == pytest.approx(0.5)
    assert got["intense"].t is None and got["intense"].p is None and got["intense"].correlation is None
