"""Screen-time jobs over the ``individuals`` table: missing-value profiles, quartiles,
skewness, histograms, outliers, imputation and tests of significance.

A screen time is missing when it is -1, NaN or NULL. Every job first turns all three
spellings into NULL, so the statistics below only ever see valid values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import adjusted_skewness, pooled_t, student_t_two_sided_p
from quarry.functions.values import missing_spelling, valid_or_null
from quarry.operators import hypothesis as tests
from quarry.operators import impute as imp
from quarry.operators import profile as prof
from quarry.operators.hypothesis import attach_row
from quarry.sources import read_table

ACTUAL = "actual_average_screen_time"
PERCEIVED = "perceived_average_screen_time"
FEATURES = {"actual": ACTUAL, "perceived": PERCEIVED}

POPULATION_MEAN = 3.85
POPULATION_SD = 1.25
POPULATION_N = 400
SEED = 42


def individuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table with ``actual`` and ``perceived`` holding only valid values."""
    df = read_table(spark, tables_dir, "individuals")
    return df.withColumns({"actual": valid_or_null(ACTUAL), "perceived": valid_or_null(PERCEIVED)})


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = individuals(spark, tables_dir)
    return df.select("person_id", "actual", "perceived").unpivot(["person_id"], ["actual", "perceived"], "feature", "value")


def screen_time_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person and feature with a missing value, and how it is spelled."""
    df = read_table(spark, tables_dir, "individuals")
    long = prof.to_long(df, ["person_id"], FEATURES, value="raw")
    return long.select("person_id", "feature", missing_spelling("raw").alias("spelling")).where(
        F.col("spelling").isNotNull()
    )


def complete_screen_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose actual and perceived screen times are both valid, values unchanged."""
    df = individuals(spark, tables_dir)
    return df.where(F.col("actual").isNotNull() & F.col("perceived").isNotNull()).select(
        "person_id", "uuid", ACTUAL, PERCEIVED
    )


def screen_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, median, mean, range and sample sd of each feature's valid values."""
    return prof.summary_stats(_long(spark, tables_dir))


def screen_time_iqr_fences(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Exact quartiles, IQR and outlier fences of each feature."""
    f = prof.iqr_fences(_long(spark, tables_dir), k=k)
    return f.select("feature", "q1", "q3", "iqr", "lower_fence", "upper_fence")


def screen_time_iqr_fences_approx(
    spark: SparkSession, tables_dir: str, k: float = 1.5, accuracy: int = 10000
) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error at most ``n / accuracy``),
    for populations too large for exact quantiles; ``n_valid`` stays exact."""
    f = prof.iqr_fences(_long(spark, tables_dir), k=k, approx_accuracy=accuracy)
    return f.select(F.col("feature"), F.col("n").alias("n_valid"), "q1", "q3", "iqr", "lower_fence", "upper_fence")


def screen_time_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-adjusted skewness and its direction per feature."""
    return prof.skewness(_long(spark, tables_dir))


def screen_time_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts of each feature's valid values, empty bins included."""
    return prof.equal_width_histogram(_long(spark, tables_dir), bins=bins)


def screen_time_iqr_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """People and features whose valid value lies strictly outside the IQR fences."""
    return prof.iqr_outliers(_long(spark, tables_dir), k=k).select("person_id", "feature", "value")


def _with_threshold(df: DataFrame, k: float) -> DataFrame:
    return attach_row(df, prof.mean_plus_sd_threshold(df, "actual", k))


def intense_users(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """People whose valid actual time is at least ``k`` sample sds above the mean."""
    df = _with_threshold(individuals(spark, tables_dir), k)
    return df.where(F.col("actual") >= F.col("threshold")).select("person_id", ACTUAL, "threshold")


def _flags(spark: SparkSession, tables_dir: str, k: float) -> DataFrame:
    """People with a valid actual time, flagged for missing perceived time and intensity."""
    df = _with_threshold(individuals(spark, tables_dir), k).where(F.col("actual").isNotNull())
    return df.select(
        "person_id",
        "actual",
        F.col("perceived").isNull().alias("perceived_missing"),
        (F.col("actual") >= F.col("threshold")).alias("intense"),
        "threshold",
    )


def missing_vs_intense_table(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Counts of missing perceived time against intense use, zero cells included."""
    return prof.contingency_table(_flags(spark, tables_dir, k), "perceived_missing", "intense")


def missing_vs_intense_expected(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """The missing-perceived by intense-use table with the counts expected under
    independence, the input of the chi-square test."""
    table = prof.contingency_table(_flags(spark, tables_dir, k), "perceived_missing", "intense")
    return tests.expected_counts(table, "perceived_missing", "intense")


def _fill(spark: SparkSession, tables_dir: str, method: str, seed: int) -> DataFrame:
    df = individuals(spark, tables_dir)
    return imp.impute(df, "actual", method, seed=seed).select("person_id", ACTUAL, "filled")


def screen_time_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing actual times filled with the median of the valid values."""
    return _fill(spark, tables_dir, "median", SEED)


def screen_time_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing actual times filled with the mean of the valid values."""
    return _fill(spark, tables_dir, "mean", SEED)


def screen_time_random_fill(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Missing actual times filled with one seeded uniform draw between min and max."""
    return _fill(spark, tables_dir, "random", seed)


def t_test_missing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual time of people who skipped the perceived question (a) against the rest (b)."""
    df = individuals(spark, tables_dir).where(F.col("actual").isNotNull())
    return tests.t_test_groups(df.withColumn("a", F.col("perceived").isNull()), "actual", "a")


def t_test_vs_population(
    spark: SparkSession,
    tables_dir: str,
    mean: float = POPULATION_MEAN,
    sd: float = POPULATION_SD,
    n: int = POPULATION_N,
) -> DataFrame:
    """Valid actual times against a reference population given by its moments."""
    return tests.t_test_against_moments(individuals(spark, tables_dir), "actual", mean, sd, n)


def _filled_long(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """``(person_id, series, value)`` for the three filled versions of actual time."""
    filled = imp.impute_all(individuals(spark, tables_dir), "actual", seed)
    return filled.select(
        "person_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("series"), F.col(f"{m}_fill").alias("value")) for m in imp.METHODS])
        ).alias("s"),
    ).select("person_id", "s.series", "s.value")


def actual_screen_time_report(
    spark: SparkSession,
    tables_dir: str,
    seed: int = SEED,
    mean: float = POPULATION_MEAN,
    sd: float = POPULATION_SD,
    n: int = POPULATION_N,
) -> DataFrame:
    """Per fill method: the fill value, and the filled column's size, mean, skewness and
    t-test against the reference population."""
    df = individuals(spark, tables_dir)
    fills = imp.fill_values(df, "actual", seed)
    fill_rows = fills.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("fill_value")) for m in imp.METHODS])).alias("f")
    ).select("f.method", "f.fill_value")
    long = _filled_long(spark, tables_dir, seed).withColumnRenamed("series", "method")
    moments = long.groupBy("method").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
        F.skewness("value").alias("g1"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    t = pooled_t(F.lit(float(n)), F.lit(float(mean)), F.lit(float(sd) ** 2), F.col("n"), F.col("mean"), F.col("var"))
    dof = (F.lit(n) + F.col("n") - 2).cast("long")
    # One row per fill method.
    out = moments.join(F.broadcast(fill_rows), "method").select(
        "method",
        "fill_value",
        "n",
        "mean",
        adjusted_skewness(F.col("n"), F.col("g1"), F.col("lo"), F.col("hi")).alias("skewness"),
        t.alias("t"),
        dof.alias("dof"),
    )
    return out.withColumn("p", student_t_two_sided_p(F.col("t"), F.col("dof").cast("double")))


def perceived_screen_time_report(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """One row: perceived-time profile (valid count, IQR outliers, skewness) and the
    chi-square test of "perceived missing" against "intense user"."""
    long = _long(spark, tables_dir).where(F.col("feature") == "perceived")
    outliers = prof.iqr_outliers(long).agg(F.count(F.lit(1)).alias("perceived_outliers"))
    skew = prof.skewness(long).select(
        F.col("n").alias("perceived_valid"), F.col("skewness").alias("perceived_skewness"), "direction"
    )
    flags = _flags(spark, tables_dir, k)
    intense = flags.agg(
        F.first("threshold").alias("intense_threshold"), F.count_if("intense").alias("intense_users")
    )
    chi = tests.chi_square_test(prof.contingency_table(flags, "perceived_missing", "intense"), "perceived_missing", "intense")
    one = attach_row(attach_row(attach_row(skew, outliers), intense), chi)
    return one.select(
        "perceived_valid",
        "perceived_outliers",
        "perceived_skewness",
        "direction",
        "intense_threshold",
        "intense_users",
        "chi_square",
        "dof",
        "p",
    )


def screen_time_perception_report(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Perceived against actual screen time of people with both, for everyone (``all``), for
    intense users and for the others, with a paired t-test of no difference.

    All three segments come from one aggregation, so a segment without people keeps its row.
    """
    df = _with_threshold(individuals(spark, tables_dir), k).where("actual is not null and perceived is not null")
    df = df.withColumns({"gap": F.col("perceived") - F.col("actual"), "intense": F.coalesce(F.col("actual") >= F.col("threshold"), F.lit(False))})

    def described(segment: str, chosen: Column) -> Column:
        a, p, gap = (F.when(chosen, F.col(c)) for c in ("actual", "perceived", "gap"))
        n = F.count(gap)
        varied = lambda c: F.min(c) < F.max(c)
        t = F.when(varied(gap), F.avg(gap) / (F.stddev_samp(gap) / F.sqrt(n)))
        correlation = F.when(varied(a) & varied(p), F.corr(a, p))
        dof = F.when(t.isNotNull(), n - 1)
        columns = {"n": n, "mean_actual": F.avg(a), "mean_perceived": F.avg(p), "mean_gap": F.avg(gap), "correlation": correlation, "t": t, "dof": dof}
        return F.struct(F.lit(segment).alias("segment"), *[c.alias(name) for name, c in columns.items()])

    segments = [described("all", F.lit(True)), described("intense", F.col("intense")), described("other", ~F.col("intense"))]
    rows = df.agg(F.array(*segments).alias("s")).select(F.inline("s"))
    return rows.withColumn("p", F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("dof").cast("double"))))


def filled_screen_time_histograms(spark: SparkSession, tables_dir: str, seed: int = SEED, bins: int = 30) -> DataFrame:
    """Histograms of the valid actual times and of the three filled columns."""
    valid = individuals(spark, tables_dir).select("person_id", F.lit("valid").alias("series"), F.col("actual").alias("value"))
    long = valid.unionByName(_filled_long(spark, tables_dir, seed))
    return prof.equal_width_histogram(long, group="series", bins=bins)


@dataclass
class ActualScreenTimeProfile:
    """Everything the actual-screen-time job reports, as lazy DataFrames."""

    missing_rows: DataFrame
    histogram: DataFrame
    outlier_count: DataFrame
    skewness: DataFrame
    filled: DataFrame
    report: DataFrame


def run_actual_screen_time_profile(spark: SparkSession, tables_dir: str, seed: int = SEED) -> ActualScreenTimeProfile:
    """The actual-screen-time job: ids of missing rows, a histogram of valid values, the
    IQR outlier count, skewness and direction, the three filled columns beside the
    original, and the per-method report with its t-tests."""
    long = _long(spark, tables_dir).where(F.col("feature") == "actual")
    filled = imp.impute_all(individuals(spark, tables_dir), "actual", seed).select(
        "person_id", ACTUAL, "median_fill", "mean_fill", "random_fill"
    )
    return ActualScreenTimeProfile(
        missing_rows=screen_time_missing_rows(spark, tables_dir).where(F.col("feature") == "actual"),
        histogram=prof.equal_width_histogram(long),
        outlier_count=prof.iqr_outliers(long).groupBy("feature").agg(F.count(F.lit(1)).alias("outliers")),
        skewness=prof.skewness(long),
        filled=filled,
        report=actual_screen_time_report(spark, tables_dir, seed),
    )


@dataclass
class PerceivedScreenTimeProfile:
    """Everything the perceived-screen-time job reports, as lazy DataFrames."""

    histogram: DataFrame
    table: DataFrame
    report: DataFrame


def run_perceived_screen_time_profile(spark: SparkSession, tables_dir: str, k: float = 1.0) -> PerceivedScreenTimeProfile:
    """The perceived-screen-time job: a histogram of valid values, the contingency table
    of missingness against intense use with expected counts, and the one-row report."""
    long = _long(spark, tables_dir).where(F.col("feature") == "perceived")
    return PerceivedScreenTimeProfile(
        histogram=prof.equal_width_histogram(long),
        table=missing_vs_intense_expected(spark, tables_dir, k),
        report=perceived_screen_time_report(spark, tables_dir, k),
    )
