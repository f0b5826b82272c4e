"""Sensor jobs over per-minute phone readings (``sensor_minutes``): location gaps while
the battery is low, per-user missingness profiles, and latitude gap filling.

Readings delivered twice share ``reading_id`` and are identical; every job counts a
reading once. A latitude is missing when NULL or NaN; a reading is low-battery when
``battery_level < 0.20`` (NULL battery is not low).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.values import nan_to_null
from quarry.operators.series import fill_errors, fill_gaps, next_valid, time_segment
from quarry.sources import read_table

LOW_BATTERY = 0.20
SEGMENT_SECONDS = 3600


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor table with its declared schema."""
    return read_table(spark, tables_dir, "sensor_minutes")


def low_battery_location_gaps(spark: SparkSession, tables_dir: str, threshold: float = LOW_BATTERY) -> DataFrame:
    """Users with at least one low-battery reading and a missing latitude in all of them,
    with the number of those readings.

    The battery filter reaches the Parquet scan. Deduplication is a grouping by
    ``(uuid, reading_id)``; the per-user counts are then a second, partially aggregated
    grouping, so one very active user never lands whole on one task.
    """
    low = readings(spark, tables_dir).where(F.col("battery_level") < threshold)
    once = low.groupBy("uuid", "reading_id").agg(
        F.max(nan_to_null("raw_latitude").isNotNull()).alias("has_fix")
    )
    per_user = once.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("low_battery_minutes"), F.count_if("has_fix").alias("with_fix")
    )
    return per_user.where(F.col("with_fix") == 0).select("uuid", "low_battery_minutes")


def sensor_missing_profile(spark: SparkSession, tables_dir: str, threshold: float = LOW_BATTERY) -> DataFrame:
    """Per user: distinct readings, readings without a location, low-battery readings,
    low-battery readings without a location, and the first and last ``ts``."""
    df = readings(spark, tables_dir).select("uuid", "reading_id", "ts", "battery_level", "raw_latitude")
    once = df.dropDuplicates(["uuid", "reading_id"])
    missing = nan_to_null("raw_latitude").isNull()
    low = F.coalesce(F.col("battery_level") < threshold, F.lit(False))
    return once.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(missing).alias("missing_latitude"),
        F.count_if(low).alias("low_battery"),
        F.count_if(low & missing).alias("low_battery_missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def location_fill_comparison(
    spark: SparkSession, tables_dir: str, uuid: str | None = None, segment_seconds: int = SEGMENT_SECONDS
) -> DataFrame:
    """Every reading's latitude next to its forward, backward and linear fills within its
    user's series ordered by ``(ts, reading_id)``; optionally for one user only.

    Series are cut into ``segment_seconds`` periods so a user with a huge share of the
    readings is still spread over many tasks.
    """
    df = readings(spark, tables_dir).select("uuid", "reading_id", "ts", "raw_latitude")
    if uuid is not None:
        df = df.where(F.col("uuid") == uuid)
    df = df.withColumn("raw_latitude", nan_to_null("raw_latitude"))
    filled = fill_gaps(
        df,
        key="uuid",
        order=["ts", "reading_id"],
        value="raw_latitude",
        segment=time_segment("ts", segment_seconds),
        dedup_on="reading_id",
    )
    return filled.select("uuid", "reading_id", "ts", "raw_latitude", "forward_fill", "backward_fill", "linear_fill")


def _one_fill(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    df = location_fill_comparison(spark, tables_dir)
    return df.select("uuid", "reading_id", "ts", "raw_latitude", F.col(column).alias("filled"))


def latitude_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last known latitude carried forward over missing readings."""
    return _one_fill(spark, tables_dir, "forward_fill")


def latitude_backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's next known latitude carried backward over missing readings."""
    return _one_fill(spark, tables_dir, "backward_fill")


def latitude_linear_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's missing latitudes interpolated linearly by reading position."""
    return _one_fill(spark, tables_dir, "linear_fill")


def location_outage_report(
    spark: SparkSession, tables_dir: str, threshold: float = LOW_BATTERY, segment_seconds: int = SEGMENT_SECONDS
) -> DataFrame:
    """Every run of consecutive readings of a user without a location: first and last time,
    number of readings, how many on low battery, and when the location came back.

    Each missing reading is labelled with the next reading that has a location, found in
    segments like the fills that repair latitudes. One grouping of the missing readings by that
    label then describes the outages.
    """
    df = readings(spark, tables_dir).select("uuid", "reading_id", "ts", "battery_level", "raw_latitude")
    found = nan_to_null("raw_latitude").isNotNull()
    df = df.withColumn("fix", F.when(found, F.struct("reading_id", "ts"))).drop("raw_latitude")
    segment = time_segment("ts", segment_seconds)
    labelled = next_valid(df, key="uuid", order=["ts", "reading_id"], value="fix", segment=segment, dedup_on="reading_id")
    runs = labelled.where(F.col("fix").isNull()).groupBy("uuid", F.col("next_valid").alias("ended_by")).agg(
        F.min(F.struct("ts", "reading_id")).alias("first"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("battery_level") < threshold).alias("low_battery"),
    )
    return runs.select(
        "uuid", F.col("first.reading_id").alias("first_reading_id"), F.col("first.ts").alias("start_ts"), "end_ts", "readings", "low_battery", F.col("ended_by.ts").alias("resumed_ts")
    )


def location_fill_accuracy(
    spark: SparkSession, tables_dir: str, gaps: tuple[int, ...] = (1, 10, 60), segment_seconds: int = SEGMENT_SECONDS
) -> DataFrame:
    """Errors of the three latitude fills when known latitudes are hidden, for short and long gaps."""
    df = readings(spark, tables_dir).select("uuid", "reading_id", "ts", nan_to_null("raw_latitude").alias("latitude"))
    return fill_errors(
        df, "uuid", ["ts", "reading_id"], "latitude", list(gaps), segment=time_segment("ts", segment_seconds), dedup_on="reading_id"
    )
