"""Streaming jobs resume from their checkpoint without counting any row twice."""

import datetime as dt
import os

from quarry.operators import text as text_ops
from quarry.sources.schemas import SENSOR_MINUTES, WIKI_LINES
from quarry.streaming import jobs
from support import data_dir, normalise

# Made-up corpus lines for the test.
BATCHES = [
    ["the cat sat", "the  dog ", ""],
    ["The Cat ran", "a b a"],
    ["dog dog dog", "the end"],
]


def test_bigram_and_word_counts_over_three_arrivals(spark, scratch):
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    word_loc = jobs.StreamLocations(src, os.path.join(scratch, "w-out"), os.path.join(scratch, "w-ck"))
    pair_loc = jobs.StreamLocations(src, os.path.join(scratch, "b-out"), os.path.join(scratch, "b-ck"))
    for n, texts in enumerate(BATCHES):
        rows = [(n * 100 + i, f"f{n}", i, t) for i, t in enumerate(texts)]
        spark.createDataFrame(rows, WIKI_LINES).coalesce(1).write.mode("append").parquet(src)
        jobs.run_word_counts(spark, word_loc)
        jobs.run_bigram_counts(spark, pair_loc)
    jobs.run_word_counts(spark, word_loc)  # nothing new: totals must not move
    everything = spark.read.parquet(src)
    assert normalise(jobs.read_word_counts(spark, word_loc.output_dir).collect()) == normalise(
        text_ops.word_counts(everything).collect()
    )
    got = jobs.read_bigram_model(spark, pair_loc.output_dir)
    assert normalise(got.collect()) == normalise(text_ops.bigram_model(everything).collect())


def test_sensor_landing_and_gaps_exactly_once(spark, scratch):
    src = os.path.join(scratch, "sensor")
    t0 = dt.datetime(2026, 3, 2, 8, 0)

    def reading(rid, uuid, minute, battery, lat, late_days=0):
        ts = t0 + dt.timedelta(minutes=minute)
        return (rid, uuid, ts, battery, "discharging", lat, 1.0, "active", ts + dt.timedelta(days=late_days, seconds=5))

    first = [reading(1, "u1", 0, 0.1, None), reading(2, "u1", 1, 0.15, float("nan")), reading(3, "u2", 0, 0.1, 4.0)]
    # Reading 2 is delivered again, and reading 4 arrives days after it was taken.
    second = [first[1], reading(4, "u2", 2, 0.5, None, late_days=3), reading(5, "u3", 3, None, None)]
    loc_land = jobs.StreamLocations(src, os.path.join(scratch, "land"), os.path.join(scratch, "land-ck"))
    loc_gaps = jobs.StreamLocations(src, os.path.join(scratch, "gaps"), os.path.join(scratch, "gaps-ck"))
    for rows in (first, second):
        spark.createDataFrame(rows, SENSOR_MINUTES).coalesce(1).write.mode("append").parquet(src)
        jobs.run_sensor_dedup(spark, loc_land)
        jobs.run_low_battery_gaps(spark, loc_gaps)
    landed = jobs.read_landed_readings(spark, loc_land.output_dir)
    assert sorted(r.reading_id for r in landed.collect()) == [1, 2, 3, 4, 5]
    gaps = {r.uuid: r.low_battery_minutes for r in jobs.read_low_battery_gaps(spark, loc_gaps.output_dir).collect()}
    assert gaps == {"u1": 2}
    # A later low-battery reading with a location takes u1 out; u3 enters.
    third = [reading(6, "u1", 5, 0.05, 7.5), reading(7, "u3", 6, 0.1, None)]
    spark.createDataFrame(third, SENSOR_MINUTES).coalesce(1).write.mode("append").parquet(src)
    jobs.run_low_battery_gaps(spark, loc_gaps)
    gaps = {r.uuid: r.low_battery_minutes for r in jobs.read_low_battery_gaps(spark, loc_gaps.output_dir).collect()}
    assert gaps == {"u3": 1}


def test_readings_out_of_arrival_order_all_land(spark, scratch):
    table = os.path.join(scratch, "sensor_minutes.parquet")
    stored = spark.read.schema(SENSOR_MINUTES).parquet(os.path.join(data_dir("odd"), "sensor_minutes.parquet"))
    rows = stored.limit(4000).toPandas()
    for part in range(4):  # newest deliveries first
        some = rows.sort_values("received_at", ascending=False).iloc[part::4] if part else rows.nlargest(900, "received_at")
        spark.createDataFrame(some, SENSOR_MINUTES).coalesce(1).write.mode("append").parquet(table)
    loc = jobs.StreamLocations(table, os.path.join(scratch, "land"), os.path.join(scratch, "ck"))
    jobs.run_sensor_dedup(spark, loc, max_files=1)
    landed = [r.reading_id for r in jobs.read_landed_readings(spark, loc.output_dir).select("reading_id").collect()]
    want = {r.reading_id for r in spark.read.parquet(table).select("reading_id").distinct().collect()}
    assert len(landed) == len(want) and set(landed) == want
    assert jobs.streaming_sensor_dedup(spark, scratch).count() == len(want)
