"""Structured Streaming jobs: running word and bigram counts over arriving corpus lines,
exactly-once landing of sensor readings, and live low-battery location gaps.

Every job reads a folder of Parquet files as a stream with a declared schema, keeps its
progress and state in a checkpoint folder, and writes each micro-batch to its own
``batch=<id>`` folder of the output table, replacing that folder. A micro-batch replayed
after a failure or restart therefore overwrites its own earlier attempt instead of
adding to it, and the state store guarantees each input row is counted once.

Aggregating jobs write in update mode: a batch holds the new running totals of the keys
it changed, so the current table is, per key, the row of the latest batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import alpha_tokens, space_tokens, tokens_with_followers
from quarry.functions.values import nan_to_null
from quarry.operators.text import conditional_probabilities
from quarry.session import scratch_path
from quarry.sources.readers import table_path
from quarry.sources.schemas import SENSOR_MINUTES, WIKI_LINES

LOW_BATTERY = 0.20


@dataclass
class StreamLocations:
    """Where a streaming job reads, keeps its progress, and writes."""

    source_dir: str
    output_dir: str
    checkpoint_dir: str
    pattern: str = "*.parquet"


def _read_stream(spark: SparkSession, loc: StreamLocations, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", loc.pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(loc.source_dir)


def _batch_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    return write


def _run(stream: DataFrame, loc: StreamLocations, mode: str) -> None:
    """Process everything available now, then stop; resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(loc.output_dir))
        .option("checkpointLocation", loc.checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(spark: SparkSession, output_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the latest batch that changed it."""
    out = spark.read.parquet(output_dir)
    latest = out.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def run_word_counts(spark: SparkSession, loc: StreamLocations, max_files: int | None = None) -> None:
    """Update running raw-token counts with every line that has arrived."""
    lines = _read_stream(spark, loc, WIKI_LINES, max_files)
    counts = lines.select(F.explode(space_tokens("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run(counts, loc, "update")


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current ``(word, n)`` totals of a word-count output table."""
    return _latest(spark, output_dir, ["word"], ["n"])


def run_bigram_counts(spark: SparkSession, loc: StreamLocations, size: int = 100, max_files: int | None = None) -> None:
    """Update running counts of every token with its in-chunk follower (NULL at a chunk's
    end), so both pair counts and word totals follow from one stateful aggregation."""
    lines = _read_stream(spark, loc, WIKI_LINES, max_files)
    tokens = lines.select(alpha_tokens("text").alias("tokens"))
    rows = tokens.select(F.explode(tokens_with_followers(F.col("tokens"), size)).alias("t"))
    counts = rows.groupBy(F.col("t.w1").alias("w1"), F.col("t.w2").alias("w2")).agg(F.count(F.lit(1)).alias("n"))
    _run(counts, loc, "update")


def read_bigram_model(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current ``(w1, w2, n, p)`` from a bigram-count output table."""
    return conditional_probabilities(_latest(spark, output_dir, ["w1", "w2"], ["n"]))


def _unique_readings(spark: SparkSession, loc: StreamLocations, max_files: int | None) -> DataFrame:
    """Readings with repeated deliveries removed across the whole stream, in whatever order
    they arrive. The state holds every reading id seen, so nothing is ever too late."""
    return _read_stream(spark, loc, SENSOR_MINUTES, max_files).dropDuplicates(["reading_id"])


def run_sensor_dedup(spark: SparkSession, loc: StreamLocations, max_files: int | None = None) -> None:
    """Land every reading exactly once, however late it arrives."""
    _run(_unique_readings(spark, loc, max_files), loc, "append")


def read_landed_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landed readings table."""
    return spark.read.parquet(output_dir).drop("batch")


def run_low_battery_gaps(
    spark: SparkSession, loc: StreamLocations, max_files: int | None = None
) -> None:
    """Keep, per user, running counts of low-battery readings and of those with a fix."""
    readings = _unique_readings(spark, loc, max_files)
    low = readings.where(F.col("battery_level") < LOW_BATTERY)
    per_user = low.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("low_battery_minutes"),
        F.count_if(nan_to_null("raw_latitude").isNotNull()).alias("with_fix"),
    )
    _run(per_user, loc, "update")


def read_low_battery_gaps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Users whose every low-battery reading so far lacks a location."""
    state = _latest(spark, output_dir, ["uuid"], ["low_battery_minutes", "with_fix"])
    return state.where(F.col("with_fix") == 0).select("uuid", "low_battery_minutes")


def _locations(spark: SparkSession, tables_dir: str, table: str, name: str) -> StreamLocations:
    """The table as a stream, whether it is one file or a folder of part files."""
    source = table_path(tables_dir, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    is_folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return StreamLocations(
        source_dir=source if is_folder else tables_dir,
        pattern="*.parquet" if is_folder else f"{table}.parquet",
        output_dir=scratch_path(spark, f"{name}-output"),
        checkpoint_dir=scratch_path(spark, f"{name}-checkpoint"),
    )


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the corpus table through the running word count and return the totals."""
    loc = _locations(spark, tables_dir, "wiki_lines", "word-counts")
    run_word_counts(spark, loc)
    return read_word_counts(spark, loc.output_dir)


def streaming_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the corpus table through the running bigram model and return it."""
    loc = _locations(spark, tables_dir, "wiki_lines", "bigram-counts")
    run_bigram_counts(spark, loc)
    return read_bigram_model(spark, loc.output_dir)


def streaming_sensor_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sensor table into a landed table, each reading once."""
    loc = _locations(spark, tables_dir, "sensor_minutes", "sensor-landing")
    run_sensor_dedup(spark, loc)
    return read_landed_readings(spark, loc.output_dir)


def streaming_low_battery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sensor table through the live low-battery gap tracker."""
    loc = _locations(spark, tables_dir, "sensor_minutes", "low-battery")
    run_low_battery_gaps(spark, loc)
    return read_low_battery_gaps(spark, loc.output_dir)
