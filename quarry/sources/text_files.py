"""Large text files read in parallel where the order of lines matters.

Spark cuts a file into splits and reads each from its first byte on. A line's number is its
place within its split plus the number of lines in all earlier splits, so numbering needs one
count for each split and no pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = ["_file", "_start"]
EARLIER = Window.unboundedPreceding, -1


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the first byte of its split, and a rising number within the split."""
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.col("_metadata.file_path").alias("_file"),
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
    )


def _number(lines: DataFrame, by_file: bool) -> DataFrame:
    """Add ``line_no``, counted from 0 in each file, or through all files in the order of their names."""
    splits = lines.groupBy(*SPLIT).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    order = Window.partitionBy("_file").orderBy("_start") if by_file else Window.orderBy(*SPLIT)
    offset = F.coalesce(F.sum("_lines").over(order.rowsBetween(*EARLIER)), F.lit(0)) - F.col("_first")
    splits = splits.select(*SPLIT, offset.alias("_offset"))
    return lines.join(splits, SPLIT).withColumn("line_no", F.col("_row") + F.col("_offset"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, text)`` of a text file or a folder of them.

    Lines are counted from 0 in each file and end at a line feed only; everything else in them
    stays as it is. Empty lines count.
    """
    return _number(_split_lines(spark, path), by_file=True).select("file_name", "line_no", "text")


def read_positional_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, text)``, counted from 0 through all files of a folder in the order of their names."""
    return _number(_split_lines(spark, path), by_file=False).select("line_no", "text")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, record)``: records of CSV files, which may hold line breaks between quotes.

    A line begins a record if an even number of quotes comes before it in its file. Quotes are
    added up within each split, and the sums of the splits tell how the next one begins. An
    unpaired quote makes the rest of its file one record, as for any CSV reader.
    """
    lines = _number(_split_lines(spark, path), by_file=True)
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    within = Window.partitionBy(*SPLIT).orderBy("line_no")
    lines = lines.withColumn("_quotes", quotes)
    lines = lines.withColumn("_before", F.coalesce(F.sum("_quotes").over(within.rowsBetween(*EARLIER)), F.lit(0)))

    # whether a line begins a record depends on the quotes in earlier splits, so keep both answers
    even = F.col("_before") % 2 == 0
    last = [F.max(F.when(begins, F.col("line_no"))).alias(f"_last{odd}") for odd, begins in enumerate((even, ~even))]
    order = Window.partitionBy("_file").orderBy("_start").rowsBetween(*EARLIER)
    splits = lines.groupBy(*SPLIT).agg(F.sum("_quotes").alias("_quotes"), *last)
    splits = splits.withColumn("_odd", F.coalesce(F.sum("_quotes").over(order), F.lit(0)) % 2)
    latest = F.when(F.col("_odd") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    splits = splits.select(*SPLIT, "_odd", F.last(latest, ignorenulls=True).over(order).alias("_open"))

    lines = lines.join(splits, SPLIT)
    begins = F.when((F.col("_before") + F.col("_odd")) % 2 == 0, F.col("line_no"))
    lines = lines.withColumn("_record", F.coalesce(F.last(begins, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)), "_open"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    records = lines.groupBy("_file", F.col("_record").alias("line_no")).agg(parts.alias("_parts"))
    return records.select("line_no", F.array_join(F.col("_parts.text"), "\n").alias("record"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line, every column as text; quoted fields may hold line breaks.

    Unlike Spark's multi-line reader, which gives a whole file to one task, this reads all
    splits of a file at once. Empty fields are NULL. All files must have the same header.
    """
    options = {"escape": '"', "multiLine": "true"}
    names = spark.read.option("header", True).option("escape", '"').option("lineSep", "\n").csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in names)
    records = _records(spark, path).where((F.col("line_no") > 0) & (F.col("record") != ""))
    return records.select(F.from_csv("record", schema, options).alias("r")).select("r.*")
