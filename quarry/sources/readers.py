"""Readers: tables with declared schemas, text lines, CSV and JSON files, positional files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.schemas import TABLES
from quarry.sources.text_files import read_csv_records, read_positional_lines

FORMATS = ("csv", "json", "parquet")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` (default: the cluster's parallelism) when its
    scan yields fewer, so CPU-heavy per-row work (regular expressions, tokenising) uses
    every core. A scan that already has enough splits is returned unchanged: on large
    inputs this adds no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``text``; lines are kept exactly, without the newline."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def columns_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name in any case and any order and cast to its types.

    Values that do not fit the type, and columns that ``df`` lacks, are NULL.
    """
    own = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (df[f"`{own[f.name.lower()]}`"].try_cast(f.dataType) if f.name.lower() in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False, multi_line: bool = False
) -> DataFrame:
    """CSV with a header row. Without a schema every column is text unless ``infer``.

    Set ``multi_line`` where quoted fields hold line breaks; such files are still read in parallel.
    """
    if multi_line:
        raw = read_csv_records(spark, path)
        return raw if schema is None else columns_by_name(raw, schema)
    reader = spark.read.option("header", True).option("escape", '"')
    raw = reader.option("inferSchema", infer and schema is None).csv(path)
    return raw if schema is None else columns_by_name(raw, schema)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One JSON object per line; a trailing comma after each object is accepted."""
    raw = spark.read.json(path)
    return raw if schema is None else columns_by_name(raw, schema)


def read_any(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``path`` as ``fmt`` (csv, json or parquet, any case). Unknown formats raise."""
    kind = (fmt or "").strip().lower()
    if kind == "csv":
        return read_csv(spark, path, schema)
    if kind == "json":
        return read_json(spark, path, schema)
    if kind == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}; expected one of {', '.join(FORMATS)}")


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Headerless one-column CSV of names: ``(business_id, name)``, the id being the 0-based line."""
    lines = read_positional_lines(spark, path)
    return lines.select(
        F.col("line_no").alias("business_id"),
        F.from_csv("text", "name string", {"escape": '"'}).getField("name").alias("name"),
    )


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Headerless dense numeric CSV to sparse ``(user_id, business_id, rating)``; zeros dropped.

    The user id is the 0-based line number and the business id the 0-based column.
    """
    lines = read_positional_lines(spark, path)
    cells = lines.select(
        F.col("line_no").alias("user_id"),
        F.posexplode(F.split("text", ",")).alias("business_id", "cell"),
    )
    return cells.select(
        "user_id",
        F.col("business_id").cast("long").alias("business_id"),
        F.trim("cell").cast("double").alias("rating"),
    ).where(F.col("rating") != 0)
