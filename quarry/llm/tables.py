"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.session import materialize


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or if ``df`` has a column of that name, the same with underscores in front."""
    while wanted.lower() in (c.lower() for c in df.columns):
        wanted = f"_{wanted}"
    return wanted


#: Most rows of the filter that ``split_by_key`` sends to every task, 8 bytes each.
FILTER_ROWS = 1 << 21


def split_by_key(wide: DataFrame, narrow: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``wide`` whose ``key`` may occur in ``narrow``, and those where it cannot.

    Joining only the first part spares long texts a shuffle when few of them have a partner.
    Keys are told apart by a hash with ``FILTER_ROWS`` values, which bounds what is
    broadcast; with many more keys than that, most rows land in the first part.
    """
    name = free_name(wide, "slot")
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS)).alias(name)
    taken = F.broadcast(narrow.select(slot).distinct())
    marked = wide.withColumn(name, slot)
    return tuple(marked.join(taken, name, how).drop(name) for how in ("left_semi", "left_anti"))


def drop_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``; rows with a null id stay."""
    gone = materialize(gone.select("doc_id").distinct(), "dropped-ids")
    some, others = split_by_key(docs, gone, "doc_id")
    return others.unionByName(some.join(gone, "doc_id", "left_anti"))


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch: int = 500) -> DataFrame:
    """Run ``rows`` over each partition's rows as tuples, moved in Arrow batches.

    ``rows`` gets an iterator over the whole partition, so it can load a model once; what
    it yields is sent on every ``batch`` rows.
    """
    struct = StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def incoming() -> Iterator[tuple]:
            for b in batches:
                for start in range(0, len(b), batch):
                    yield from zip(*(c.to_pylist() for c in b.slice(start, batch).columns), strict=True)

        out: list[tuple] = []
        for row in rows(incoming()):
            out.append(row)
            if len(out) == batch:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    return df.mapInArrow(run, struct)
