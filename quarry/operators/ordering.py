"""Running totals over a whole table in a given order, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.session import materialize


def add_partition_starts(df: DataFrame, part: str, within: str, totals: DataFrame, out: str) -> DataFrame:
    """Turn totals counted within each partition into totals over the whole table.

    ``part`` numbers the partitions in order, ``within`` is the sum over the rows before a
    row in its partition, and ``totals`` has each ``part`` with its ``_total``. Only these
    totals, one for each partition, are summed up in a single task and sent to all others, so
    the rows themselves stay where they are.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return df.join(F.broadcast(starts), part).withColumn(out, F.col("_start") + F.col(within)).drop("_start", part, within)


def running_totals(df: DataFrame, order: list[str | Column], value: str, out: str = "before") -> DataFrame:
    """Add ``out``: the sum of the non-null long ``value`` over all rows that come before.

    Rows are range-partitioned by ``order``, so a frequent key spreads over tasks as soon
    as ``order`` has a further column that tells its rows apart. Rows equal in all of
    ``order`` follow each other in some order. An empty table stays empty.
    """
    schema = StructType([*df.schema.fields, StructField("_part", LongType()), StructField("_within", LongType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = pc.add(pc.cumulative_sum(batch.column(value).cast(pa.int64())), total)
            within = pc.subtract(sums, batch.column(value).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(batch), pa.int64()), within],
                names=[*batch.schema.names, "_part", "_within"],
            )
            total = sums[-1].as_py() if len(batch) else total

    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    counted = materialize(ordered.mapInArrow(add_up, schema), "running-totals")
    totals = counted.groupBy("_part").agg(F.sum(value).alias("_total"))
    return add_partition_starts(counted, "_part", "_within", totals, out)
