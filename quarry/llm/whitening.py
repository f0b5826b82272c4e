"""Whitening of embeddings along their leading principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spectrum import leading_eigenpairs

SCALE, OFFSET = 1024, 100_000  # fixed-point form of an entry: floor(SCALE * entry) + OFFSET
LARGEST = 2.0**31  # fixed-point entries are held within this bound, so that their sums fit a long


def _fixed_point(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that hold a finite one, and their fixed-point entries."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        vectors = entries[starts[rows, None] + np.arange(size)]
        finite = np.isfinite(vectors).all(axis=1)
        yield rows[finite], np.clip(np.floor(SCALE * vectors[finite]), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of each dimension, for each length."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for rows, x in _fixed_point(batch.column(0)):
            n, total = found.get(x.shape[1], (0, 0))
            found[x.shape[1]] = n + len(rows), total + x.sum(axis=0)
    for size, (n, total) in found.items():
        if n:
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "dim": range(size), "n": [n] * size, "total": total})


def _products(n: int, sums: np.ndarray):
    """Sums of products of centred entries, one row for each pair of dimensions."""
    upper = np.triu_indices(len(sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            for _, x in _fixed_point(batch.column(0)):
                if x.shape[1] == len(sums):
                    centred = (n * x - sums) / n
                    total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "product": total[upper]})

    return run


def _project(n: int, sums: np.ndarray, axes: np.ndarray):
    """Each vector's id, squared distance from the mean, and coordinates along ``axes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _fixed_point(batch.column(1)):
                if x.shape[1] != len(sums):
                    continue
                apart = n * x - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
                coordinates = (apart / n) @ axes
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * axes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits),
                        pa.ListArray.from_arrays(offsets, pa.array(coordinates.ravel())),
                    ],
                    names=["id", "deviation", "whitened"],
                )

    return run


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 8) -> DataFrame:
    """Coordinates of every vector along the leading components, each with variance 1.

    Entries are first turned into whole numbers (``SCALE``, ``OFFSET``), so the sums behind the
    mean are exact in whatever order tasks finish. Two passes add up the sums and the centred
    products in each partition; only numbers for each dimension and pair of dimensions reach
    the driver, where ``leading_eigenpairs`` finds the components that all rows share.

    Returns a row for each usable vector: the id column; ``n``, the number of usable vectors;
    ``deviation``, n² times the squared distance from the mean, exact, or null where a long
    can't hold it; ``whitened`` and ``explained``, for each component the coordinate and the
    component's share of the variance; ``identity_error``, the largest difference between the
    covariance of the coordinates and the identity matrix.

    Rows are left out if the vector is null or empty, holds null, NaN or an infinity, or has
    another length than most vectors (of two equally frequent lengths the larger counts).
    Repeated rows count as often as they occur. There are fewer than ``components`` coordinates
    if the vectors vary in fewer directions: none at all if they are all equal. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    only = vectors.select(F.col(vector_column).alias("vector"))
    sums = only.mapInArrow(_sums, "size long, dim long, n long, total long")
    sums = sums.groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    if sums.empty:
        rows, n, explained, error = spark.createDataFrame([], schema), 0, [], 0.0
    else:
        n, size = max(zip(sums["n"], sums["size"]))
        n, sums = int(n), sums[sums["size"] == size].sort_values("dim")["total"].to_numpy(np.int64)
        products = only.mapInArrow(_products(n, sums), "i long, j long, product double")
        products = products.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
        covariance = np.zeros((size, size))
        covariance[products["i"], products["j"]] = covariance[products["j"], products["i"]] = products["product"] / n
        values, directions = leading_eigenpairs(covariance, components)
        axes = directions / np.sqrt(values)
        explained = [float(v) for v in values / np.trace(covariance)] if len(values) else []
        error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max()) if len(values) else 0.0
        rows = vectors.select(id_column, vector_column).mapInArrow(_project(n, sums, axes), schema)
    return rows.select(
        F.col("id").alias(id_column),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
