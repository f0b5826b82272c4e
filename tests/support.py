"""Helpers shared by the tests: table folders and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "wiki_lines",
    "nhis_persons",
    "brfss_weights",
    "individuals",
    "sensor_minutes",
    "books",
    "businesses",
    "user_business",
    "test_user_business",
]


def data_dir(name: str) -> str:
    """A folder of input tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    """Rows as a multiset, floats rounded so that last-bit differences do not matter."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, reference_rows, digits: int = 6) -> None:
    """The two row collections are equal as multisets after rounding floats."""
    a, b = normalise(spark_rows, digits), normalise(reference_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only in reference: {only_b}"
        )
