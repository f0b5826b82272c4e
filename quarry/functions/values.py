"""Value cleaning: numbers written as text, and the several spellings of "missing"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent. Anything else ("n/a", "1d", "$19.99", "inf") is not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

SENTINEL = -1.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming spaces, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_grouped_decimal(text: Column | str) -> Column:
    """Like :func:`parse_decimal`, after removing every comma (thousands separators)."""
    return parse_decimal(F.regexp_replace(_col(text), ",", ""))


def valid_or_null(value: Column | str, sentinel: float | None = SENTINEL) -> Column:
    """The value, or NULL when it is NULL, NaN or equal to ``sentinel``."""
    v = _col(value)
    missing = v.isNull() | F.isnan(v)
    if sentinel is not None:
        missing = missing | (v == F.lit(sentinel))
    return F.when(~missing, v)


def missing_spelling(value: Column | str, sentinel: float = SENTINEL) -> Column:
    """How a missing value is written: 'null', 'nan' or 'sentinel'; NULL when valid."""
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == F.lit(sentinel), F.lit("sentinel"))
    )


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    v = _col(value)
    return F.when(~F.isnan(v), v)
