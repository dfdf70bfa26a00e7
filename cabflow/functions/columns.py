"""Scalar column helpers.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def to_double(df: DataFrame, name: str) -> Column:
    """A column as double; text that is not a number and NaN become NULL."""
    dtype = field_type(df, name)
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        c = c.try_cast("double")
    elif not isinstance(dtype, T.DoubleType):
        c = c.cast("double")
    return nan_to_null(c)


def to_whole_int(df: DataFrame, name: str) -> Column:
    """A column as int, keeping only whole values.

    Integral types are narrowed (overflow gives NULL). Doubles and numeric
    text such as ``79.0`` become the integer they hold; NaN, fractions and
    other text become NULL.
    """
    dtype = field_type(df, name)
    c = F.col(name)
    if isinstance(dtype, INTEGRAL_TYPES):
        return c.try_cast("int")
    d = to_double(df, name)
    return F.when(d % F.lit(1.0) == F.lit(0.0), d.try_cast("int"))


def to_timestamp_ntz(df: DataFrame, name: str) -> Column:
    """A column as naive wall-clock timestamp; unreadable text is NULL."""
    dtype = field_type(df, name)
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        return c.try_cast("timestamp_ntz")
    return c.cast("timestamp_ntz")


def time_parts(ts: Column) -> dict[str, Column]:
    """Calendar parts of a timestamp: year, month, hour, day, month start, yyyy-MM."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "date": F.to_date(ts),
        "month_start": F.trunc(F.to_date(ts), "month"),
        "year_month": F.date_format(ts, "yyyy-MM"),
    }


def trip_duration(pickup: Column, dropoff: Column, unit: str = "seconds") -> Column:
    """Dropoff minus pickup as fractional seconds or minutes; NULL if either is."""
    seconds = F.timestamp_diff("MICROSECOND", pickup, dropoff) / F.lit(1_000_000.0)
    if unit == "seconds":
        return seconds
    if unit == "minutes":
        return seconds / F.lit(60.0)
    raise ValueError(f"unknown unit {unit!r}")


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bounds a value to [lo, hi]; NULL stays NULL."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def map_labels(c: Column, mapping: Mapping, default=None) -> Column:
    """Code to label through a literal map; unmapped codes give ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    out = F.try_element_at(F.create_map(*pairs), c)
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return out


def safe_ratio(a: Column, b: Column, digits: int | None = None) -> Column:
    """a / b, NULL when b is zero or NULL; optionally rounded half-even."""
    out = F.try_divide(a.cast("double"), b.cast("double"))
    if digits is not None:
        out = F.bround(out, digits)
    return out


def euclidean(a: Column, b: Column) -> Column:
    """L2 distance between two equally long double arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def nearest_index(distances: Column) -> Column:
    """0-based position of the smallest distance, the first one on ties."""
    return F.array_position(distances, F.array_min(distances)) - F.lit(1)
