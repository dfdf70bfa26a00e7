"""Mapping raw service tables onto the canonical trip schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.columns import (
    NUMERIC_TYPES, to_double, to_timestamp_ntz, to_whole_int,
)
from cabflow.schema import CANONICAL_COLUMNS, SERVICES, SOURCE_FILE_PATTERN, ServiceSpec


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def resolve(df: DataFrame, name: str | None) -> str | None:
    """The actual column matching ``name`` without regard to case, or None."""
    if name is None:
        return None
    wanted = name.lower()
    for c in df.columns:
        if c.lower() == wanted:
            return c
    return None


def ensure_columns(df: DataFrame, schema: T.StructType, default=None) -> DataFrame:
    """Adds each absent column of ``schema`` as ``default`` cast to its type."""
    present = {c.lower() for c in df.columns}
    missing = {f.name: F.lit(default).cast(f.dataType)
               for f in schema.fields if f.name.lower() not in present}
    return df.withColumns(missing) if missing else df


def fill_numeric_nulls(df: DataFrame, value: float = 0) -> DataFrame:
    """Every numeric NULL or NaN becomes ``value``; other columns keep their NULLs."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(value).cast(field.dataType)).otherwise(c)
        elif isinstance(field.dataType, NUMERIC_TYPES):
            c = F.coalesce(c, F.lit(value).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops rows with a NULL in any of ``cols``."""
    return df.na.drop(subset=list(cols))


def filter_years(df: DataFrame, lo: int, hi: int, col: str = "year") -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi]; on a ``year=`` folder this prunes partitions."""
    return df.where(F.col(col).between(lo, hi))


def source_file_year(col: Column | None = None) -> Column:
    """Year in a monthly source file name, NULL if the name has none."""
    c = F.col("source_file") if col is None else col
    return F.regexp_extract(c, SOURCE_FILE_PATTERN, 2).try_cast("int")


def select_source_years(df: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Rows from source files whose name year lies in ``years`` (inclusive)."""
    y = source_file_year(F.col(resolve(df, "source_file") or "source_file"))
    return df.where(y.between(years[0], years[1]))


def to_canonical(df: DataFrame, service: str | ServiceSpec, **also: str) -> DataFrame:
    """Maps a raw table of one service onto the canonical trip schema.

    Names match without regard to case. Zone ids and passenger counts keep
    only whole values (``79.0`` becomes 79; NaN and fractions become NULL);
    NaN in any double becomes NULL; a fact the service does not record is
    NULL; ``year`` is the pickup's calendar year. ``also`` names columns to
    keep beside the canonical ones, as ``new_name="column"``.
    """
    spec = SERVICES[service] if isinstance(service, str) else service

    def ts(name):
        actual = resolve(df, name)
        return to_timestamp_ntz(df, actual) if actual else F.lit(None).cast("timestamp_ntz")

    def whole(name):
        actual = resolve(df, name)
        return to_whole_int(df, actual) if actual else F.lit(None).cast("int")

    def dbl(name):
        actual = resolve(df, name)
        return to_double(df, actual) if actual else F.lit(None).cast("double")

    def text(name):
        actual = resolve(df, name)
        return F.col(actual).cast("string") if actual else F.lit(None).cast("string")

    pickup = ts(spec.pickup)
    out = df.select(
        F.lit(spec.name).alias("service"),
        pickup.alias("pickup_datetime"),
        ts(spec.dropoff).alias("dropoff_datetime"),
        whole("pulocationid").alias("pulocationid"),
        whole("dolocationid").alias("dolocationid"),
        whole(spec.passengers).alias("passenger_count"),
        dbl(spec.distance).alias("trip_distance"),
        dbl(spec.fare).alias("fare_amount"),
        dbl(spec.tip).alias("tip_amount"),
        dbl(spec.total).alias("total_amount"),
        text(spec.license).alias("hvfhs_license_num"),
        text("source_file").alias("source_file"),
        F.year(pickup).alias("year"),
        *[F.col(column).alias(name) for name, column in also.items()],
    )
    return out.select(*CANONICAL_COLUMNS, *also)


def union_services(frames: Mapping[str, DataFrame] | Iterable[DataFrame],
                   tag: str | None = None) -> DataFrame:
    """Bag union by column name; absent columns are NULL.

    With a mapping and ``tag``, each frame's key is added as column ``tag``.
    """
    items = list(frames.items()) if isinstance(frames, Mapping) else [(None, f) for f in frames]
    out = None
    for key, frame in items:
        if tag is not None and key is not None:
            frame = frame.withColumn(tag, F.lit(key))
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to union")
    return out


def to_long(df: DataFrame, ids: list[str], values: list[str],
            name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Wide to long: one row per id row and value column."""
    return df.unpivot(ids, values, name_col, value_col)
