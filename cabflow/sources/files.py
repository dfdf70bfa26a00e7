"""Validated and drift-tolerant scans of monthly Parquet files.

Monthly trip files differ in column case, in which columns exist and in
whether an integer column was written as bigint or double. Spark's schema
merge fails on such drift, and ignoring corrupt files would silently drop
valid files, so the scan works in three steps:

1. list the candidate files (metadata only) and pick them by the year in
   their name;
2. check every new footer in a distributed ``mapInPandas`` task, setting aside
   empty and unreadable files; what was found is remembered while a file keeps
   its size and time of change;
3. read each group of files that share a footer schema on its own, cast the
   groups to one reconciled schema and union them by name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import SOURCE_FILE_PATTERN
from cabflow.sources.catalog import filesystem
from cabflow.session import ship_package

FOOTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("schema", T.StringType()),
    T.StructField("detail", T.StringType()),
])


# Path, size and time of the last change in nanoseconds.
DataFile = tuple[str, int, int]


def list_parquet_files(path: str, suffix: str = ".parquet") -> list[DataFile]:
    """All data files under ``path`` (a file or a folder), with sizes and times of change.

    Zero-byte files are listed too, so that they can be reported as empty.
    Hidden and bookkeeping files (``_`` or ``.`` prefixes) are skipped.
    """
    fs, inner, prefix = filesystem(path)
    info = fs.get_file_info(inner)
    if info.type == pafs.FileType.File:
        return [(prefix + inner, info.size, info.mtime_ns or 0)]
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    out = []
    for item in fs.get_file_info(pafs.FileSelector(inner, recursive=True)):
        name = item.base_name
        if item.type != pafs.FileType.File or name.startswith(("_", ".")):
            continue
        if any(part.startswith(("_", ".")) for part in item.path[len(inner):].split("/")[:-1]):
            continue
        if suffix and not name.endswith(suffix) and "=" not in item.path:
            continue
        out.append((prefix + item.path, item.size, item.mtime_ns or 0))
    return sorted(out)


def file_name_year(path: str) -> int | None:
    """Year in a monthly file name such as ``yellow_tripdata_2020-03.parquet``."""
    m = re.search(SOURCE_FILE_PATTERN, path.rsplit("/", 1)[-1])
    return int(m.group(2)) if m else None


def _footer_status(path: str, size: int) -> tuple:
    """(path, size, status, rows, schema, detail) of one file."""
    import pyarrow.parquet as pq

    if size == 0:
        return (path, size, "empty", 0, None, "zero-byte file")
    try:
        fs, inner, _ = filesystem(path)
        with fs.open_input_file(inner) as fh:
            meta = pq.read_metadata(fh)
        schema = meta.schema.to_arrow_schema()
        text = "|".join(f"{f.name}:{f.type}" for f in schema)
        status = "ok" if meta.num_rows > 0 else "empty"
        return (path, size, status, meta.num_rows, text, None if status == "ok" else "no rows")
    except Exception as exc:  # an unreadable footer is reported, not raised
        return (path, size, "unreadable", None, None, str(exc))


def _check_footers(batches):
    for pdf in batches:
        rows = [_footer_status(p, int(s)) for p, s in zip(pdf["path"], pdf["size"])]
        out = pd.DataFrame(rows, columns=["path", "size", "status", "rows", "schema", "detail"])
        yield out.astype({"rows": "Int64"})


#: Footers read by this process: a small row for each file.
_known_footers: dict[DataFile, tuple] = {}


def read_footers(spark: SparkSession, files: list[DataFile]) -> list[tuple]:
    """One row per file as in ``FOOTER_SCHEMA``: ``ok``, ``empty`` or ``unreadable``, and its schema.

    Footers that are not known yet are read on the executors, in one job.
    """
    new = [f for f in files if f not in _known_footers]
    if new:
        ship_package(spark)
        slices = max(1, min(len(new), spark.sparkContext.defaultParallelism * 4))
        listing = spark.createDataFrame([f[:2] for f in new], "path string, size long").repartition(slices)
        found = {row["path"]: tuple(row) for row in listing.mapInPandas(_check_footers, FOOTER_SCHEMA).collect()}
        _known_footers.update({f: found[f[0]] for f in new})
    return [_known_footers[f] for f in files]


@dataclass
class ValidatedScan:
    """Rows of all readable files, and the files set aside."""

    rows: DataFrame
    skipped: DataFrame
    files_read: int


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


def reconcile_types(types: list[T.DataType]) -> T.DataType:
    """One type that holds every drifting variant of a column."""
    if all(isinstance(t, _INTEGRAL) for t in types):
        return T.LongType()
    if all(isinstance(t, _INTEGRAL + _FRACTIONAL) for t in types):
        return T.DoubleType()
    if all(isinstance(t, _TIMES) for t in types):
        return T.TimestampNTZType()
    if all(isinstance(t, T.BooleanType) for t in types):
        return T.BooleanType()
    if all(type(t) is type(types[0]) for t in types):
        return types[0]
    return T.StringType()


def _normalise(df: DataFrame, lower: bool) -> DataFrame:
    """Lower-case names (if asked) and make sure ``source_file`` is present."""
    if "source_file" not in [c.lower() for c in df.columns]:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    if lower:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df


def scan_drifting(spark: SparkSession, groups: list[list[str]], lower: bool = True) -> DataFrame:
    """Reads groups of files with differing schemas as one table.

    Each group shares one footer schema. Column names are matched without
    regard to case; a column that is bigint in one group and double in
    another becomes double; a column absent from a group is NULL there.
    """
    frames = [_normalise(spark.read.parquet(*paths), lower) for paths in groups]
    if not frames:
        raise ValueError("no files to read")
    key = (lambda c: c.lower()) if not lower else (lambda c: c)
    seen: dict[str, list[T.DataType]] = {}
    order: list[str] = []
    for frame in frames:
        for field in frame.schema.fields:
            k = key(field.name)
            if k not in seen:
                seen[k] = []
                order.append(k)
            seen[k].append(field.dataType)
    target = {k: reconcile_types(v) for k, v in seen.items()}
    cast_frames = []
    for frame in frames:
        cols = []
        for field in frame.schema.fields:
            k = key(field.name)
            c = F.col(f"`{field.name}`")
            if field.dataType != target[k]:
                c = c.try_cast(target[k]) if isinstance(field.dataType, T.StringType) else c.cast(target[k])
            cols.append(c.alias(k if lower else field.name))
        cast_frames.append(frame.select(*cols))
    out = cast_frames[0]
    for frame in cast_frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def files_of_years(path: str, years: tuple[int, int] | None = None) -> list[DataFile]:
    """Data files under ``path``, without those whose name carries a year outside ``years``."""
    files = list_parquet_files(path)
    if years is None:
        return files
    return [f for f in files if (year := file_name_year(f[0])) is None or years[0] <= year <= years[1]]


def scan_valid_parquet(spark: SparkSession, path: str, years: tuple[int, int] | None = None,
                       lower: bool = False) -> ValidatedScan:
    """Reads every readable Parquet file under ``path``.

    Files whose name carries a year outside ``years`` are not opened. Empty
    and unreadable files are set aside in ``skipped``; if no file is
    readable the scan fails. A table whose readable files hold no rows has
    none. Files are grouped by footer schema and read with :func:`scan_drifting`.
    """
    footers = read_footers(spark, files_of_years(path, years))
    skipped = [(path, size, status, detail) for path, size, status, _, _, detail in footers if status != "ok"]
    readable = [f for f in footers if f[2] == "ok"] or [f for f in footers if f[4] is not None]
    if not readable:
        raise FileNotFoundError(f"no readable Parquet file under {path}")
    groups: dict[str, list[str]] = {}
    for name, *_, schema, _ in sorted(readable, key=lambda f: (f[4], f[0])):
        groups.setdefault(schema, []).append(name)
    return ValidatedScan(rows=scan_drifting(spark, list(groups.values()), lower=lower),
                         skipped=spark.createDataFrame(skipped, "path string, size long, status string, detail string"),
                         files_read=len(readable))


def scan_parquet(spark: SparkSession, paths, columns=None, years: tuple[int, int] | None = None,
                 base_path: str | None = None) -> DataFrame:
    """Reads Parquet files, globs or ``year=`` folders with a column and year subset.

    On a ``year=`` partitioned folder the year filter prunes partitions
    before any file is opened; column selection reaches the Parquet reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.parquet(*paths)
    if years is not None:
        df = df.where(F.col("year").between(years[0], years[1]))
    return df.select(*columns) if columns else df


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             skip_bad: bool = True, date_format: str | None = None) -> DataFrame:
    """Header CSV, plain or gzip-compressed, with an explicit or inferred schema.

    With ``skip_bad`` malformed lines are dropped instead of failing the read.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
                   .option("mode", "DROPMALFORMED" if skip_bad else "FAILFAST"))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
