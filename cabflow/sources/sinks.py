"""Writers: partitioned Parquet, CSV extracts, named tables, format round trips."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_ROW_GROUP = 100_000


def write_partitioned(df: DataFrame, path: str, by: Iterable[str] = ("year",),
                      rows_per_group: int | None = None, max_records_per_file: int | None = None,
                      dynamic: bool = True) -> str:
    """Snappy Parquet partitioned by ``by``.

    With ``dynamic`` (the default) only the partitions present in ``df`` are
    replaced, so rewriting one year leaves the others untouched and a re-run
    replaces instead of appending. The rows are rebalanced on the partition
    columns first: each task then writes few files per partition, and
    adaptive execution splits a partition value that holds a large share of
    the rows over several tasks instead of sending it to one.
    """
    by = list(by)
    writer = (df.hint("rebalance", *by) if by else df).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer = writer.option("compression", "snappy")
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", str(rows_per_group))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """A result table as Parquet, replacing what was there."""
    return write_partitioned(df, path, by=partition_by, dynamic=bool(list(partition_by)))


def write_csv(df: DataFrame, path: str, compression: str | None = None,
              single_file: bool = False, partition_by: Iterable[str] = ()) -> str:
    """Header CSV, optionally gzip-compressed; one file only when asked."""
    out = df.coalesce(1) if single_file else df
    # partitions that an earlier call left must not be read back with these
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", "true")
    writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    if compression:
        writer = writer.option("compression", compression)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)
    return path


def register_table(spark: SparkSession, df: DataFrame, name: str, persist: bool = False,
                   drop: bool = False) -> DataFrame | None:
    """Creates or replaces the view ``name``; with ``drop`` removes it.

    A registration replaces the earlier one and never appends. With
    ``persist`` the rows are cached so that repeated SQL over the name does
    not rescan the files.
    """
    if drop:
        spark.catalog.dropTempView(name)
        return None
    if persist:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return spark.table(name)


def file_sizes(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Data files under ``path`` with their sizes, read by the cluster.

    Uses the ``binaryFile`` source without its content column, so only the
    listing is read. Partition folders (``key=value``) become columns.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                 .load(path).drop("content"))


FORMATS = ("parquet", "csv", "csv_gzip", "orc")


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "orc":
        writer.orc(path)
    elif fmt in ("csv", "csv_gzip"):
        (writer.option("header", "true")
               .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
               .option("compression", "gzip" if fmt == "csv_gzip" else "none")
               .csv(path))
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_format(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "orc":
        return spark.read.orc(path)
    return (spark.read.schema(schema).option("header", "true")
                 .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
                 .option("mode", "FAILFAST").csv(path))
