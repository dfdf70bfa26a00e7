"""Storage jobs: partition footprint, format round trips and named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import ingest
from cabflow.schema import CANONICAL_SCHEMA, SERVICE_NAMES
from cabflow.session import dataset_path
from cabflow.sources.sinks import FORMATS, file_sizes, read_format, register_table, write_format


def footprint(spark: SparkSession, path: str) -> DataFrame:
    """Files and bytes per (service, year) partition of a stored trip table."""
    files = file_sizes(spark, path, "*.parquet")
    parts = files.select(
        F.regexp_extract("path", r"/service=([^/]+)/", 1).alias("service"),
        F.regexp_extract("path", r"/year=([^/]+)/", 1).alias("year"), "length")
    return (parts.where(F.col("service") != "")
                 .groupBy("service", F.col("year").try_cast("int").alias("year"))
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
                 .withColumn("gib", F.col("bytes") / F.lit(float(2 ** 30))))


def partition_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and GiB of each (service, year) partition written by the clean ingest."""
    out = dataset_path(spark, root, "clean_trips")
    ingest.ingest_clean_trips(spark, root, out=out)
    return footprint(spark, out).select("service", "year", "files", "bytes", "gib")


def format_round_trip(spark: SparkSession, root: str, service: str = "green", year: int = 2024,
                      formats=FORMATS, out: str | None = None) -> DataFrame:
    """Writes one year of clean trips in several formats, reads each back, reports rows and bytes.

    Fails if a format does not give back the written rows as a multiset.
    """
    out = out or dataset_path(spark, root, "format_round_trip")
    trips = ingest.clean_trips(spark, root, services=(service,)).where(F.col("year") == year)
    trips = trips.cache()
    written = trips.count()
    rows = []
    for fmt in formats:
        path = f"{out}/{fmt}"
        write_format(trips, path, fmt)
        back = read_format(spark, path, fmt, CANONICAL_SCHEMA).select(*trips.columns)
        read = back.count()
        if back.exceptAll(trips).limit(1).count() or trips.exceptAll(back).limit(1).count():
            raise AssertionError(f"{fmt} did not round-trip the rows")
        size = file_sizes(spark, path).where(~F.col("path").rlike(r"/[._][^/]*$")).agg(
            F.sum("length")).first()[0] or 0
        rows.append((fmt, written, read, int(size)))
    trips.unpersist()
    return spark.createDataFrame(rows, "format string, rows_written bigint, rows_read bigint, bytes bigint")


def register_trip_tables(spark: SparkSession, root: str, drop: bool = False) -> DataFrame:
    """Registers the stored clean tables and the preprocessed yellow table under SQL names.

    ``<service>_trips_clean`` for each service and ``yellow_trips_preprocessed``;
    registering again replaces the earlier table. With ``drop`` the names are
    removed instead. Returns each name with its row count from SQL.
    """
    names = [f"{s}_trips_clean" for s in SERVICE_NAMES] + ["yellow_trips_preprocessed"]
    if drop:
        for name in names:
            register_table(spark, None, name, drop=True)
        return spark.createDataFrame([], "table_name string, rows bigint")
    clean = ingest.ingest_clean_trips(spark, root)
    for s in SERVICE_NAMES:
        register_table(spark, clean.where(F.col("service") == s), f"{s}_trips_clean")
    register_table(spark, ingest.yellow_preprocess(spark, root), "yellow_trips_preprocessed")
    counts = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(counts)
