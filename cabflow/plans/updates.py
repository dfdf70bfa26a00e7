"""Keeping the stored trips current: adding a month of files, and removing repeated rows.

The trip store is partitioned by service, year of pickup and source file. A
month that is published, or published again, then replaces its own folders only:
no other file is read or written again, and an update that was cut short is
mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import quality
from cabflow.operators.canonical import to_canonical, union_services
from cabflow.plans.canonical_sql import CLEAN_TRIPS_SQL
from cabflow.plans.inputs import canonical_all, raw_service
from cabflow.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA, SERVICE_NAMES, SERVICES
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_partitioned

STORE_PARTITIONS = ("service", "year", "source_file")


def _of_month(month: str):
    return F.col("source_file").contains(f"_tripdata_{month}")


def trip_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored trips; no rows before the first are stored."""
    spark.createDataFrame([], CANONICAL_SCHEMA).write.mode("append").partitionBy(*STORE_PARTITIONS).parquet(path)
    return spark.read.schema(CANONICAL_SCHEMA).parquet(path).select(*CANONICAL_COLUMNS)


def _per_year(trips: DataFrame, name: str) -> DataFrame:
    return trips.groupBy("service", "year").agg(F.count(F.lit(1)).alias(name))


def store_trips(canonical: DataFrame, path: str, dynamic: bool) -> None:
    """Cleans trips into the store and their files into its cleaning report.

    With ``dynamic`` only the folders of files that have rows, and the report of their months, are replaced, else everything.
    """
    write_partitioned(quality.clean_trips(canonical), path, by=STORE_PARTITIONS, dynamic=dynamic)
    month = F.regexp_extract("source_file", r"_(\d{4}-\d{2})", 1)
    write_partitioned(quality.cleaning_report(canonical).withColumn("month", month), path + "_report", by=("month",), dynamic=dynamic)


def update_month(spark: SparkSession, root: str, month: str, path: str) -> DataFrame:
    """Adds the files named for ``month`` (``yyyy-MM``) to the trip store, or replaces their earlier rows.

    Returns one row per service and year in the store afterwards, with
    ``rows_before, rows_added, rows_after, rewritten``.
    """
    year = int(month[:4])
    services = [s for s in SERVICE_NAMES if SERVICES[s].ingest_years[0] <= year <= SERVICES[s].ingest_years[1]]
    store = trip_store(spark, path)
    # counted now, as the store is about to change; one row per service and year
    before = spark.createDataFrame(_per_year(store, "rows_before").collect(), "service string, year int, rows_before long")
    held = store.where(_of_month(month)).select(*STORE_PARTITIONS).distinct().collect()
    added = []
    if services:
        new = union_services([to_canonical(raw_service(spark, root, s, (year, year)).rows.where(_of_month(month)), s)
                              for s in services])
        store_trips(new, path, dynamic=True)
        added = quality.clean_trips(new).groupBy(*STORE_PARTITIONS).agg(F.count(F.lit(1)).alias("n")).collect()
        for service, year, name in {tuple(r) for r in held} - {tuple(r)[:3] for r in added}:
            # the file was published again and has no rows there any more
            folder = f"{path}/service={service}/year={year}/source_file={name}"
            spark.createDataFrame([], CANONICAL_SCHEMA).drop(*STORE_PARTITIONS).write.mode("overwrite").parquet(folder)
    added = (spark.createDataFrame(added, "service string, year int, source_file string, n long")
             .groupBy("service", "year").agg(F.sum("n").alias("rows_added")))
    after = _per_year(trip_store(spark, path), "rows_after")
    found = after.join(before, ["service", "year"], "left").join(added, ["service", "year"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select("service", "year", count("rows_before"), count("rows_added"), "rows_after",
                        (F.coalesce("rows_added", F.lit(0)) > 0).alias("rewritten"))


def ingest_monthly_update(spark: SparkSession, root: str, month: str = "2024-01", out: str | None = None) -> DataFrame:
    """Stores all trips but those of one month's files, then adds that month as an update."""
    out = out or dataset_path(spark, root, "trip_store")
    others = canonical_all(spark, root, ingest_years=True).where(F.col("source_file").isNull() | ~_of_month(month))
    store_trips(others, out, dynamic=False)
    return update_month(spark, root, month, out)


INGEST_MONTHLY_UPDATE_SQL = f"""
SELECT service, year, count(*) FILTER (NOT new) AS rows_before, count(*) FILTER (new) AS rows_added,
       count(*) AS rows_after, bool_or(new) AS rewritten
FROM (SELECT service, year, coalesce(contains(source_file, '_tripdata_2024-01'), false) AS new FROM ({CLEAN_TRIPS_SQL}))
GROUP BY service, year
"""


# ---- repeated rows -------------------------------------------------------------------

def distinct_trips(raw: DataFrame, service: str) -> DataFrame:
    """One canonical row, with its number of ``copies``, per distinct raw row of a service.

    Rows are copies if all their source columns agree; NULL equals NULL, NaN
    equals NaN and 0.0 equals -0.0.
    """
    columns = [F.col(f"`{c}`") for c in raw.columns]
    return to_canonical(raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), service, copies="_copies")


def deduplicate_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores every distinct trip of the four services once, with how often it occurred.

    The surplus copies per service and source file are stored beside them.
    """
    out = out or dataset_path(spark, root, "distinct_trips")
    trips = union_services([distinct_trips(raw_service(spark, root, s).rows, s) for s in SERVICE_NAMES])
    write_partitioned(trips, out, by=("service", "year"), dynamic=False)
    stored = spark.read.schema(trips.schema).parquet(out).select(*trips.columns)
    surplus = stored.groupBy("service", "source_file").agg(F.sum(F.col("copies") - 1).alias("surplus_copies"))
    write_partitioned(surplus.where("surplus_copies > 0"), out + "_surplus", by=(), dynamic=False)
    return stored
