"""Profile reports of the raw (uncleaned) trips of every service.

Each report groups by ``service`` so that one scan of the four tables
answers it for all services at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import reports
from cabflow.plans.canonical_sql import CANONICAL_TRIPS_SQL
from cabflow.plans.inputs import canonical_all, canonical_service, skipped_files
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_csv

DISTANCE_SERVICES = ("yellow", "green")
FARE_SERVICES = ("yellow", "green", "fhvhv")


def trips_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Number of trip records per service, every row counted."""
    return reports.total_trips(canonical_all(spark, root))


def trips_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Trip records per service and non-null pickup year."""
    return reports.trips_per_year(canonical_all(spark, root))


def avg_distance_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean trip distance per service and year, for services that record distance."""
    return reports.mean_per_year(canonical_all(spark, root, DISTANCE_SERVICES),
                                 "trip_distance", "avg_trip_distance")


def avg_fare_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per service and year, for services that record a fare."""
    return reports.mean_per_year(canonical_all(spark, root, FARE_SERVICES),
                                 "fare_amount", "avg_fare_amount")


def trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Trip records per service, pickup year and month."""
    return reports.trips_per_month(canonical_all(spark, root))


def top_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest pickup zones of each service."""
    return reports.top_pickup_zones(canonical_all(spark, root), k)


def service_year_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of yearly trip counts for each pair of services."""
    return reports.service_correlation(reports.trips_per_year(canonical_all(spark, root)))


def top_zone_jaccard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Jaccard overlap of the services' top-k pickup zone sets."""
    return reports.top_zone_jaccard(top_pickup_zones(spark, root, k))


def hourly_fare_stats(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Rows, fares and mean fare per pickup hour of one file year of yellow trips."""
    return reports.hourly_fare_stats(canonical_service(spark, root, "yellow", (year, year)))


def profile_table(canonical: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per (service, year) in one aggregate."""
    return (canonical.where(F.col("year").isNotNull()).groupBy("service", "year")
                     .agg(F.count(F.lit(1)).alias("trip_count"),
                          F.avg("trip_distance").alias("avg_trip_distance"),
                          F.avg("fare_amount").alias("avg_fare_amount")))


def service_profile_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profiles every service and writes the per-service report CSVs.

    Written under ``out``: trips per year, trips per month, mean distance
    and fare per year and top-10 pickup zones (each a CSV folder with one
    part per service), the cross-service similarity report and the list of
    skipped source files. Returns the per-(service, year) profile.
    """
    out = out or dataset_path(spark, root, "service_profiles")
    canonical = canonical_all(spark, root)
    profile = profile_table(canonical).cache()
    monthly = reports.trips_per_month(canonical).cache()
    top = reports.top_pickup_zones(canonical, 10).cache()
    write_csv(profile.select("service", "year", "trip_count"), f"{out}/trips_per_year",
              partition_by=("service",))
    write_csv(monthly, f"{out}/trips_per_month", partition_by=("service",))
    write_csv(profile.select("service", "year", "avg_trip_distance", "avg_fare_amount"),
              f"{out}/avg_distance_fare_per_year", partition_by=("service",))
    write_csv(top, f"{out}/top10_pickup_zones", partition_by=("service",))
    corr = reports.service_correlation(profile.select("service", "year", "trip_count"))
    jac = reports.top_zone_jaccard(top)
    similarity = (corr.join(jac, ["service_a", "service_b"], "full")
                      .select("service_a", "service_b", "n_years", "r", "shared", "union_size", "jaccard"))
    write_csv(similarity, f"{out}/cross_service_similarity", single_file=True)
    write_csv(skipped_files(spark, root), f"{out}/skipped_files", single_file=True)
    return profile


# Reference SQL (DuckDB) of the profile reports, over the raw tables.
_CANON = f"({CANONICAL_TRIPS_SQL})"

TRIPS_PER_SERVICE_SQL = f"SELECT service, count(*) AS trip_count FROM {_CANON} GROUP BY service"

TRIPS_PER_YEAR_SQL = f"""
SELECT service, year, count(*) AS trip_count FROM {_CANON}
WHERE year IS NOT NULL GROUP BY service, year
"""

AVG_DISTANCE_PER_YEAR_SQL = f"""
SELECT service, year, avg(trip_distance) AS avg_trip_distance FROM {_CANON}
WHERE year IS NOT NULL AND service IN ('yellow', 'green') GROUP BY service, year
"""

AVG_FARE_PER_YEAR_SQL = f"""
SELECT service, year, avg(fare_amount) AS avg_fare_amount FROM {_CANON}
WHERE year IS NOT NULL AND service IN ('yellow', 'green', 'fhvhv') GROUP BY service, year
"""

TRIPS_PER_MONTH_SQL = f"""
SELECT service, year, CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS trip_count
FROM {_CANON} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT service, rank, pulocationid, trip_count FROM (
  SELECT service, pulocationid, trip_count,
         CAST(row_number() OVER (PARTITION BY service ORDER BY trip_count DESC, pulocationid) AS INTEGER) AS rank
  FROM (SELECT service, pulocationid, count(*) AS trip_count FROM {_CANON}
        WHERE pulocationid IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

SERVICE_YEAR_CORRELATION_SQL = f"""
WITH y AS ({TRIPS_PER_YEAR_SQL}),
s AS (SELECT DISTINCT service FROM y),
p AS (SELECT a.service AS service_a, b.service AS service_b FROM s a JOIN s b ON a.service < b.service),
j AS (SELECT a.service AS service_a, b.service AS service_b, a.trip_count AS x, b.trip_count AS y
      FROM y a JOIN y b ON a.year = b.year AND a.service < b.service),
c AS (SELECT service_a, service_b, count(*) AS n_years,
             CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
                  THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
      FROM j GROUP BY ALL)
SELECT p.service_a, p.service_b, coalesce(c.n_years, 0) AS n_years,
       CASE WHEN c.n_years >= 2 THEN c.r END AS r
FROM p LEFT JOIN c USING (service_a, service_b)
"""

TOP_ZONE_JACCARD_SQL = f"""
WITH t AS ({TOP_PICKUP_ZONES_SQL}),
s AS (SELECT DISTINCT service FROM t),
p AS (SELECT a.service AS service_a, b.service AS service_b FROM s a JOIN s b ON a.service < b.service),
i AS (SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared
      FROM t a JOIN t b ON a.pulocationid = b.pulocationid AND a.service < b.service GROUP BY ALL),
n AS (SELECT service, count(DISTINCT pulocationid) AS k FROM t GROUP BY service)
SELECT p.service_a, p.service_b, CAST(coalesce(i.shared, 0) AS INTEGER) AS shared,
       CAST(na.k + nb.k - coalesce(i.shared, 0) AS INTEGER) AS union_size,
       coalesce(i.shared, 0) / (na.k + nb.k - coalesce(i.shared, 0)) AS jaccard
FROM p LEFT JOIN i USING (service_a, service_b)
JOIN n na ON na.service = p.service_a JOIN n nb ON nb.service = p.service_b
"""

HOURLY_FARE_STATS_SQL = f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, count(fare_amount) AS fare_count,
       avg(fare_amount) AS avg_fare
FROM {_CANON}
WHERE service = 'yellow' AND pickup_datetime IS NOT NULL
  AND regexp_extract(source_file, '_tripdata_(\\d{{4}})-', 1) = '2020'
GROUP BY 1
"""

SERVICE_PROFILE_REPORTS_SQL = f"""
SELECT service, year, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       avg(fare_amount) AS avg_fare_amount
FROM {_CANON} WHERE year IS NOT NULL GROUP BY service, year
"""
