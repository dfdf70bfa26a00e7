"""Ingest jobs: canonical mapping, quality profile, cleaning and storage.

``canonical_trips`` maps the four raw tables onto one schema;
``ingest_clean_trips`` keeps the configured file years, drops rows that
break a cleaning rule and stores the kept trips partitioned by service and
year; ``yellow_preprocess`` is the yellow-only variant that zero-fills
numeric gaps instead of cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import to_timestamp_ntz, to_whole_int
from cabflow.operators import quality, reports
from cabflow.operators.canonical import ensure_columns, fill_numeric_nulls, filter_years, lowercase_columns
from cabflow.operators.topk import head_sample
from cabflow.plans.canonical_sql import (
    CANONICAL_TRIPS_SQL, CLEAN_TRIPS_SQL, JUDGED_TRIPS_SQL, YELLOW_PREPROCESSED_SQL,
)
from cabflow.plans.inputs import canonical_all, raw_service, skipped_files
from cabflow.schema import CANONICAL_COLUMNS, SERVICE_NAMES, YELLOW_PREPROCESSED_SCHEMA
from cabflow.session import dataset_path
from cabflow.sources.sinks import ROWS_PER_ROW_GROUP, write_csv, write_partitioned

YELLOW_PREPROCESS_YEARS = (2016, 2025)


def canonical_trips(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the four services on the canonical schema, uncleaned."""
    return canonical_all(spark, root)


def clean_trips(spark: SparkSession, root: str, services=SERVICE_NAMES) -> DataFrame:
    """Canonical trips from each service's ingest years that break no cleaning rule (lazy)."""
    return quality.clean_trips(canonical_all(spark, root, services, ingest_years=True))


def ingest_clean_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans the ingest years of every service and stores them by service and year.

    Writes ``clean_trips`` (Parquet partitioned by service and year; a
    re-run replaces the whole table, so years that the input lost go), the per-file
    ``cleaning_report`` and the list of skipped files; returns the stored
    trips.
    """
    report_path = out + "_report" if out else dataset_path(spark, root, "cleaning_report")
    out = out or dataset_path(spark, root, "clean_trips")
    canonical = canonical_all(spark, root, ingest_years=True)
    write_partitioned(quality.clean_trips(canonical), out, by=("service", "year"), dynamic=False)
    write_partitioned(quality.cleaning_report(canonical), report_path, by=(), dynamic=False)
    write_partitioned(skipped_files(spark, root, ingest_years=True),
                      report_path + "_skipped_files", by=(), dynamic=False)
    return stored_clean_trips(spark, out)


def stored_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """Reads the stored clean trips back in canonical column order."""
    return spark.read.parquet(path).select(*CANONICAL_COLUMNS)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and dropped by cleaning per (service, source_file)."""
    return quality.cleaning_report(canonical_all(spark, root, ingest_years=True))


def trip_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip with its duration and the thirteen profiling flags."""
    flagged = quality.profile_flags(canonical_all(spark, root))
    return flagged.select("service", "source_file", "pickup_datetime", "dropoff_datetime",
                          "pulocationid", "dolocationid", "year", "duration_seconds",
                          *quality.FLAG_NAMES)


def quality_summary_frame(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_summary(quality.profile_flags(canonical_all(spark, root)))


def quality_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag counts per (service, year), also written as one CSV folder per service."""
    summary = quality_summary_frame(spark, root).cache()
    out = out or dataset_path(spark, root, "quality_summary")
    write_csv(summary, out, single_file=False, partition_by=("service",))
    return summary


def quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flag shares of each (service, year)'s trips."""
    return quality.quality_rates(quality_summary_frame(spark, root))


def top_quality_issues(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k flags with the highest mean yearly rate per service."""
    return quality.top_quality_issues(quality_rates(spark, root), k)


def clean_trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips per service, pickup year and month: the cleaned monthly volume."""
    return reports.trips_per_month(clean_trips(spark, root))


def first_trips_by_time(spark: SparkSession, root: str, service: str = "yellow",
                        n: int = 1000) -> DataFrame:
    """The earliest n clean trips of a service, ordered by every canonical column."""
    trips = clean_trips(spark, root, services=(service,))
    order = [F.col(c).asc_nulls_last() for c in
             ["pickup_datetime"] + [c for c in CANONICAL_COLUMNS if c != "pickup_datetime"]]
    return head_sample(trips, n, order)


def preprocess_yellow(raw: DataFrame, years: tuple[int, int] = YELLOW_PREPROCESS_YEARS) -> DataFrame:
    """Yellow-only preprocessing of raw rows (lazy).

    Lower-cases names, zero-fills numeric NULL and NaN, turns vendor, zone
    and payment ids into integers, and keeps pickups of ``years``.
    """
    df = ensure_columns(lowercase_columns(raw), YELLOW_PREPROCESSED_SCHEMA)
    df = df.select(*[f.name for f in YELLOW_PREPROCESSED_SCHEMA.fields if f.name != "year"])
    df = df.withColumns({
        "tpep_pickup_datetime": to_timestamp_ntz(df, "tpep_pickup_datetime"),
        "tpep_dropoff_datetime": to_timestamp_ntz(df, "tpep_dropoff_datetime"),
    })
    df = fill_numeric_nulls(df, 0)
    casts = {}
    for f in YELLOW_PREPROCESSED_SCHEMA.fields:
        if f.name == "year":
            continue
        if f.name in ("vendorid", "pulocationid", "dolocationid", "payment_type"):
            casts[f.name] = F.coalesce(to_whole_int(df, f.name), F.col(f.name).try_cast("int"))
        elif df.schema[f.name].dataType != f.dataType:
            casts[f.name] = F.col(f.name).try_cast(f.dataType)
    df = df.withColumns(casts)
    df = df.withColumn("year", F.year("tpep_pickup_datetime"))
    df = filter_years(df, *years)
    return df.select(*[f.name for f in YELLOW_PREPROCESSED_SCHEMA.fields])


def yellow_preprocessed(spark: SparkSession, root: str,
                        years: tuple[int, int] = YELLOW_PREPROCESS_YEARS) -> DataFrame:
    """Preprocessed yellow trips, computed from the raw files (lazy)."""
    scan = raw_service(spark, root, "yellow", years)
    return preprocess_yellow(scan.rows, years)


def yellow_preprocess(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Preprocesses yellow files of 2016-2025 and stores them by year.

    Row groups hold at most 100,000 rows. A re-run replaces the
    whole table. Returns the stored table.
    """
    out = out or dataset_path(spark, root, "yellow_preprocessed")
    write_partitioned(yellow_preprocessed(spark, root), out, by=("year",),
                      rows_per_group=ROWS_PER_ROW_GROUP, dynamic=False)
    return stored_yellow(spark, out)


def stored_yellow(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[f.name for f in YELLOW_PREPROCESSED_SCHEMA.fields])



# Reference SQL (DuckDB) of the ingest jobs, over the raw tables.
CANONICAL_SQL = CANONICAL_TRIPS_SQL

INGEST_CLEAN_TRIPS_SQL = CLEAN_TRIPS_SQL

CLEANING_REPORT_SQL = f"""
SELECT service, source_file, count(*) AS rows_read, count(*) FILTER (WHERE kept) AS rows_kept,
       count(*) - count(*) FILTER (WHERE kept) AS rows_dropped
FROM ({JUDGED_TRIPS_SQL}) GROUP BY service, source_file
"""

TRIP_QUALITY_FLAGS_SQL = f"""
WITH c AS (
  SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS duration_seconds,
         CASE service WHEN 'yellow' THEN 2012 WHEN 'green' THEN 2014 WHEN 'fhv' THEN 2015 ELSE 2019 END AS start_year
  FROM ({CANONICAL_TRIPS_SQL}))
SELECT service, source_file, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, year,
       duration_seconds,
       coalesce(year < start_year OR year > 2025, false) AS invalid_year,
       coalesce(pickup_datetime = dropoff_datetime, false) AS same_pickup_dropoff,
       coalesce(dropoff_datetime < pickup_datetime, false) AS dropoff_before_pickup,
       coalesce(trip_distance = 0, false) AS zero_distance,
       coalesce(fare_amount < 0, false) AS negative_fare,
       pickup_datetime IS NULL AS missing_pickup,
       dropoff_datetime IS NULL AS missing_dropoff,
       coalesce(duration_seconds > 86400, false) AS long_trip_duration,
       coalesce(duration_seconds <= 0, false) AS zero_trip_duration,
       passenger_count IS NULL AS missing_passenger_count,
       coalesce(passenger_count > 6, false) AS extreme_passenger_count,
       coalesce(tip_amount < 0, false) AS negative_tip,
       coalesce(pulocationid = dolocationid, false) AS pickup_eq_dropoff_location
FROM c
"""

_FLAG_LIST = ", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in quality.FLAG_NAMES)

QUALITY_SUMMARY_SQL = f"""
SELECT service, year, count(*) AS trips, {_FLAG_LIST}
FROM ({TRIP_QUALITY_FLAGS_SQL})
WHERE year IS NOT NULL AND (service = 'yellow' OR year BETWEEN
      CASE service WHEN 'green' THEN 2014 WHEN 'fhv' THEN 2015 ELSE 2019 END AND 2025)
GROUP BY service, year
"""

_RATE_LIST = ", ".join(f"{f} / trips AS {f}_rate" for f in quality.FLAG_NAMES)

QUALITY_RATES_SQL = f"SELECT service, year, {_RATE_LIST} FROM ({QUALITY_SUMMARY_SQL})"

_UNPIVOT = " UNION ALL ".join(
    f"SELECT service, '{f}' AS issue, {f}_rate AS rate FROM r" for f in quality.FLAG_NAMES)

TOP_QUALITY_ISSUES_SQL = f"""
WITH r AS ({QUALITY_RATES_SQL}), l AS ({_UNPIVOT}),
m AS (SELECT service, issue, avg(rate) AS mean_rate FROM l GROUP BY ALL)
SELECT service, rank, issue, mean_rate FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY mean_rate DESC, issue) AS INTEGER) AS rank
  FROM m) WHERE rank <= 5
"""

FIRST_TRIPS_BY_TIME_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pickup_datetime NULLS LAST, service NULLS LAST,
              dropoff_datetime NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST,
              passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST,
              tip_amount NULLS LAST, total_amount NULLS LAST, hvfhs_license_num NULLS LAST,
              source_file NULLS LAST, year NULLS LAST) AS INTEGER) AS position, *
  FROM ({CLEAN_TRIPS_SQL}) WHERE service = 'yellow')
WHERE position <= 1000
"""

YELLOW_PREPROCESS_SQL = YELLOW_PREPROCESSED_SQL

CLEAN_TRIPS_PER_MONTH_SQL = f"""
SELECT service, year, CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS trip_count
FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL
"""
