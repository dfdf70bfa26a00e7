"""Market-share jobs over the clean trips of yellow, green and high-volume services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import market
from cabflow.plans import ingest
from cabflow.plans.canonical_sql import CLEAN_TRIPS_SQL
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_parquet

SHARE_SERVICES = ("yellow", "green", "fhvhv")


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per service and licence (lazy)."""
    return market.daily_service_trips(ingest.clean_trips(spark, root, SHARE_SERVICES))


def daily_service_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily trips per service and licence, stored as a Parquet table."""
    out = out or dataset_path(spark, root, "daily_service_trips")
    write_parquet(daily_counts(spark, root), out)
    return spark.read.parquet(out).select("pickup_date", "service_type", "hvfhs_license_num", "trips")


def operator_daily_pivot(spark: SparkSession, root: str) -> DataFrame:
    return market.operator_pivot(daily_counts(spark, root))


def daily_market_share(spark: SparkSession, root: str) -> DataFrame:
    return market.daily_market_share(operator_daily_pivot(spark, root))


def monthly_market_share(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_market_share(operator_daily_pivot(spark, root))


def yearly_operator_volume(spark: SparkSession, root: str) -> DataFrame:
    return market.yearly_operator_volume(operator_daily_pivot(spark, root))


def app_share_timeline(spark: SparkSession, root: str) -> DataFrame:
    return market.share_timeline(daily_market_share(spark, root))


# Reference SQL (DuckDB) of the market-share jobs.
DAILY_SERVICE_TRIPS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service AS service_type,
       CASE WHEN service = 'fhvhv' THEN coalesce(hvfhs_license_num, '') ELSE '' END AS hvfhs_license_num,
       count(*) AS trips
FROM ({CLEAN_TRIPS_SQL}) WHERE service IN ('yellow', 'green', 'fhvhv') GROUP BY ALL
"""

OPERATOR_DAILY_PIVOT_SQL = f"""
SELECT pickup_date,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'yellow'), 0) AS BIGINT) AS yellow,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'green'), 0) AS BIGINT) AS green,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'fhvhv' AND hvfhs_license_num = 'HV0002'), 0) AS BIGINT) AS Juno,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'fhvhv' AND hvfhs_license_num = 'HV0003'), 0) AS BIGINT) AS Uber,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'fhvhv' AND hvfhs_license_num = 'HV0004'), 0) AS BIGINT) AS Via,
  CAST(coalesce(sum(trips) FILTER (WHERE service_type = 'fhvhv' AND hvfhs_license_num = 'HV0005'), 0) AS BIGINT) AS Lyft
FROM ({DAILY_SERVICE_TRIPS_SQL}) GROUP BY pickup_date
"""

DAILY_MARKET_SHARE_SQL = f"""
WITH p AS ({OPERATOR_DAILY_PIVOT_SQL}),
t AS (SELECT *, Juno + Uber + Via + Lyft AS fhvhv_total, yellow + green + Juno + Uber + Via + Lyft AS total FROM p)
SELECT pickup_date, fhvhv_total, total,
       CASE WHEN total > 0 THEN yellow / total END AS yellow_share,
       CASE WHEN total > 0 THEN green / total END AS green_share,
       CASE WHEN total > 0 THEN Juno / total END AS Juno_share,
       CASE WHEN total > 0 THEN Uber / total END AS Uber_share,
       CASE WHEN total > 0 THEN Via / total END AS Via_share,
       CASE WHEN total > 0 THEN Lyft / total END AS Lyft_share,
       CASE WHEN total > 0 THEN fhvhv_total / total END AS fhvhv_total_share
FROM t
"""

MONTHLY_MARKET_SHARE_SQL = f"""
WITH p AS ({OPERATOR_DAILY_PIVOT_SQL}),
m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month,
             CAST(sum(yellow) AS BIGINT) AS yellow, CAST(sum(green) AS BIGINT) AS green,
             CAST(sum(Juno) AS BIGINT) AS Juno, CAST(sum(Uber) AS BIGINT) AS Uber,
             CAST(sum(Via) AS BIGINT) AS Via, CAST(sum(Lyft) AS BIGINT) AS Lyft
      FROM p GROUP BY 1),
t AS (SELECT *, yellow + green + Juno + Uber + Via + Lyft AS total FROM m)
SELECT month, yellow, green, Juno, Uber, Via, Lyft, total,
       CASE WHEN total > 0 THEN yellow / total END AS yellow_share,
       CASE WHEN total > 0 THEN green / total END AS green_share,
       CASE WHEN total > 0 THEN Juno / total END AS Juno_share,
       CASE WHEN total > 0 THEN Uber / total END AS Uber_share,
       CASE WHEN total > 0 THEN Via / total END AS Via_share,
       CASE WHEN total > 0 THEN Lyft / total END AS Lyft_share
FROM t
"""

YEARLY_OPERATOR_VOLUME_SQL = f"""
WITH p AS ({OPERATOR_DAILY_PIVOT_SQL}),
y AS (SELECT CAST(year(pickup_date) AS INTEGER) AS year, sum(yellow) AS yellow, sum(green) AS green,
             sum(Juno) AS Juno, sum(Uber) AS Uber, sum(Via) AS Via, sum(Lyft) AS Lyft FROM p GROUP BY 1)
SELECT year, 'yellow' AS operator, CAST(yellow AS BIGINT) AS trips FROM y
UNION ALL SELECT year, 'green', CAST(green AS BIGINT) FROM y
UNION ALL SELECT year, 'Juno', CAST(Juno AS BIGINT) FROM y
UNION ALL SELECT year, 'Uber', CAST(Uber AS BIGINT) FROM y
UNION ALL SELECT year, 'Via', CAST(Via AS BIGINT) FROM y
UNION ALL SELECT year, 'Lyft', CAST(Lyft AS BIGINT) FROM y
"""

APP_SHARE_TIMELINE_SQL = f"""
SELECT pickup_date, fhvhv_total_share,
       pickup_date BETWEEN DATE '2020-03-15' AND DATE '2021-06-15' AS in_event_window
FROM ({DAILY_MARKET_SHARE_SQL}) WHERE pickup_date >= DATE '2017-01-01'
"""
