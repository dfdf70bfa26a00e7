"""Reports over preprocessed and augmented yellow trips.

"Preprocessed" trips are the yellow-only ingest (zero-filled, 2016-2025);
"augmented" trips add holidays, weather and POI flags. Both are computed
lazily from the raw files here, so a report is one scan, broadcast joins
against the small dimensions and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.columns import clip, safe_ratio
from cabflow.operators import reports, stats
from cabflow.plans import enrichment, ingest
from cabflow.plans.canonical_sql import YELLOW_PREPROCESSED_SQL
from cabflow.schema import POI_FLAG_COLUMNS
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_csv

PICKUP = "tpep_pickup_datetime"


def _pre(spark, root):
    return ingest.yellow_preprocessed(spark, root)


def _aug(spark, root):
    return enrichment.augmented_yellow(spark, root)


def _hw(spark, root):
    """Preprocessed yellow trips with holidays and weather.

    The augmented table has the same rows plus POI flags; reports that do
    not read the flags use this narrower plan and skip the POI joins.
    """
    return enrichment.add_holidays_weather(spark, root, _pre(spark, root), ts=PICKUP)


def trips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessed yellow trips per hour of day."""
    return reports.trips_by_hour(_pre(spark, root), PICKUP)


def hourly_trips_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Hourly profile before, during and after the pandemic, in one pass."""
    def report(df, by):
        return reports.trips_by_hour(df, PICKUP, by=by)
    return reports.compare_periods(report, _pre(spark, root), reports.PANDEMIC_PERIODS).select(
        "period", "hour", "trip_count")


def holiday_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Augmented yellow trips on holidays and other days per pandemic sample year."""
    aug = _hw(spark, root).withColumn(
        "period", reports.label_period(F.col("year"), reports.PANDEMIC_SAMPLE_YEARS, other="Other"))
    return reports.holiday_trip_counts(aug, by=("period",))


def top_holidays(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k holidays with the most yellow trips in each year."""
    return reports.top_holidays(_hw(spark, root), k)


def daily_weather_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily yellow trips with the day's mean temperature and precipitation."""
    return reports.daily_weather_demand(_hw(spark, root))


def daily_holiday_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_holiday_volume(_hw(spark, root))


def daily_rain_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_rain_volume(_hw(spark, root))


def fare_by_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Mean total charged per rate code 1-6 with the code's name."""
    return reports.fare_by_rate_code(_pre(spark, root))


def congestion_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.congestion_by_hour(_pre(spark, root), PICKUP)


def fare_temperature_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.fare_temperature_by_hour(_hw(spark, root), PICKUP)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fare, tip, tolls and surcharge sums of preprocessed yellow trips."""
    return reports.monthly_revenue(_pre(spark, root), PICKUP)


def poi_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of yellow trips starting or ending in a zone with each kind of POI."""
    return reports.poi_trip_share(_aug(spark, root), POI_FLAG_COLUMNS)


def _zone_density(spark, root, value: F.Column, total: str, per: str) -> DataFrame:
    """Per zone of the zone geometry: a sum over its pickups, its area and their ratio.

    Trips are aggregated per pickup zone before the join, so only one row
    per zone meets the zone table.
    """
    sums = (_pre(spark, root).groupBy(F.col("pulocationid").alias("location_id"))
                             .agg(F.sum(value).alias(total)))
    shapes = enrichment.zone_geometry(spark, root).select("location_id", "area_km2")
    out = shapes.join(sums, "location_id", "left").withColumn(total, F.coalesce(F.col(total), F.lit(0.0)))
    return out.select("location_id", total, "area_km2",
                      safe_ratio(F.col(total), F.col("area_km2")).alias(per))


def tip_density(spark: SparkSession, root: str) -> DataFrame:
    """Tips (capped at 500) per km² of each pickup zone."""
    tip = clip(F.col("tip_amount"), hi=reports.TIP_CAP)
    return _zone_density(spark, root, tip, "total_tip", "tip_per_km2")


def congestion_density(spark: SparkSession, root: str) -> DataFrame:
    """Congestion surcharge per km² of each pickup zone."""
    return _zone_density(spark, root, F.col("congestion_surcharge"), "total_congestion",
                         "congestion_per_km2")


DESCRIBED_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
                     "avg_temp_c", "precip_mm")


def describe_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of the numeric columns."""
    return reports.describe_columns(_hw(spark, root), DESCRIBED_COLUMNS)


WEATHER_MEASURES = ("avg_temp_c", "precip_mm")


def _daily_long(spark, root) -> DataFrame:
    daily = daily_weather_demand(spark, root).withColumn("year", F.year("pickup_date").cast("int"))
    return daily.unpivot(["year", "pickup_date", "trips"], list(WEATHER_MEASURES), "measure", "value")


def weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per year and measure: Pearson r and two-sided p of daily trips against the weather."""
    long = _daily_long(spark, root)
    out = stats.correlation_test(long, ["year", "measure"], "value", "trips", min_n=3)
    return out.select("year", "measure", "n_days", "r", "p_value")


def weather_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per year and measure: least-squares line of daily trips on the weather measure."""
    long = _daily_long(spark, root)
    return stats.least_squares(long, ["year", "measure"], "value", "trips")


DEFAULT_PERIODS = ((2022, 2025),)


def export_period_extracts(spark: SparkSession, root: str, periods=DEFAULT_PERIODS,
                           out: str | None = None) -> DataFrame:
    """Writes one header-CSV folder per year range and returns the rows read back."""
    out = out or dataset_path(spark, root, "yellow_extracts")
    labelled = reports.compare_periods(
        lambda df, by: df, _pre(spark, root),
        [(f"{lo}-{hi}", lo, hi) for lo, hi in periods])
    cols = ["period"] + [c for c in labelled.columns if c != "period"]
    labelled = labelled.select(*cols)
    write_csv(labelled, out, partition_by=("period",))
    schema = labelled.schema
    back = (spark.read.schema(schema).option("header", "true")
                 .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(out))
    return back.select(*cols)


# Reference SQL (DuckDB) of the yellow reports.
_PRE = f"({YELLOW_PREPROCESSED_SQL})"

# Holiday calendar of 2012-2025 from the rule table, observed days included.
HOLIDAY_CALENDAR_SQL = """
WITH y AS (SELECT CAST(range AS INTEGER) AS y FROM range(2012, 2026)),
r AS (SELECT h.*, y.y, make_date(y.y, h.month, 1) AS first_day
      FROM holiday_rules h JOIN y ON y.y >= h.first_year AND (h.last_year IS NULL OR y.y <= h.last_year)),
d AS (SELECT holiday_name, scope, observed_shift, month,
        CAST(CASE kind
          WHEN 'fixed' THEN first_day + to_days(day - 1)
          WHEN 'nth_weekday' THEN first_day + to_days(CAST(((weekday - (isodow(first_day) - 1) + 7) % 7) + 7 * (nth - 1) AS INTEGER))
          WHEN 'last_weekday' THEN last_day(first_day) - to_days(CAST(((isodow(last_day(first_day)) - 1 - weekday + 7) % 7) AS INTEGER))
        END AS DATE) AS holiday_date
      FROM r),
base AS (SELECT holiday_date, holiday_name, false AS observed, scope, observed_shift FROM d
         WHERE holiday_date IS NOT NULL AND month(holiday_date) = month),
obs AS (SELECT CAST(CASE WHEN isodow(holiday_date) = 6 THEN holiday_date - 1 ELSE holiday_date + 1 END AS DATE) AS holiday_date,
               holiday_name || ' (observed)' AS holiday_name, true AS observed, scope
        FROM base WHERE observed_shift AND isodow(holiday_date) IN (6, 7))
SELECT holiday_date, holiday_name, min(observed) AS observed, min(scope) AS scope
FROM (SELECT holiday_date, holiday_name, observed, scope FROM base UNION ALL SELECT * FROM obs)
GROUP BY holiday_date, holiday_name
"""

# Preprocessed yellow trips with the holiday and weather columns.
YELLOW_HOLWEATHER_SQL = f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL}),
days AS (SELECT holiday_date, string_agg(holiday_name, '; ' ORDER BY holiday_name) AS holiday_name
         FROM (SELECT DISTINCT holiday_date, holiday_name FROM cal) GROUP BY holiday_date),
w AS (SELECT weather_date,
             avg(CASE WHEN isnan(avg_temp_c) THEN NULL ELSE avg_temp_c END) AS avg_temp_c,
             avg(CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END) AS precip_mm,
             avg(CASE WHEN isnan(wind_speed_km_h) THEN NULL ELSE wind_speed_km_h END) AS wind_speed_km_h
      FROM weather_daily WHERE weather_date IS NOT NULL GROUP BY weather_date),
t AS (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM {_PRE})
SELECT t.*, days.holiday_name IS NOT NULL AS is_holiday, days.holiday_name,
       w.avg_temp_c, w.precip_mm, w.wind_speed_km_h
FROM t LEFT JOIN days ON t.pickup_date = days.holiday_date LEFT JOIN w ON t.pickup_date = w.weather_date
"""
_HW = f"({YELLOW_HOLWEATHER_SQL})"

TRIPS_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count FROM {_PRE} GROUP BY 1
"""

HOURLY_TRIPS_BY_PERIOD_SQL = f"""
SELECT period, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count FROM (
  SELECT *, CASE WHEN year BETWEEN 2016 AND 2019 THEN 'Pre-pandemic' WHEN year BETWEEN 2020 AND 2021 THEN 'Pandemic'
                 WHEN year BETWEEN 2022 AND 2025 THEN 'Post-pandemic' END AS period FROM {_PRE})
WHERE period IS NOT NULL GROUP BY 1, 2
"""

FARE_BY_RATE_CODE_SQL = f"""
SELECT CAST(ratecodeid AS INTEGER) AS ratecodeid,
       CASE CAST(ratecodeid AS INTEGER) WHEN 1 THEN 'Standard' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau/West.' WHEN 5 THEN 'Negotiated' WHEN 6 THEN 'Group Ride' END AS rate_label,
       count(*) AS trip_count, avg(total_amount) AS avg_total_amount
FROM {_PRE} WHERE ratecodeid IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
"""

CONGESTION_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       avg(congestion_surcharge) AS avg_congestion_surcharge FROM {_PRE} GROUP BY 1
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
       coalesce(sum(greatest(fare_amount, 0)), 0) AS fare_amount,
       coalesce(sum(least(greatest(tip_amount, 0), 500)), 0) AS tip_amount,
       coalesce(sum(greatest(tolls_amount, 0)), 0) AS tolls_amount,
       coalesce(sum(greatest(congestion_surcharge, 0)), 0) AS congestion_surcharge,
       coalesce(sum(greatest(improvement_surcharge, 0)), 0) AS improvement_surcharge,
       coalesce(sum(greatest(airport_fee, 0)), 0) AS airport_fee
FROM {_PRE} GROUP BY 1
"""

HOLIDAY_TRIP_COUNTS_SQL = f"""
SELECT CASE year WHEN 2018 THEN 'Pre-pandemic' WHEN 2020 THEN 'During pandemic' WHEN 2022 THEN 'Post-pandemic'
            ELSE 'Other' END AS period, is_holiday, count(*) AS trip_count
FROM {_HW} GROUP BY 1, 2
"""

TOP_HOLIDAYS_SQL = f"""
SELECT year, rank, holiday_name, trip_count FROM (
  SELECT year, holiday_name, trip_count,
         CAST(row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, holiday_name) AS INTEGER) AS rank
  FROM (SELECT year, holiday_name, count(*) AS trip_count FROM {_HW} WHERE is_holiday GROUP BY 1, 2))
WHERE rank <= 5
"""

DAILY_WEATHER_DEMAND_SQL = f"""
SELECT pickup_date, count(*) AS trips, avg(avg_temp_c) AS avg_temp_c, avg(precip_mm) AS precip_mm
FROM {_HW} WHERE pickup_date IS NOT NULL GROUP BY 1
"""

DAILY_HOLIDAY_VOLUME_SQL = f"""
SELECT pickup_date, count(*) AS trips, bool_or(is_holiday) AS is_holiday
FROM {_HW} WHERE pickup_date IS NOT NULL GROUP BY 1
"""

DAILY_RAIN_VOLUME_SQL = f"""
SELECT pickup_date, count(*) AS trips, avg(precip_mm) AS precip_mm
FROM {_HW} WHERE pickup_date IS NOT NULL GROUP BY 1
"""

FARE_TEMPERATURE_BY_HOUR_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, avg(avg_temp_c) AS avg_temp_c,
       avg(total_amount) AS avg_total_amount FROM {_HW} GROUP BY 1
"""

WEATHER_TREND_SQL = f"""
WITH d AS ({DAILY_WEATHER_DEMAND_SQL}),
l AS (SELECT CAST(year(pickup_date) AS INTEGER) AS year, 'avg_temp_c' AS measure, avg_temp_c AS x, trips AS y FROM d
      UNION ALL SELECT CAST(year(pickup_date) AS INTEGER), 'precip_mm', precip_mm, trips FROM d)
SELECT year, measure, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM l WHERE x IS NOT NULL GROUP BY 1, 2
"""
