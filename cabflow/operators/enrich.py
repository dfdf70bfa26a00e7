"""Enrichment joins: holidays, weather, boroughs and points-of-interest flags.

Every dimension here is keyed by date, zone or category, so it is small;
adaptive execution broadcasts it by its measured size. Each join is a left join on a key that is unique in the dimension, so the row
count of the trips never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import nan_to_null
from cabflow.operators.calendar import holidays_by_date
from cabflow.schema import POI_CATEGORIES

WEATHER_COLUMNS = ("avg_temp_c", "precip_mm", "wind_speed_km_h")


def with_pickup_date(trips: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date(ts))


def with_holidays(trips: DataFrame, calendar: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Adds ``pickup_date``, ``is_holiday`` and the date's joined ``holiday_name``."""
    days = holidays_by_date(calendar)
    out = with_pickup_date(trips, ts).join(days, "pickup_date", "left")
    return out.withColumn("is_holiday", F.col("holiday_name").isNotNull())


def daily_weather(weather: DataFrame, date_col: str = "weather_date",
                  measures=WEATHER_COLUMNS) -> DataFrame:
    """One row per date: the mean of each measure's non-null, non-NaN readings.

    A resend with equal values changes nothing; a corrected reading is
    averaged with the first one.
    """
    return (weather.where(F.col(date_col).isNotNull())
                   .groupBy(F.col(date_col).cast("date").alias("pickup_date"))
                   .agg(*[F.avg(nan_to_null(F.col(m).cast("double"))).alias(m) for m in measures]))


def with_weather(trips: DataFrame, weather: DataFrame, fill: str | None = None,
                 measures=WEATHER_COLUMNS) -> DataFrame:
    """Adds the day's weather by ``pickup_date``; a day without readings gets NULL.

    ``fill="sentinel"`` instead writes -9999 for a missing temperature and 0
    for missing precipitation and wind.
    """
    days = daily_weather(weather, measures=measures)
    out = trips.join(days, "pickup_date", "left")
    if fill == "sentinel":
        out = out.fillna({"avg_temp_c": -9999.0, "precip_mm": 0.0, "wind_speed_km_h": 0.0})
    return out


def borough_lookup(zones: DataFrame) -> DataFrame:
    """One row per zone id with its borough (the smallest non-null one)."""
    return zones.groupBy(F.col("LocationID").cast("int").alias("location_id")).agg(
        F.min("Borough").alias("borough"))


def with_borough(df: DataFrame, zones: DataFrame, id_col: str, out_col: str = "borough",
                 unknown: str = "Unknown") -> DataFrame:
    """Zone id to borough; ``Unknown`` when the id is NULL, absent or has none."""
    lookup = borough_lookup(zones).select(
        F.col("location_id").alias("_zone"), F.col("borough").alias("_borough"))
    joined = df.join(lookup, df[id_col] == lookup["_zone"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_borough"), F.lit(unknown))).drop("_zone", "_borough")


def with_poi_flags(trips: DataFrame, lookup: DataFrame,
                   pickup: str = "pulocationid", dropoff: str = "dolocationid") -> DataFrame:
    """Adds ``is_<category>_p`` / ``_d``: whether the pickup / drop-off zone holds such a POI.

    ``lookup`` has one row per zone (``location_id``, ``has_<category>``); a
    NULL zone or one missing from the lookup gives false.
    """
    out = trips
    for side, col in (("p", pickup), ("d", dropoff)):
        renamed = lookup.select(F.col("location_id").alias(f"_zone_{side}"),
                               *[F.col(f"has_{c}").alias(f"_has_{c}_{side}") for c in POI_CATEGORIES])
        out = out.join(renamed, out[col] == renamed[f"_zone_{side}"], "left")
        out = out.withColumns({f"is_{c}_{side}": F.coalesce(F.col(f"_has_{c}_{side}"), F.lit(False))
                               for c in POI_CATEGORIES})
        out = out.drop(f"_zone_{side}", *[f"_has_{c}_{side}" for c in POI_CATEGORIES])
    return out
