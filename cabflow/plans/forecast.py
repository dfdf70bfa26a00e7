"""Daily demand of every taxi zone in a coming month, forecast from the trips before it."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import ingest
from cabflow.plans.inputs import dimension
from cabflow.schema import SERVICE_NAMES
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_parquet

#: Days of history, and days that a zone's own mean counts against that of all zones.
HISTORY_DAYS, PRIOR_DAYS = 365, 28


def daily_pickups(trips: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pickups per service, date and listed zone from ``first`` to ``last``, where there are any."""
    day = F.to_date("pickup_datetime")
    return (trips.where(F.col("pickup_datetime") >= F.lit(first)).where(F.col("pickup_datetime") < F.lit(last + dt.timedelta(1)))
            .groupBy("service", day.alias("pickup_date"), "pulocationid").agg(F.count(F.lit(1)).alias("trips"))
            .join(zones, "pulocationid"))


def zone_forecast(past: DataFrame, grid: DataFrame, first: dt.date, days: int, n_zones: int) -> DataFrame:
    """Adds ``forecast_trips``, the expected pickups, to the rows ``service, pickup_date, pulocationid`` of ``grid``.

    A zone's daily mean is drawn towards the mean of all zones, the more so the
    shorter its history, and follows the service's share of each weekday, which
    is drawn towards an even week in the same way. All is learned from ``past``,
    the pickups of the ``days`` days from ``first`` on. A service without any
    has a forecast of 0.
    """
    weekdays = [(first + dt.timedelta(i)).weekday() for i in range(days)]
    n_weekday = F.element_at(F.array(*[F.lit(weekdays.count(w)) for w in range(7)]), F.col("weekday") + 1)
    past = past.withColumn("weekday", F.weekday("pickup_date"))
    totals = lambda keys, name: past.groupBy("service", *keys).agg(F.sum("trips").alias(name))
    found = (grid.withColumn("weekday", F.weekday("pickup_date")).join(totals([], "of_all"), "service", "left")
             .join(totals(["pulocationid"], "of_zone"), ["service", "pulocationid"], "left")
             .join(totals(["weekday"], "of_weekday"), ["service", "weekday"], "left"))
    some = lambda name: F.coalesce(name, F.lit(0))
    a_day = F.col("of_all") / days
    of_zone = (some("of_zone") + PRIOR_DAYS * a_day / n_zones) / (days + PRIOR_DAYS)
    of_weekday = (some("of_weekday") + PRIOR_DAYS * a_day) / (n_weekday + PRIOR_DAYS) / a_day
    return found.select(*grid.columns, F.coalesce(of_zone * of_weekday, F.lit(0.0)).alias("forecast_trips"))


def forecast_zone_demand(spark: SparkSession, root: str, month: str = "2024-12") -> DataFrame:
    """Pickups of each service in every zone on every day of ``month``, beside their forecast from earlier trips."""
    start = dt.date.fromisoformat(month + "-01")
    end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    first = start - dt.timedelta(HISTORY_DAYS)
    zones = dimension(spark, root, "taxi_zones").select(F.col("LocationID").cast("int").alias("pulocationid")).distinct()
    counts = write_daily(daily_pickups(ingest.clean_trips(spark, root), zones, first, end), dataset_path(spark, root, "daily_pickups"))
    grid = (zones.withColumn("service", F.explode(F.array(*map(F.lit, SERVICE_NAMES))))
            .withColumn("pickup_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
            .select("service", "pickup_date", "pulocationid"))
    forecast = zone_forecast(counts.where(F.col("pickup_date") < F.lit(start)), grid, first, HISTORY_DAYS, zones.count())
    key = ["service", "pickup_date", "pulocationid"]
    return forecast.join(counts, key, "left").select(*key, F.coalesce("trips", F.lit(0)).alias("actual_trips"), "forecast_trips")


def write_daily(counts: DataFrame, path: str) -> DataFrame:
    """Stores the daily counts, which the forecast reads several times."""
    write_parquet(counts, path)
    return counts.sparkSession.read.parquet(path)
