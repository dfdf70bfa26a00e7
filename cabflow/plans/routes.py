"""Taxis against app-based ride-hailing, route by route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.columns import trip_duration
from cabflow.operators.canonical import to_long
from cabflow.plans import ingest
from cabflow.plans.canonical_sql import CLEAN_TRIPS_SQL

KINDS = {"yellow": "taxi", "green": "taxi", "fhvhv": "app"}
ROUTE = ["year", "pulocationid", "dolocationid"]


def exact_medians(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """The exact median of ``value`` for every key: ``keys, median``; NULLs do not count.

    Equal values are counted first, where they are read. What moves is one row
    per key and distinct value, and the middle is found by running sums over
    them, so neither very many keys nor a very busy one need memory.
    """
    keys = list(keys)
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*keys).orderBy("_value")
    placed = counts.withColumn("_upto", F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_all", F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    # the middle places, counted from 1, are one and the same if the number of values is odd
    holds = lambda place: (F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place)
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = placed.where(holds(low) | holds(high)).groupBy(*keys)
    return middle.agg(((F.min("_value") + F.max("_value")) / 2).alias("median"))


def compare_routes(trips: DataFrame) -> DataFrame:
    """Trips, median minutes and median fare of taxis and apps per year and route."""
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])[F.col("service")]
    trips = trips.where("pulocationid is not null and dolocationid is not null").select(
        *ROUTE, kind.alias("kind"), trip_duration(F.col("pickup_datetime"), F.col("dropoff_datetime"), "minutes").alias("minutes"),
        F.col("fare_amount").alias("fare"))
    measures = exact_medians(to_long(trips, [*ROUTE, "kind"], ["minutes", "fare"], "measure"), [*ROUTE, "kind", "measure"])
    counts = trips.groupBy(*ROUTE).agg(*[F.count_if(F.col("kind") == k).alias(f"{k}_trips") for k in ("taxi", "app")])
    pick = lambda k, m: F.max(F.when((F.col("kind") == k) & (F.col("measure") == m), F.col("median"))).alias(f"{k}_median_{m}")
    medians = measures.groupBy(*ROUTE).agg(*[pick(k, m) for m in ("minutes", "fare") for k in ("taxi", "app")])
    return counts.join(medians, ROUTE, "left")


def compare_routes_taxi_app(spark: SparkSession, root: str) -> DataFrame:
    """Taxis and apps on every route between two zones, by year of pickup."""
    return compare_routes(ingest.clean_trips(spark, root, services=tuple(KINDS)))


_MINUTES = "epoch(dropoff_datetime - pickup_datetime) / 60"

COMPARE_ROUTES_TAXI_APP_SQL = f"""
SELECT year, pulocationid, dolocationid,
       count(*) FILTER (service <> 'fhvhv') AS taxi_trips, count(*) FILTER (service = 'fhvhv') AS app_trips,
       median({_MINUTES}) FILTER (service <> 'fhvhv') AS taxi_median_minutes,
       median({_MINUTES}) FILTER (service = 'fhvhv') AS app_median_minutes,
       median(fare_amount) FILTER (service <> 'fhvhv') AS taxi_median_fare,
       median(fare_amount) FILTER (service = 'fhvhv') AS app_median_fare
FROM ({CLEAN_TRIPS_SQL})
WHERE service IN ('yellow', 'green', 'fhvhv') AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY year, pulocationid, dolocationid
"""
