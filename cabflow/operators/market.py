"""Market share of taxi services and ride-hailing operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import map_labels
from cabflow.schema import OPERATOR_LICENSES

TAXI_SERVICES = ("yellow", "green")
OPERATORS = tuple(OPERATOR_LICENSES.values())
ALL_OPERATORS = TAXI_SERVICES + OPERATORS


def daily_service_trips(trips: DataFrame) -> DataFrame:
    """Trips per (pickup_date, service_type, hvfhs_license_num); taxis and NULL licences get ''."""
    licence = F.when(F.col("service") == "fhvhv", F.coalesce(F.col("hvfhs_license_num"), F.lit(""))) \
               .otherwise(F.lit(""))
    return (trips.where(F.col("service").isin("yellow", "green", "fhvhv"))
                 .groupBy(F.to_date("pickup_datetime").alias("pickup_date"),
                          F.col("service").alias("service_type"), licence.alias("hvfhs_license_num"))
                 .agg(F.count(F.lit(1)).alias("trips")))


def operator_pivot(daily: DataFrame) -> DataFrame:
    """One row per date with a trip column per taxi service and named operator; gaps are 0."""
    operator = (F.when(F.col("service_type").isin(*TAXI_SERVICES), F.col("service_type"))
                 .when(F.col("service_type") == "fhvhv",
                       map_labels(F.col("hvfhs_license_num"), OPERATOR_LICENSES)))
    wide = (daily.withColumn("operator", operator)
                 .groupBy("pickup_date").pivot("operator", list(ALL_OPERATORS)).agg(F.sum("trips")))
    return wide.select("pickup_date", *[F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o)
                                        for o in ALL_OPERATORS])


def _share(count: str, total: str = "total") -> F.Column:
    return F.try_divide(F.col(count).cast("double"), F.col(total).cast("double"))


def daily_market_share(pivot: DataFrame) -> DataFrame:
    fhvhv_total = sum((F.col(o) for o in OPERATORS[1:]), F.col(OPERATORS[0]))
    out = pivot.withColumn("fhvhv_total", fhvhv_total).withColumn(
        "total", F.col("yellow") + F.col("green") + F.col("fhvhv_total"))
    return out.select("pickup_date", "fhvhv_total", "total",
                      *[_share(o).alias(f"{o}_share") for o in ALL_OPERATORS],
                      _share("fhvhv_total").alias("fhvhv_total_share"))


def monthly_market_share(pivot: DataFrame) -> DataFrame:
    monthly = pivot.groupBy(F.trunc("pickup_date", "month").alias("month")).agg(
        *[F.sum(o).cast("bigint").alias(o) for o in ALL_OPERATORS])
    total = sum((F.col(o) for o in ALL_OPERATORS[1:]), F.col(ALL_OPERATORS[0]))
    monthly = monthly.withColumn("total", total)
    return monthly.select("month", *ALL_OPERATORS, "total", *[_share(o).alias(f"{o}_share") for o in ALL_OPERATORS])


def yearly_operator_volume(pivot: DataFrame) -> DataFrame:
    yearly = pivot.groupBy(F.year("pickup_date").cast("int").alias("year")).agg(
        *[F.sum(o).cast("bigint").alias(o) for o in ALL_OPERATORS])
    return yearly.unpivot(["year"], list(ALL_OPERATORS), "operator", "trips")


def share_timeline(daily_share: DataFrame, start: str = "2017-01-01",
                   event: tuple[str, str] = ("2020-03-15", "2021-06-15")) -> DataFrame:
    """App-based share from ``start`` with the event window marked."""
    lo, hi = F.lit(event[0]).cast("date"), F.lit(event[1]).cast("date")
    return (daily_share.where(F.col("pickup_date") >= F.lit(start).cast("date"))
                       .select("pickup_date", "fhvhv_total_share",
                               F.col("pickup_date").between(lo, hi).alias("in_event_window")))
