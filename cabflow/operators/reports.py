"""Aggregate reports over canonical or preprocessed trips.

All are hash aggregates with a partial (map-side) and a final stage. Reports
that compare services or periods take the group columns as a parameter, so
one scan serves every service or period at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import clip, map_labels
from cabflow.operators.stats import pearson
from cabflow.operators.topk import pairwise_jaccard, top_k_per_group


def _count() -> Column:
    return F.count(F.lit(1))


def total_trips(df: DataFrame, by: Sequence[str] = ("service",)) -> DataFrame:
    return df.groupBy(*by).agg(_count().alias("trip_count"))


def trips_per_year(df: DataFrame, by: Sequence[str] = ("service",)) -> DataFrame:
    """Rows per group and non-null pickup year."""
    return df.where(F.col("year").isNotNull()).groupBy(*by, "year").agg(_count().alias("trip_count"))


def mean_per_year(df: DataFrame, value: str, alias: str, by: Sequence[str] = ("service",)) -> DataFrame:
    """Mean of the non-null ``value`` per group and non-null year."""
    return df.where(F.col("year").isNotNull()).groupBy(*by, "year").agg(F.avg(value).alias(alias))


def trips_per_month(df: DataFrame, ts: str = "pickup_datetime", by: Sequence[str] = ("service",)) -> DataFrame:
    return (df.where(F.col(ts).isNotNull())
              .groupBy(*by, F.year(ts).alias("year"), F.month(ts).alias("month"))
              .agg(_count().alias("trip_count")))


def trips_by_hour(df: DataFrame, ts: str, by: Sequence[str] = ()) -> DataFrame:
    return (df.where(F.col(ts).isNotNull()).groupBy(*by, F.hour(ts).alias("hour"))
              .agg(_count().alias("trip_count")))


def hourly_fare_stats(df: DataFrame, ts: str = "pickup_datetime", fare: str = "fare_amount") -> DataFrame:
    """Rows, non-null fares and mean fare per pickup hour."""
    return (df.where(F.col(ts).isNotNull()).groupBy(F.hour(ts).alias("hour"))
              .agg(_count().alias("trips"), F.count(fare).alias("fare_count"),
                   F.avg(fare).alias("avg_fare")))


def top_pickup_zones(df: DataFrame, k: int = 10, by: Sequence[str] = ("service",),
                     zone: str = "pulocationid") -> DataFrame:
    """Busiest non-null pickup zones per group; ties by zone id."""
    counts = df.where(F.col(zone).isNotNull()).groupBy(*by, zone).agg(_count().alias("trip_count"))
    return top_k_per_group(counts, list(by), [F.col("trip_count").desc(), F.col(zone).asc()], k)


def service_correlation(yearly: DataFrame) -> DataFrame:
    """Pearson r of yearly counts for each service pair, over the years both have.

    ``yearly`` has one row per (service, year); the self-join is on year, so
    its size is bounded by years times service pairs.
    """
    a = yearly.select(F.col("service").alias("service_a"), "year", F.col("trip_count").alias("x"))
    b = yearly.select(F.col("service").alias("service_b"), "year", F.col("trip_count").alias("y"))
    services = yearly.select("service").distinct()
    pairs = (services.select(F.col("service").alias("service_a"))
                     .join(services.select(F.col("service").alias("service_b")),
                           F.col("service_a") < F.col("service_b")))
    joined = a.join(b, "year").where(F.col("service_a") < F.col("service_b"))
    stats = joined.groupBy("service_a", "service_b").agg(
        _count().alias("n_years"), pearson(F.col("x").cast("double"), F.col("y").cast("double")).alias("r"))
    out = pairs.join(stats, ["service_a", "service_b"], "left")
    return out.select("service_a", "service_b",
                      F.coalesce(F.col("n_years"), F.lit(0)).cast("bigint").alias("n_years"),
                      F.when(F.col("n_years") >= 2, F.col("r")).alias("r"))


def top_zone_jaccard(top_zones: DataFrame, key: str = "service", zone: str = "pulocationid") -> DataFrame:
    sets = top_zones.groupBy(key).agg(F.collect_set(F.col(zone).cast("int")).alias("zones"))
    return pairwise_jaccard(sets, key, "zones")


# Rate code names for the codes 1-6.
RATE_CODE_LABELS = {1: "Standard", 2: "JFK", 3: "Newark", 4: "Nassau/West.", 5: "Negotiated", 6: "Group Ride"}


def fare_by_rate_code(df: DataFrame) -> DataFrame:
    code = F.col("ratecodeid")
    kept = df.where(code.isin(*[float(c) for c in RATE_CODE_LABELS]))
    out = kept.groupBy(code.cast("int").alias("ratecodeid")).agg(
        _count().alias("trip_count"), F.avg("total_amount").alias("avg_total_amount"))
    return out.select("ratecodeid", map_labels(F.col("ratecodeid"), RATE_CODE_LABELS).alias("rate_label"),
                      "trip_count", "avg_total_amount")


def congestion_by_hour(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    return df.groupBy(F.hour(ts).alias("hour")).agg(
        _count().alias("trip_count"), F.avg("congestion_surcharge").alias("avg_congestion_surcharge"))


def fare_temperature_by_hour(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    return df.groupBy(F.hour(ts).alias("hour")).agg(
        F.avg("avg_temp_c").alias("avg_temp_c"), F.avg("total_amount").alias("avg_total_amount"))


REVENUE_COMPONENTS = ("fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge",
                      "improvement_surcharge", "airport_fee")
TIP_CAP = 500.0


def monthly_revenue(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Monthly sums of the revenue components, each floored at 0 per row, tips capped.

    NULLs add nothing, so a month with only NULLs gives 0.
    """
    def part(c):
        v = clip(F.col(c), lo=0.0, hi=TIP_CAP if c == "tip_amount" else None)
        return F.coalesce(F.sum(v), F.lit(0.0))
    return df.groupBy(F.date_format(ts, "yyyy-MM").alias("month")).agg(
        *[part(c).alias(c) for c in REVENUE_COMPONENTS])


def holiday_trip_counts(df: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    return df.groupBy(*by, "is_holiday").agg(_count().alias("trip_count"))


def top_holidays(df: DataFrame, k: int = 5) -> DataFrame:
    counts = (df.where(F.col("is_holiday")).groupBy("year", "holiday_name")
                .agg(_count().alias("trip_count")))
    return top_k_per_group(counts, ["year"], [F.col("trip_count").desc(), F.col("holiday_name").asc()], k)


def daily_weather_demand(df: DataFrame) -> DataFrame:
    return (df.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date")
              .agg(_count().alias("trips"), F.avg("avg_temp_c").alias("avg_temp_c"),
                   F.avg("precip_mm").alias("precip_mm")))


def daily_holiday_volume(df: DataFrame) -> DataFrame:
    return (df.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date")
              .agg(_count().alias("trips"), F.bool_or("is_holiday").alias("is_holiday")))


def daily_rain_volume(df: DataFrame) -> DataFrame:
    return (df.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date")
              .agg(_count().alias("trips"), F.avg("precip_mm").alias("precip_mm")))


def poi_trip_share(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Percent of rows with each flag true, one row per flag."""
    wide = df.agg(*[(F.avg(F.col(f).cast("int")) * 100).alias(f) for f in flags])
    return wide.unpivot([], list(flags), "flag", "pct")


def describe_columns(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and approximate quartiles per column.

    One aggregate pass computes every statistic of every column (partial
    aggregates per task, merged once). Quartiles use ``percentile_approx``,
    a mergeable sketch whose rank error is at most 1/accuracy of the count.
    NaN counts as missing.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(types[c]).alias("dtype"), F.col(f"n{i}").alias("n"),
        F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"),
        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q75"),
        F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)])
    return wide.select(F.explode(rows).alias("r")).select("r.*").where(F.col("n") > 0)


def label_period(col: Column, periods: Sequence[tuple[str, int, int]], other: str | None = None) -> Column:
    """Period label of a year from (label, first, last) ranges; ``other`` elsewhere."""
    out = None
    for label, lo, hi in periods:
        cond = col.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if other is not None:
        out = out.otherwise(F.lit(other))
    return out


# Year ranges before, during and after the pandemic.
PANDEMIC_PERIODS = (("Pre-pandemic", 2016, 2019), ("Pandemic", 2020, 2021), ("Post-pandemic", 2022, 2025))
# Single sample years for the same three periods.
PANDEMIC_SAMPLE_YEARS = (("Pre-pandemic", 2018, 2018), ("During pandemic", 2020, 2020),
                         ("Post-pandemic", 2022, 2022))


def compare_periods(report, df: DataFrame, periods: Sequence[tuple[str, int, int]],
                    year_col: str = "year", **kwargs) -> DataFrame:
    """Runs ``report`` once with ``period`` as an extra group column.

    Rows in no period are left out, so a single scan serves every period.
    """
    labelled = df.withColumn("period", label_period(F.col(year_col), periods)).where(
        F.col("period").isNotNull())
    return report(labelled, by=("period",), **kwargs)
