"""Data-quality rules: per-row flags, cleaning and the reports built on them.

Two variants of the rules exist. The *profile* variant tags every trip with
thirteen flags for reporting; the *cleaning* variant drops a trip when any
rule holds. In both, a comparison with a missing value is false, and a rule
on a fact the service does not record is switched off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import trip_duration
from cabflow.operators.topk import top_k_per_group
from cabflow.schema import PROFILE_END_YEAR, SERVICES, ServiceSpec

FLAG_NAMES = (
    "invalid_year", "same_pickup_dropoff", "dropoff_before_pickup", "zero_distance",
    "negative_fare", "missing_pickup", "missing_dropoff", "long_trip_duration",
    "zero_trip_duration", "missing_passenger_count", "extreme_passenger_count",
    "negative_tip", "pickup_eq_dropoff_location",
)

MAX_DURATION_SECONDS = 86_400
MAX_PASSENGERS = 6


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _spec_expr(specs: dict[str, ServiceSpec], value) -> Column:
    """A per-service literal chosen by the ``service`` column."""
    expr = None
    for name, spec in specs.items():
        v = value(spec)
        branch = F.lit(v)
        expr = F.when(F.col("service") == name, branch) if expr is None else expr.when(
            F.col("service") == name, branch)
    return expr


def profile_flags(df: DataFrame, specs: dict[str, ServiceSpec] | None = None,
                  end_year: int = PROFILE_END_YEAR) -> DataFrame:
    """Adds ``duration_seconds`` and the thirteen profiling flags to canonical trips."""
    specs = specs or SERVICES
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    duration = trip_duration(pickup, dropoff)
    start = _spec_expr(specs, lambda s: s.profile_start)
    flags = {
        "duration_seconds": duration,
        "invalid_year": _false_if_null((F.col("year") < start) | (F.col("year") > F.lit(end_year))),
        "same_pickup_dropoff": _false_if_null(pickup == dropoff),
        "dropoff_before_pickup": _false_if_null(dropoff < pickup),
        "zero_distance": _false_if_null(F.col("trip_distance") == 0),
        "negative_fare": _false_if_null(F.col("fare_amount") < 0),
        "missing_pickup": pickup.isNull(),
        "missing_dropoff": dropoff.isNull(),
        "long_trip_duration": _false_if_null(duration > MAX_DURATION_SECONDS),
        "zero_trip_duration": _false_if_null(duration <= 0),
        "missing_passenger_count": F.col("passenger_count").isNull(),
        "extreme_passenger_count": _false_if_null(F.col("passenger_count") > MAX_PASSENGERS),
        "negative_tip": _false_if_null(F.col("tip_amount") < 0),
        "pickup_eq_dropoff_location": _false_if_null(F.col("pulocationid") == F.col("dolocationid")),
    }
    return df.withColumns(flags)


def cleaning_rule(specs: dict[str, ServiceSpec] | None = None) -> Column:
    """True when a canonical trip breaks any cleaning rule.

    The year rule drops the first and last configured ingest year. Rules on
    distance, fare, passengers and tip apply only to services that record
    them; a missing passenger count drops a row only for such services.
    """
    specs = specs or SERVICES
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    duration = trip_duration(pickup, dropoff)
    first = _spec_expr(specs, lambda s: s.ingest_years[0])
    last = _spec_expr(specs, lambda s: s.ingest_years[1])
    has = {
        "distance": _spec_expr(specs, lambda s: s.has_distance),
        "fare": _spec_expr(specs, lambda s: s.has_fare),
        "passengers": _spec_expr(specs, lambda s: s.has_passengers),
        "tip": _spec_expr(specs, lambda s: s.has_tip),
    }
    rules = [
        dropoff < pickup,
        (F.col("year") <= first) | (F.col("year") >= last),
        pickup == dropoff,
        pickup.isNull(),
        dropoff.isNull(),
        duration > MAX_DURATION_SECONDS,
        duration <= 0,
        has["distance"] & (F.col("trip_distance") == 0),
        has["fare"] & (F.col("fare_amount") < 0),
        has["passengers"] & (F.col("passenger_count") > MAX_PASSENGERS),
        has["passengers"] & F.col("passenger_count").isNull(),
        has["tip"] & (F.col("tip_amount") < 0),
        F.col("pulocationid") == F.col("dolocationid"),
    ]
    out = None
    for rule in rules:
        r = _false_if_null(rule)
        out = r if out is None else out | r
    return out


def clean_trips(df: DataFrame, specs: dict[str, ServiceSpec] | None = None) -> DataFrame:
    """Canonical trips that break no cleaning rule."""
    return df.where(~cleaning_rule(specs))


def cleaning_report(df: DataFrame, specs: dict[str, ServiceSpec] | None = None) -> DataFrame:
    """Rows read, kept and dropped per (service, source_file)."""
    kept = ~cleaning_rule(specs)
    return (df.groupBy("service", "source_file")
              .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(kept).alias("rows_kept"))
              .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept")))


def in_profile_range(specs: dict[str, ServiceSpec] | None = None,
                     end_year: int = PROFILE_END_YEAR, keep_all_years=("yellow",)) -> Column:
    """Years the summary keeps: all non-null years for ``keep_all_years``, else [start, end]."""
    specs = specs or SERVICES
    start = _spec_expr(specs, lambda s: s.profile_start)
    bounded = F.col("year").between(start, F.lit(end_year))
    return F.col("year").isNotNull() & (F.col("service").isin(list(keep_all_years)) | bounded)


def quality_summary(flagged: DataFrame, specs: dict[str, ServiceSpec] | None = None,
                    end_year: int = PROFILE_END_YEAR, keep_all_years=("yellow",)) -> DataFrame:
    """Count of trips and of each flag per (service, year)."""
    kept = flagged.where(in_profile_range(specs, end_year, keep_all_years))
    aggs = [F.count(F.lit(1)).alias("trips")] + [F.count_if(F.col(f)).alias(f) for f in FLAG_NAMES]
    return kept.groupBy("service", "year").agg(*aggs)


def quality_rates(summary: DataFrame) -> DataFrame:
    """Each flag count divided by the row's trips; 0 when there are none."""
    rates = [F.coalesce(F.try_divide(F.col(f).cast("double"), F.col("trips").cast("double")),
                        F.lit(0.0)).alias(f"{f}_rate") for f in FLAG_NAMES]
    return summary.select("service", "year", *rates)


def top_quality_issues(rates: DataFrame, k: int = 5) -> DataFrame:
    """Per service, the k flags with the highest unweighted mean yearly rate."""
    long = rates.unpivot(["service", "year"], [f"{f}_rate" for f in FLAG_NAMES], "issue", "rate")
    means = (long.groupBy("service", "issue").agg(F.avg("rate").alias("mean_rate"))
                 .withColumn("issue", F.regexp_replace("issue", "_rate$", "")))
    return top_k_per_group(means, ["service"], [F.col("mean_rate").desc(), F.col("issue").asc()], k)
