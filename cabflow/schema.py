"""Per-service specifications and the canonical trip schema.

The four services name the same facts differently (``tpep_`` and ``lpep_``
prefixes, ``base_passenger_fare``, mixed case) and record different subsets
of them. Every job maps raw rows onto one canonical schema once, driven by
the specs below, and records which facts a service has so that a quality
rule on an absent fact is switched off instead of failing every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ServiceSpec:
    name: str
    pickup: str
    dropoff: str
    fare: str | None
    distance: str | None
    tip: str | None
    total: str | None
    passengers: str | None
    license: str | None
    ingest_years: tuple[int, int]
    profile_start: int

    @property
    def has_fare(self) -> bool:
        return self.fare is not None

    @property
    def has_distance(self) -> bool:
        return self.distance is not None

    @property
    def has_tip(self) -> bool:
        return self.tip is not None

    @property
    def has_passengers(self) -> bool:
        return self.passengers is not None


# Source column names per service, with the configured ingest years
# (first and last file year) and the first year the profiler accepts.
SERVICES: dict[str, ServiceSpec] = {
    "yellow": ServiceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                          "fare_amount", "trip_distance", "tip_amount", "total_amount",
                          "passenger_count", None, (2012, 2025), 2012),
    "green": ServiceSpec("green", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                         "fare_amount", "trip_distance", "tip_amount", "total_amount",
                         "passenger_count", None, (2016, 2025), 2014),
    "fhv": ServiceSpec("fhv", "pickup_datetime", "dropoff_datetime",
                       None, None, None, None, None, None, (2016, 2025), 2015),
    "fhvhv": ServiceSpec("fhvhv", "pickup_datetime", "dropoff_datetime",
                         "base_passenger_fare", None, None, None, None,
                         "hvfhs_license_num", (2019, 2025), 2019),
}

SERVICE_NAMES = tuple(SERVICES)

# Last pickup year the profiler accepts.
PROFILE_END_YEAR = 2025

CANONICAL_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_SCHEMA.fields)

# Yellow columns after the yellow-only preprocessing, in stored order.
YELLOW_PREPROCESSED_SCHEMA = T.StructType([
    T.StructField("vendorid", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# Pattern of a monthly source file name; group 1 is the service, 2 the year.
SOURCE_FILE_PATTERN = r"([a-z]+)_tripdata_(\d{4})-(\d{2})"

# Ride-hailing licence codes and the operators they belong to.
OPERATOR_LICENSES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}

# Points-of-interest categories, in report order.
POI_CATEGORIES = ("art_gallery", "museum", "college", "high_school")

POI_FLAG_COLUMNS = tuple(f"is_{c}_p" for c in POI_CATEGORIES) + tuple(
    f"is_{c}_d" for c in POI_CATEGORIES)
