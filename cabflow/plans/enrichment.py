"""Enrichment jobs: holiday calendar, weather, zone geometry and POI flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import calendar as cal
from cabflow.operators import enrich, geo
from cabflow.plans import ingest
from cabflow.plans.inputs import dimension
from cabflow.schema import CANONICAL_COLUMNS, POI_FLAG_COLUMNS, YELLOW_PREPROCESSED_SCHEMA
from cabflow.session import dataset_path
from cabflow.sources.files import list_parquet_files
from cabflow.sources.sinks import write_partitioned

HOLWEATHER_COLUMNS = ("pickup_date", "is_holiday", "holiday_name", "avg_temp_c", "precip_mm",
                      "wind_speed_km_h")


def holiday_calendar(spark: SparkSession, root: str, first_year: int = cal.FIRST_YEAR,
                     last_year: int = cal.LAST_YEAR) -> DataFrame:
    """Dated holidays, observed days included, from the holiday rule table."""
    return cal.holiday_calendar(dimension(spark, root, "holiday_rules"), first_year, last_year)


def zone_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Area in km² (Web Mercator) and centroid of every taxi zone shape."""
    return geo.zone_geometry(dimension(spark, root, "taxi_zones"))


def poi_points_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each point of interest strictly inside a taxi zone, with the zone id."""
    points = geo.poi_points(dimension(spark, root, "points_of_interest"))
    return geo.points_in_zones(points, dimension(spark, root, "taxi_zones"))


def poi_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per zone holding points of interest: which of the four categories it holds."""
    return geo.poi_lookup(poi_points_in_zones(spark, root))


def add_holidays_weather(spark: SparkSession, root: str, trips: DataFrame,
                         ts: str = "pickup_datetime") -> DataFrame:
    """Adds pickup date, holiday status and the day's weather to ``trips`` (lazy)."""
    with_days = enrich.with_holidays(trips, holiday_calendar(spark, root), ts)
    return enrich.with_weather(with_days, dimension(spark, root, "weather_daily"))


def add_poi_flags(spark: SparkSession, root: str, trips: DataFrame) -> DataFrame:
    return enrich.with_poi_flags(trips, poi_zone_lookup(spark, root))


def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with holidays and weather (lazy)."""
    out = add_holidays_weather(spark, root, ingest.clean_trips(spark, root))
    return out.select(*CANONICAL_COLUMNS, *HOLWEATHER_COLUMNS)


def enrich_holidays_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean trips with holidays and weather, stored by service and year."""
    out = out or dataset_path(spark, root, "trips_holweather")
    write_partitioned(enriched_trips(spark, root), out, by=("service", "year"))
    return spark.read.parquet(out).select(*CANONICAL_COLUMNS, *HOLWEATHER_COLUMNS)


def flagged_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with holidays, weather and the eight POI flags (lazy)."""
    out = add_poi_flags(spark, root, enriched_trips(spark, root))
    return out.select(*CANONICAL_COLUMNS, *HOLWEATHER_COLUMNS, *POI_FLAG_COLUMNS)


def enrich_poi_flags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched trips with POI flags, stored as year-partitioned Parquet per service."""
    out = out or dataset_path(spark, root, "trips_poi")
    write_partitioned(flagged_trips(spark, root), out, by=("service", "year"))
    return spark.read.parquet(out).select(*CANONICAL_COLUMNS, *HOLWEATHER_COLUMNS, *POI_FLAG_COLUMNS)


YELLOW_COLUMNS = tuple(f.name for f in YELLOW_PREPROCESSED_SCHEMA.fields)
AUGMENTED_COLUMNS = YELLOW_COLUMNS + HOLWEATHER_COLUMNS + POI_FLAG_COLUMNS


def augment_yellow(spark: SparkSession, root: str, yellow: DataFrame) -> DataFrame:
    """Preprocessed yellow trips with holidays, weather and POI flags (lazy)."""
    hw = add_holidays_weather(spark, root, yellow, ts="tpep_pickup_datetime")
    return add_poi_flags(spark, root, hw).select(*AUGMENTED_COLUMNS)


def augmented_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Augmented yellow trips computed from the raw files (lazy)."""
    return augment_yellow(spark, root, ingest.yellow_preprocessed(spark, root))


def _year_partitions(path: str) -> list[int]:
    years = set()
    for file_path, *_ in list_parquet_files(path):
        for part in file_path.split("/"):
            if part.startswith("year="):
                years.add(int(part[len("year="):]))
    return sorted(years)


def augment_yellow_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Augments the preprocessed yellow trips one pickup year at a time.

    Stores the preprocessed table, then for each year the holiday-weather
    stage and the augmented table, each partitioned by year; every year's
    write replaces only that year's partition. Returns the augmented table.
    """
    base = out or dataset_path(spark, root, "yellow_augmented")
    pre_path, hw_path = base + "_preprocessed", base + "_holweather"
    ingest.yellow_preprocess(spark, root, out=pre_path)
    lookup = geo.poi_lookup(poi_points_in_zones(spark, root)).cache()
    for year in _year_partitions(pre_path):
        one_year = ingest.stored_yellow(spark, pre_path).where(F.col("year") == year)
        hw = add_holidays_weather(spark, root, one_year, ts="tpep_pickup_datetime")
        write_partitioned(hw.select(*YELLOW_COLUMNS, *HOLWEATHER_COLUMNS), hw_path, by=("year",))
        staged = spark.read.parquet(hw_path).where(F.col("year") == year)
        write_partitioned(enrich.with_poi_flags(staged, lookup).select(*AUGMENTED_COLUMNS), base, by=("year",))
    lookup.unpersist()
    return spark.read.parquet(base).select(*AUGMENTED_COLUMNS)
