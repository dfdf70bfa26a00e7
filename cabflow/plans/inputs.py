"""Raw inputs of the jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.canonical import select_source_years, to_canonical, union_services
from cabflow.schema import SERVICE_NAMES, SERVICES
from cabflow.sources.catalog import read_table, table_path
from cabflow.sources.files import ValidatedScan, files_of_years, read_footers, scan_valid_parquet


def service_table(service: str) -> str:
    return f"{service}_trips"


def raw_service(spark: SparkSession, root: str, service: str,
                years: tuple[int, int] | None = None) -> ValidatedScan:
    """Readable raw rows of one service, from files whose name year is in ``years``.

    Monthly files are picked by the year in their name before they are
    opened; rows of stacked files are picked by their ``source_file``.
    """
    scan = scan_valid_parquet(spark, table_path(root, service_table(service)), years=years)
    if years is not None:
        scan.rows = select_source_years(scan.rows, years)
    return scan


def canonical_service(spark: SparkSession, root: str, service: str,
                      years: tuple[int, int] | None = None) -> DataFrame:
    return to_canonical(raw_service(spark, root, service, years).rows, SERVICES[service])


def canonical_all(spark: SparkSession, root: str, services=SERVICE_NAMES,
                  ingest_years: bool = False) -> DataFrame:
    """Canonical rows of several services; with ``ingest_years`` only their ingest files."""
    # the footers of all services are checked together
    read_footers(spark, [f for s in services for f in files_of_years(
        table_path(root, service_table(s)), SERVICES[s].ingest_years if ingest_years else None)])
    frames = [canonical_service(spark, root, s, SERVICES[s].ingest_years if ingest_years else None)
              for s in services]
    return union_services(frames)


def skipped_files(spark: SparkSession, root: str, services=SERVICE_NAMES,
                  ingest_years: bool = False) -> DataFrame:
    """Files set aside by the validated scans, with the service they belong to."""
    frames = []
    for s in services:
        scan = scan_valid_parquet(spark, table_path(root, service_table(s)),
                                  years=SERVICES[s].ingest_years if ingest_years else None)
        frames.append(scan.skipped.withColumn("service", F.lit(s)))
    return union_services(frames).select("service", "path", "size", "status", "detail")


def dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A small dimension table (zones, weather, points of interest, holiday rules)."""
    return read_table(spark, root, name)
