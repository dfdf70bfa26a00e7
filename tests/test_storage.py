"""Partition footprint, format round trips and named tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.plans import ingest, storage


def test_footprint_matches_partitions(spark, small):
    fp = storage.partition_footprint(spark, small)
    pairs = {(r["service"], r["year"]) for r in fp.collect()}
    clean = {(r[0], r[1]) for r in ingest.clean_trips(spark, small).select("service", "year").distinct().collect()}
    assert pairs == clean
    assert fp.where((F.col("files") < 1) | (F.col("bytes") <= 0)).count() == 0


def test_format_round_trip(spark, small, scratch_dir):
    out = storage.format_round_trip(spark, small, out=scratch_dir + "/fmt")
    rows = {r["format"]: r for r in out.collect()}
    assert set(rows) == {"parquet", "csv", "csv_gzip", "orc"}
    n = ingest.clean_trips(spark, small, services=("green",)).where(F.col("year") == 2024).count()
    assert all(r["rows_written"] == n == r["rows_read"] and r["bytes"] > 0 for r in rows.values())


def test_register_twice_replaces(spark, small):
    first = {r["table_name"]: r["rows"] for r in storage.register_trip_tables(spark, small).collect()}
    again = {r["table_name"]: r["rows"] for r in storage.register_trip_tables(spark, small).collect()}
    assert first == again
    assert first["yellow_trips_clean"] == ingest.clean_trips(spark, small, services=("yellow",)).count()
    storage.register_trip_tables(spark, small, drop=True)
    assert not spark.catalog.tableExists("yellow_trips_clean")


def test_scan_csv_and_partitioned_parquet(spark, scratch_dir):
    import gzip

    from cabflow.sources.files import scan_csv, scan_parquet
    from cabflow.sources.sinks import write_partitioned
    path = scratch_dir + "/poi.csv.gz"
    with gzip.open(path, "wt") as fh:
        # made-up rows for the test, one of them malformed
        fh.write("poi_id;the_geom\n1;POINT (1.5 2.5)\n2;POINT (3.0 4.0)\nnot;a;row;at;all\n")
    df = scan_csv(spark, path, schema="poi_id int, the_geom string", sep=";")
    assert sorted(r["poi_id"] for r in df.collect()) == [1, 2]
    data = spark.createDataFrame([(y, y * 10) for y in range(2015, 2025)], "year int, v int")
    write_partitioned(data, scratch_dir + "/t", by=("year",))
    got = scan_parquet(spark, scratch_dir + "/t", columns=["v", "year"], years=(2020, 2021))
    assert sorted((r["v"], r["year"]) for r in got.collect()) == [(20200, 2020), (20210, 2021)]


def test_object_store_paths(monkeypatch):
    """Hadoop's S3 scheme opens Arrow's S3 file system, and paths turn back into the URIs that Spark reads."""
    from cabflow.sources import catalog

    opened = []

    class Files:
        @staticmethod
        def from_uri(uri):
            opened.append(uri)
            return None, uri.split("://")[1] if uri.startswith("s3") else "/" + uri.split("/", 3)[3]

    monkeypatch.setattr(catalog.pafs, "FileSystem", Files)
    for uri in ("s3a://bucket/tables/a.parquet", "hdfs://name:8020/tables/a.parquet"):
        _, inner, prefix = catalog.filesystem(uri)
        assert prefix + inner == uri
    assert opened[0] == "s3://bucket/tables/a.parquet"
