"""Monthly updates, repeated rows, routes, the demand monitor and forecasts."""

from __future__ import annotations

import glob
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.plans import forecast, ingest, profile, routes, stream_jobs, updates
from cabflow.sources import files
from tests.oracle import assert_same_frames, assert_same_rows, duck
from tests.test_streams import _split_messages


@pytest.mark.parametrize("copy", ["small", "odd"])
def test_monthly_update_equals_full_ingest(spark, request, scratch_dir, copy):
    root, out = request.getfixturevalue(copy), scratch_dir + "/store"
    report = updates.ingest_monthly_update(spark, root, out=out)
    assert_same_rows(report, duck(root), updates.INGEST_MONTHLY_UPDATE_SQL)
    want = ingest.clean_trips(spark, root)
    assert_same_frames(updates.trip_store(spark, out), want)
    stamps = {f: os.stat(f).st_mtime_ns for f in glob.glob(out + "/**/*.parquet", recursive=True)}
    updates.update_month(spark, root, "2024-01", out)  # once more
    assert_same_frames(updates.trip_store(spark, out), want)
    now = {f: os.stat(f).st_mtime_ns for f in glob.glob(out + "/**/*.parquet", recursive=True)}
    assert {f: t for f, t in stamps.items() if "2024-01" not in f}.items() <= now.items()  # other files were left alone
    assert_same_rows(spark.read.parquet(out + "_report").select("service", "source_file", "rows_read", "rows_kept", "rows_dropped"),
                     duck(root), ingest.CLEANING_REPORT_SQL)


def test_file_published_again_replaces_its_rows(spark, small, scratch_dir):
    trips = spark.read.parquet(small + "/yellow_trips.parquet")
    for name, rows in (("old", trips), ("new", trips.where("source_file not like '%2023-05%' or tpep_pickup_datetime >= '2023-05-15'"))):
        rows.write.parquet(f"{scratch_dir}/{name}/yellow_trips.parquet")
        for service in ("green", "fhv", "fhvhv"):
            os.symlink(f"{small}/{service}_trips.parquet", f"{scratch_dir}/{name}/{service}_trips.parquet")
    updates.ingest_monthly_update(spark, scratch_dir + "/old", "2023-05", scratch_dir + "/store")
    updates.update_month(spark, scratch_dir + "/new", "2023-05", scratch_dir + "/store")
    assert_same_frames(updates.trip_store(spark, scratch_dir + "/store"), ingest.clean_trips(spark, scratch_dir + "/new"))


def test_distinct_trips(spark, small, odd, scratch_dir):
    for root in (small, odd):
        found = updates.deduplicate_trips(spark, root, out=f"{scratch_dir}/{os.path.basename(root)}").cache()
        every = ingest.canonical_trips(spark, root)
        assert found.agg(F.sum("copies")).first()[0] == every.count()
        con = duck(root)
        n = sum(con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {s}_trips)").fetchone()[0]
                for s in ("yellow", "green", "fhv", "fhvhv"))
        assert found.count() == n
    # made-up rows: equal but for the kind of zero, NaN and NULL
    nan = float("nan")
    rows = spark.createDataFrame([(0.0, nan, "f"), (-0.0, nan, "f"), (0.0, None, "f"), (0.0, None, "F")],
                                 "trip_distance double, fare_amount double, source_file string")
    copies = updates.distinct_trips(rows.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz")), "yellow")
    assert sorted(r["copies"] for r in copies.collect()) == [1, 1, 2]


def test_routes(spark, small, odd):
    for root in (small, odd):
        assert_same_rows(routes.compare_routes_taxi_app(spark, root), duck(root), routes.COMPARE_ROUTES_TAXI_APP_SQL)
    # one key with most of the rows, ties, even and odd numbers of values, and none
    values = [("hot", float(i * i % 997)) for i in range(20_001)] + [("two", 1.0), ("two", 4.0), ("tie", 2.0), ("tie", 2.0), ("no", None)]
    found = {r["k"]: r["median"] for r in routes.exact_medians(spark.createDataFrame(values, "k string, value double"), ["k"]).collect()}
    assert found == pd.DataFrame(values).dropna().groupby(0)[1].median().to_dict()


def test_demand_monitor(spark, small, scratch_dir):
    con = duck(small)
    con.register("valid_messages", stream_jobs.valid_messages(spark, small).select("source", "event_time", "pulocationid").toPandas())
    root = _split_messages(spark, small, scratch_dir + "/in")
    for name in os.listdir(small):
        if not os.path.exists(f"{root}/{name}") and "messages" not in name:
            os.symlink(f"{small}/{name}", f"{root}/{name}")
    for i, name in enumerate(sorted(os.listdir(root + "/trip_messages"), reverse=True)):  # the newest messages come first
        os.utime(f"{root}/trip_messages/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    for most in (1, 2):
        got = stream_jobs.stream_demand_monitor(spark, root, out=scratch_dir + "/out", max_files_per_trigger=most)
    assert_same_rows(got, con, stream_jobs.STREAM_DEMAND_MONITOR_SQL)


def test_forecast_beats_a_constant(spark, medium):
    found = forecast.forecast_zone_demand(spark, medium).toPandas()
    zones = spark.read.parquet(medium + "/taxi_zones.parquet").select("LocationID").distinct().toPandas()["LocationID"]
    assert len(found) == 4 * 31 * len(zones) and found["forecast_trips"].between(0, 1e9).all()
    trips = ingest.clean_trips(spark, medium).where("pickup_datetime >= '2023-12-02' and pickup_datetime < '2025-01-01'").toPandas()
    trips = trips[trips["pulocationid"].isin(zones)]
    december = trips["pickup_datetime"] >= "2024-12-01"
    assert found["actual_trips"].sum() == december.sum()
    constant = trips[~december].groupby("service").size() / 365 / len(zones)
    error = lambda guess: math.sqrt(((found["actual_trips"] - guess) ** 2).mean())
    assert error(found["forecast_trips"]) <= error(found["service"].map(constant).fillna(0))


def test_table_without_rows(spark, small, scratch_dir):
    root = scratch_dir + "/tables"
    os.makedirs(root)
    for name in os.listdir(small):
        if not name.startswith("green"):
            os.symlink(f"{small}/{name}", f"{root}/{name}")
    spark.read.parquet(small + "/green_trips.parquet").limit(0).write.parquet(root + "/green_trips.parquet")
    assert_same_frames(profile.trips_per_service(spark, root), profile.trips_per_service(spark, small).where("service <> 'green'"))
    footers, known = files.read_footers(spark, files.list_parquet_files(root + "/yellow_trips.parquet")), len(files._known_footers)
    assert footers == files.read_footers(spark, files.list_parquet_files(root + "/yellow_trips.parquet")) and known == len(files._known_footers)
