"""Profile reports and ingest jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.operators import quality
from cabflow.plans import ingest, profile
from tests.oracle import assert_same_rows, duck

CASES = [
    (profile.trips_per_service, profile.TRIPS_PER_SERVICE_SQL),
    (profile.trips_per_year, profile.TRIPS_PER_YEAR_SQL),
    (profile.avg_distance_per_year, profile.AVG_DISTANCE_PER_YEAR_SQL),
    (profile.avg_fare_per_year, profile.AVG_FARE_PER_YEAR_SQL),
    (profile.trips_per_month, profile.TRIPS_PER_MONTH_SQL),
    (profile.top_pickup_zones, profile.TOP_PICKUP_ZONES_SQL),
    (profile.service_year_correlation, profile.SERVICE_YEAR_CORRELATION_SQL),
    (profile.top_zone_jaccard, profile.TOP_ZONE_JACCARD_SQL),
    (profile.hourly_fare_stats, profile.HOURLY_FARE_STATS_SQL),
    (profile.service_profile_reports, profile.SERVICE_PROFILE_REPORTS_SQL),
    (ingest.canonical_trips, ingest.CANONICAL_SQL),
    (ingest.cleaning_report, ingest.CLEANING_REPORT_SQL),
    (ingest.trip_quality_flags, ingest.TRIP_QUALITY_FLAGS_SQL),
    (ingest.quality_rates, ingest.QUALITY_RATES_SQL),
    (ingest.top_quality_issues, ingest.TOP_QUALITY_ISSUES_SQL),
    (ingest.first_trips_by_time, ingest.FIRST_TRIPS_BY_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_matches_reference_sql(spark, request, copy, job, sql):
    root = request.getfixturevalue(copy)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_ingest_writes_partitions_and_is_idempotent(spark, small, scratch_dir):
    out = scratch_dir + "/clean"
    first = ingest.ingest_clean_trips(spark, small, out=out)
    n1 = first.count()
    first_parts = first.select("service", "year").distinct().count()
    again = ingest.ingest_clean_trips(spark, small, out=out)
    assert again.count() == n1
    assert_same_rows(again, duck(small), ingest.INGEST_CLEAN_TRIPS_SQL)
    # the stored table is partitioned by service and year
    parts = spark.read.parquet(out).select("service", "year").distinct().count()
    assert parts == first_parts
    # applying the rules to the output drops nothing
    assert quality.clean_trips(again).count() == n1
    report = spark.read.parquet(out + "_report")
    assert report.agg(F.sum("rows_kept")).first()[0] == n1


def test_cleaning_report_laws(spark, odd):
    rep = ingest.cleaning_report(spark, odd)
    bad = rep.where(F.col("rows_kept") + F.col("rows_dropped") != F.col("rows_read")).count()
    assert bad == 0
    kept = rep.agg(F.sum("rows_kept")).first()[0]
    assert kept == ingest.clean_trips(spark, odd).count()


def test_quality_summary_written_per_service(spark, small, scratch_dir):
    summary = ingest.quality_summary(spark, small, out=scratch_dir + "/qs")
    assert_same_rows(summary, duck(small), ingest.QUALITY_SUMMARY_SQL)
    back = spark.read.option("header", "true").csv(scratch_dir + "/qs")
    assert back.select("service").distinct().count() == summary.select("service").distinct().count()


def test_zero_duration_law(spark, odd):
    flags = ingest.trip_quality_flags(spark, odd)
    broken = flags.where(F.col("zero_trip_duration") !=
                         (F.col("same_pickup_dropoff") | F.col("dropoff_before_pickup")))
    assert broken.where(F.col("duration_seconds").isNotNull()).count() == 0


def test_yellow_preprocess_row_groups_and_rerun(spark, small, scratch_dir):
    import glob

    import pyarrow.parquet as pq
    out = scratch_dir + "/yp"
    n = ingest.yellow_preprocess(spark, small, out=out).count()
    df = ingest.yellow_preprocess(spark, small, out=out)
    assert df.count() == n
    assert_same_rows(df, duck(small), ingest.YELLOW_PREPROCESS_SQL)
    for path in glob.glob(out + "/year=*/*.parquet"):
        meta = pq.read_metadata(path)
        assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))


def test_validated_scan_skips_bad_files(spark, small, scratch_dir):
    """A folder with an empty file, junk bytes and drifting types reads as one table."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from cabflow.sources.files import scan_valid_parquet
    folder = scratch_dir + "/files"
    import os
    os.makedirs(folder)
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int64()), "Fare_Amount": [1.0, 2.0]}),
                   folder + "/yellow_tripdata_2020-01.parquet")
    pq.write_table(pa.table({"vendorid": pa.array([3.0], pa.float64()), "fare_amount": [3.0],
                             "extra": [0.5]}), folder + "/yellow_tripdata_2020-02.parquet")
    pq.write_table(pa.table({"vendorid": pa.array([9], pa.int64())}), folder + "/yellow_tripdata_2011-02.parquet")
    open(folder + "/yellow_tripdata_2020-03.parquet", "wb").close()
    with open(folder + "/yellow_tripdata_2020-04.parquet", "wb") as fh:
        fh.write(b"not a parquet file")  # made-up junk bytes for the test
    scan = scan_valid_parquet(spark, folder, years=(2012, 2025), lower=True)
    rows = sorted(tuple(r) for r in scan.rows.select("vendorid", "fare_amount", "extra").collect())
    assert rows == [(1.0, 1.0, None), (2.0, 2.0, None), (3.0, 3.0, 0.5)]
    status = {r["path"].rsplit("/", 1)[-1]: r["status"] for r in scan.skipped.collect()}
    assert status == {"yellow_tripdata_2020-03.parquet": "empty",
                      "yellow_tripdata_2020-04.parquet": "unreadable"}
    with pytest.raises(FileNotFoundError):
        scan_valid_parquet(spark, folder, years=(2030, 2031))


def test_second_ingest_drops_years_that_the_input_lost(spark, small, scratch_dir):
    rows, out = spark.read.parquet(small + "/yellow_trips.parquet"), scratch_dir + "/stored"
    before = ingest.yellow_preprocess(spark, small, out=out)
    assert before.where("year = 2019").count() > 0
    rows.where("year(tpep_pickup_datetime) <> 2019").write.parquet(scratch_dir + "/in/yellow_trips.parquet")
    after = ingest.yellow_preprocess(spark, scratch_dir + "/in", out=out)
    assert after.where("year = 2019").count() == 0 and after.where("year = 2020").count() > 0
