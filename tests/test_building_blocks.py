"""Small building blocks, and reports over zones and points of interest, by value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.columns import euclidean, nearest_index, safe_ratio, time_parts
from cabflow.functions.geometry import from_web_mercator, to_web_mercator
from cabflow.plans import enrichment, ingest, yellow_reports
from cabflow.schema import POI_CATEGORIES, POI_FLAG_COLUMNS
from tests.oracle import assert_same_rows, duck, rows_of_spark


def test_column_helpers(spark):
    t = dt.datetime(2024, 2, 29, 23, 59, 1)
    parts = spark.range(1).select(*[c.alias(n) for n, c in time_parts(F.lit(t)).items()]).first()
    assert tuple(parts) == (2024, 2, 23, t.date(), dt.date(2024, 2, 1), "2024-02")
    rows = spark.createDataFrame([(1.0, 8.0), (1.0, 0.0), (None, 2.0), (-5.0, 2.0)], "a double, b double")
    found = rows.select(safe_ratio(F.col("a"), F.col("b")), safe_ratio(F.col("a"), F.col("b"), 2)).collect()
    assert [tuple(r) for r in found] == [(0.125, 0.12), (None, None), (None, None), (-2.5, -2.5)]
    arrays = spark.range(1).select(F.array(*map(F.lit, (1.0, 2.0, 3.0))).alias("a"), F.array(*map(F.lit, (1.0, 5.0, 7.0))).alias("b"))
    assert arrays.select(euclidean(F.col("a"), F.col("b"))).first()[0] == 5.0
    assert arrays.select(nearest_index(F.array(*map(F.lit, (4.0, 1.0, 1.0))))).first()[0] == 1
    ring = spark.range(1).select(F.array(F.struct(F.lit(-73.98).alias("x"), F.lit(40.75).alias("y"))).alias("ring"))
    projected = ring.select(to_web_mercator(F.col("ring")).alias("ring"))
    back = projected.select(from_web_mercator(F.col("ring"))).first()[0][0]
    assert abs(back[0] + 73.98) < 1e-9 and abs(back[1] - 40.75) < 1e-9 and abs(projected.first()[0][0][0] + 8235416.0) < 20


def test_augmented_yellow_trips(spark, small, scratch_dir):
    con = duck(small)
    con.register("lookup", enrichment.poi_zone_lookup(spark, small).toPandas())
    found = enrichment.augment_yellow_trips(spark, small, out=scratch_dir + "/out").cache()
    flags = ", ".join(f"coalesce({side}.has_{c}, false) AS is_{c}_{side}" for side in "pd" for c in POI_CATEGORIES)
    sql = f"""SELECT y.*, {flags} FROM ({ingest.YELLOW_PREPROCESS_SQL}) y
              LEFT JOIN lookup p ON p.location_id = pulocationid LEFT JOIN lookup d ON d.location_id = dolocationid"""
    names = [d[0] for d in con.execute(sql).description]
    assert_same_rows(found.select(*names), con, sql)
    share = {r["flag"]: r["pct"] for r in yellow_reports.poi_trip_share(spark, small).collect()}
    want = con.execute(f"SELECT {', '.join(f'100 * avg({f}::INT)' for f in POI_FLAG_COLUMNS)} FROM ({sql})").fetchone()
    assert share.keys() == set(POI_FLAG_COLUMNS) and all(abs(share[f] - w) < 1e-9 for f, w in zip(POI_FLAG_COLUMNS, want))
    days = {r["weather_date"]: r for r in spark.read.parquet(small + "/weather_daily.parquet").groupBy("weather_date").count().collect()}
    rows = found.select("tpep_pickup_datetime", "pickup_date", "is_holiday", "holiday_name", "avg_temp_c").collect()
    calendar = {r["holiday_date"] for r in enrichment.holiday_calendar(spark, small).collect()}
    for at, day, holiday, name, warm in rows:
        assert day == at.date() and holiday == (day in calendar) == (name is not None) and (warm is None or day in days)
    assert rows_of_spark(found.agg(F.count("*")))[0][0] == con.execute(f"SELECT count(*) FROM ({ingest.YELLOW_PREPROCESS_SQL})").fetchone()[0]
