"""Holiday calendar, weather and POI enrichment, zone geometry."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cabflow.operators import calendar, enrich, geo
from cabflow.plans import enrichment, ingest

RULE_SCHEMA = ("rule_id long, holiday_name string, scope string, kind string, month int, day int, "
               "weekday int, nth int, observed_shift boolean, first_year int, last_year int")


def test_calendar_rules(spark):
    rules = spark.createDataFrame([
        (1, "New Start", "federal", "fixed", 1, 1, None, None, True, 1900, None),
        (2, "Third Monday", "federal", "nth_weekday", 1, None, 0, 3, False, 1900, None),
        (3, "Last Monday", "federal", "last_weekday", 5, None, 0, None, False, 1900, None),
        (4, "Same Day", "state", "fixed", 1, 1, None, None, False, 1900, None),
        (5, "Leap", "state", "fixed", 2, 29, None, None, False, 1900, None),
        (6, "Retired", "state", "fixed", 3, 3, None, None, False, 1900, 2020),
    ], RULE_SCHEMA)
    cal = calendar.holiday_calendar(rules, 2021, 2022)
    got = {(r["holiday_date"], r["holiday_name"], r["observed"]) for r in cal.collect()}
    d = dt.date
    # 2022-01-01 is a Saturday: observed on Friday 2021-12-31
    assert (d(2022, 1, 1), "New Start", False) in got
    assert (d(2021, 12, 31), "New Start (observed)", True) in got
    assert (d(2021, 1, 18), "Third Monday", False) in got
    assert (d(2022, 5, 30), "Last Monday", False) in got
    assert (d(2021, 1, 1), "Same Day", False) in got
    assert not any(name == "Leap" for _, name, _ in got)
    assert not any(name == "Retired" and day.year > 2020 for day, name, _ in got)
    by_date = calendar.holidays_by_date(cal).where(F.col("pickup_date") == d(2021, 1, 1)).first()
    assert by_date["holiday_name"] == "New Start; Same Day"


def test_enrichment_keeps_row_count(spark, odd):
    clean = ingest.clean_trips(spark, odd)
    enriched = enrichment.enriched_trips(spark, odd)
    flagged = enrichment.flagged_trips(spark, odd)
    n = clean.count()
    assert enriched.count() == n and flagged.count() == n
    assert flagged.where(F.col("is_holiday").isNull()).count() == 0
    assert flagged.where(F.col("is_museum_p").isNull() | F.col("is_museum_d").isNull()).count() == 0


def test_weather_mean_of_readings(spark):
    w = spark.createDataFrame([
        (dt.date(2024, 1, 1), 1.0, float("nan"), None),
        (dt.date(2024, 1, 1), 3.0, 2.0, 5.0),
        (dt.date(2024, 1, 2), None, None, None),
    ], "weather_date date, avg_temp_c double, precip_mm double, wind_speed_km_h double")
    days = {r["pickup_date"]: r for r in enrich.daily_weather(w).collect()}
    assert days[dt.date(2024, 1, 1)]["avg_temp_c"] == 2.0
    assert days[dt.date(2024, 1, 1)]["precip_mm"] == 2.0
    assert days[dt.date(2024, 1, 2)]["avg_temp_c"] is None


SQUARE = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((10 10, 11 10, 11 11, 10 11, 10 10)))"
CONCAVE = "MULTIPOLYGON (((20 0, 26 0, 26 6, 23 3, 20 6, 20 0)))"


def _zones(spark):
    return spark.createDataFrame([(1, "A", "Zone A", "x", SQUARE), (2, "B", "Zone B", "x", CONCAVE),
                                  (3, "C", "Zone C", "x", None)],
                                 "LocationID long, Borough string, Zone string, service_zone string, geometry_wkt string")


def test_zone_geometry_planar_moments(spark):
    g = {r["location_id"]: r for r in geo.zone_geometry(_zones(spark)).collect()}
    assert set(g) == {1, 2}
    assert g[1]["n_polygons"] == 2
    # centroid of (16 - 1) area square with a hole plus a unit island
    cx = (16 * 2 - 1 * 1.5 + 1 * 10.5) / 16
    assert math.isclose(g[1]["centroid_lon"], cx, rel_tol=1e-12)
    r = 6378137.0
    def merc_area(x0, x1, y0, y1):
        y = lambda v: r * math.log(math.tan(math.pi / 4 + math.radians(v) / 2))
        return r * math.radians(x1 - x0) * (y(y1) - y(y0))
    expected = (merc_area(0, 4, 0, 4) - merc_area(1, 2, 1, 2) + merc_area(10, 11, 10, 11)) / 1e6
    assert math.isclose(g[1]["area_km2"], expected, rel_tol=1e-9)


def test_points_in_zones_strict(spark):
    pois = spark.createDataFrame([
        (1, "museum", "POINT (3 3)", None, None),       # inside
        (2, "museum", "POINT (4 2)", None, None),       # on an edge
        (3, "museum", "POINT (0 0)", None, None),       # on a vertex
        (4, "museum", "POINT (1.5 1.5)", None, None),   # in the hole
        (5, "museum", "point(10.5   10.5)", None, None),  # on the island, odd spacing
        (6, "college", None, 23.0, 1.0),                # inside the concave zone, from columns
        (7, "college", None, 23.0, 4.0),                # in the notch of the concave zone
        (8, "college", "POINT EMPTY", 3.0, 3.0),        # unreadable geometry
        (9, "college", None, float("nan"), 1.0),        # unreadable coordinates
        (10, "museum", "POINT (2 3)", None, None),      # inside, integer coordinates
        (1, "museum", "POINT (3 3)", None, None),       # repeated row
    ], "poi_id long, category string, the_geom string, longitude double, latitude double")
    got = {(r["poi_id"], r["location_id"]) for r in geo.points_in_zones(geo.poi_points(pois), _zones(spark)).collect()}
    assert got == {(1, 1), (5, 1), (6, 2), (10, 1)}


def test_poi_lookup_and_flags(spark):
    located = spark.createDataFrame([(1, "museum", 0.0, 0.0, 7), (2, "college", 0.0, 0.0, 7),
                                     (3, "park", 0.0, 0.0, 8)],
                                    "poi_id long, category string, longitude double, latitude double, location_id int")
    lookup = geo.poi_lookup(located)
    assert [tuple(r) for r in lookup.collect()] == [(7, False, True, True, False)]
    trips = spark.createDataFrame([(7, None), (None, 7), (5, 7)], "pulocationid int, dolocationid int")
    flags = enrich.with_poi_flags(trips, lookup).collect()
    got = sorted((r["pulocationid"] or 0, r["dolocationid"] or 0, r["is_museum_p"], r["is_museum_d"]) for r in flags)
    assert got == [(0, 7, False, True), (5, 7, False, True), (7, 0, True, False)]


def test_poi_zone_lookup_matches_brute_force(spark, small):
    """Every located POI really lies inside its zone by an independent ray test in Python."""
    located = enrichment.poi_points_in_zones(spark, small).collect()
    assert located
    zones = {r["LocationID"]: r["geometry_wkt"] for r in
             spark.read.parquet(small + "/taxi_zones.parquet").collect() if r["geometry_wkt"]}
    import re
    for r in located[:50]:
        wkt = zones[r["location_id"]]
        rings = [[tuple(map(float, v.split())) for v in ring.split(",")]
                 for ring in re.findall(r"\(([^()]+)\)", wkt)]
        crossings = 0
        for ring in rings:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if (ay > r["latitude"]) != (by > r["latitude"]):
                    x = ax + (r["latitude"] - ay) * (bx - ax) / (by - ay)
                    crossings += x > r["longitude"]
        assert crossings % 2 == 1
