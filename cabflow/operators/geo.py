"""Zone shapes, areas, centroids and the points-of-interest spatial join.

Spark has no containment or area functions for WKT, so shapes are parsed
into nested arrays and measured with shoelace sums; containment uses an
exact even-odd test on decimal coordinates. The spatial join is an
equi-join on grid cells: each zone polygon is listed under every cell its
bounding box touches, each point under its own cell, and only those
candidate pairs are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.geometry import (
    EXACT_COORD, bbox, centroid_moments, multipolygon_text, parse_point, ring_position,
    signed_area, to_web_mercator, vertices,
)
from cabflow.schema import POI_CATEGORIES

# Grid cell edge in degrees for the spatial join.
GRID_DEGREES = 0.02


def zone_polygons(zones: DataFrame, coord_type: str = "double") -> DataFrame:
    """One row per polygon of every zone row: location_id, polygon (rings of vertices)."""
    parsed = (zones.where(F.col("geometry_wkt").isNotNull())
                   .select(F.col("LocationID").cast("int").alias("location_id"),
                           vertices(multipolygon_text(F.col("geometry_wkt")), coord_type).alias("shape")))
    return parsed.select("location_id", F.explode("shape").alias("polygon"))


def zone_geometry(zones: DataFrame) -> DataFrame:
    """Per zone id with a shape: borough, name, polygon count, area in km² and centroid.

    Rows sharing an id form one shape. The area is measured in Web Mercator
    (outer rings minus holes); the centroid is the area-weighted centroid in
    longitude/latitude, holes subtracted.
    """
    rings = (zone_polygons(zones)
             .select("location_id", F.posexplode("polygon").alias("ring_index", "ring")))
    signed = signed_area(F.col("ring"))
    mx, my = centroid_moments(F.col("ring"))
    role = F.when(F.col("ring_index") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    measured = rings.select(
        "location_id", "ring_index", role.alias("role"),
        F.abs(signed_area(to_web_mercator(F.col("ring")))).alias("merc_area"),
        F.abs(signed).alias("area"),
        (F.try_divide(mx, signed) + F.col("ring")[0]["x"]).alias("cx"),
        (F.try_divide(my, signed) + F.col("ring")[0]["y"]).alias("cy"))
    w = F.col("role") * F.col("area")
    shapes = measured.groupBy("location_id").agg(
        F.count_if(F.col("ring_index") == 0).cast("int").alias("n_polygons"),
        (F.sum(F.col("role") * F.col("merc_area")) / F.lit(1e6)).alias("area_km2"),
        F.try_divide(F.sum(F.when(F.col("area") > 0, w * F.col("cx"))), F.sum(w)).alias("centroid_lon"),
        F.try_divide(F.sum(F.when(F.col("area") > 0, w * F.col("cy"))), F.sum(w)).alias("centroid_lat"))
    names = zones.groupBy(F.col("LocationID").cast("int").alias("location_id")).agg(
        F.min("Borough").alias("borough"), F.min("Zone").alias("zone_name"))
    return (shapes.join(names, "location_id", "left")
                  .select("location_id", "borough", "zone_name", "n_polygons", "area_km2",
                          "centroid_lon", "centroid_lat"))


def poi_points(pois: DataFrame) -> DataFrame:
    """poi_id, category, lon/lat as text-exact decimals and as doubles.

    The point comes from ``the_geom`` (WKT ``POINT (lon lat)``, any case and
    spacing) when it is non-null, else from ``longitude`` / ``latitude``.
    Rows without a readable point are left out.
    """
    cols = [c.lower() for c in pois.columns]
    gx, gy = parse_point(F.col("the_geom")) if "the_geom" in cols else (F.lit(""), F.lit(""))
    has_geom = F.col("the_geom").isNotNull() if "the_geom" in cols else F.lit(False)
    lon = F.col("longitude").cast("double") if "longitude" in cols else F.lit(None).cast("double")
    lat = F.col("latitude").cast("double") if "latitude" in cols else F.lit(None).cast("double")
    if "the_geom" not in cols and "longitude" not in cols:
        raise ValueError("points need a the_geom column or longitude and latitude columns")
    lon_ok = F.when(~F.isnan(lon), lon)
    lat_ok = F.when(~F.isnan(lat), lat)
    x_text = F.when(has_geom, F.when(gx != "", gx)).otherwise(lon_ok.cast("string"))
    y_text = F.when(has_geom, F.when(gy != "", gy)).otherwise(lat_ok.cast("string"))
    pts = pois.select(
        F.col("poi_id").cast("bigint").alias("poi_id"), "category",
        F.when(has_geom, x_text.try_cast("double")).otherwise(lon_ok).alias("longitude"),
        F.when(has_geom, y_text.try_cast("double")).otherwise(lat_ok).alias("latitude"),
        x_text.try_cast(EXACT_COORD).alias("px"), y_text.try_cast(EXACT_COORD).alias("py"))
    return pts.where(F.col("px").isNotNull() & F.col("py").isNotNull()
                     & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def _cells(lo: str, hi: str) -> F.Column:
    return F.sequence(F.floor(F.col(lo) / GRID_DEGREES).cast("int"),
                      F.floor(F.col(hi) / GRID_DEGREES).cast("int"))


def points_in_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Each point strictly inside a zone shape, with that zone's ``location_id``.

    Points on an edge or vertex, in a hole or outside every shape get no
    zone and are left out. One row per distinct (poi_id, category,
    longitude, latitude).
    """
    polys = zone_polygons(zones, EXACT_COORD).withColumn("box", bbox(F.col("polygon")))
    polys = polys.select("location_id", "polygon", "box.*")
    indexed = (polys.withColumn("cx", F.explode(_cells("min_x", "max_x")))
                    .withColumn("cy", F.explode(_cells("min_y", "max_y"))))
    pts = (points.dropDuplicates(["poi_id", "category", "longitude", "latitude"])
                 .withColumn("cx", F.floor(F.col("px") / GRID_DEGREES).cast("int"))
                 .withColumn("cy", F.floor(F.col("py") / GRID_DEGREES).cast("int")))
    cand = pts.join(indexed, ["cx", "cy"]).where(
        F.col("px").between(F.col("min_x"), F.col("max_x"))
        & F.col("py").between(F.col("min_y"), F.col("max_y")))
    px, py = F.col("px"), F.col("py")
    outer = ring_position(F.col("polygon")[0], px, py)
    holes = F.filter(F.col("polygon"), lambda r, i: i > 0)
    in_hole = F.exists(holes, lambda r: ring_position(r, px, py) >= 0)
    inside = cand.where((outer == 1) & ~F.coalesce(in_hole, F.lit(False)))
    return (inside.select("poi_id", "category", "longitude", "latitude", "location_id")
                  .dropDuplicates(["poi_id", "category", "longitude", "latitude"]))


def poi_zones(located: DataFrame) -> DataFrame:
    """Distinct (category, location_id) pairs holding at least one POI."""
    return located.select("category", "location_id").distinct()


def poi_lookup(located: DataFrame, categories=POI_CATEGORIES) -> DataFrame:
    """One row per zone holding a POI of the given categories, with a flag per category."""
    kept = poi_zones(located).where(F.col("category").isin(*categories))
    return kept.groupBy("location_id").agg(
        *[F.bool_or(F.col("category") == c).alias(f"has_{c}") for c in categories])
