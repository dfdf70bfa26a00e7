"""Geometry as Spark columns: WKT parsing, Web Mercator, shoelace sums, containment.

Shapes are ``array<array<array<struct<x, y>>>>`` (polygon, ring, vertex);
ring 0 of a polygon is its outer ring and the others are holes. Everything
is a SQL expression over arrays, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_378_137.0

# Decimal type for exact containment tests on coordinates given in degrees.
EXACT_COORD = "decimal(13,9)"

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_PATTERN = rf"(?i)^\s*POINT\s*\(\s*({_NUMBER})\s+({_NUMBER})\s*\)\s*$"


def parse_point(wkt: Column) -> tuple[Column, Column]:
    """(x, y) text of a WKT ``POINT (x y)``; empty strings when it is not one."""
    return F.regexp_extract(wkt, POINT_PATTERN, 1), F.regexp_extract(wkt, POINT_PATTERN, 2)


def multipolygon_text(wkt: Column) -> Column:
    """``array<array<array<string>>>`` of 'x y' vertex texts from MULTIPOLYGON or POLYGON WKT."""
    t = F.trim(wkt)
    inner = F.regexp_extract(t, r"(?is)^[A-Z]+\s*\((.*)\)\s*$", 1)
    inner = F.when(F.upper(t).startswith("MULTIPOLYGON"), inner).otherwise(
        F.concat(F.lit("("), inner, F.lit(")")))
    polygons = F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")
    return F.transform(
        polygons,
        lambda p: F.transform(
            F.split(F.regexp_replace(p, r"^\s*\(\s*\(|\)\s*\)\s*$", ""), r"\)\s*,\s*\("),
            lambda r: F.split(F.trim(r), r"\s*,\s*")))


def vertices(polygon_text: Column, cast_to: str = "double") -> Column:
    """Vertex texts to structs of numbers of type ``cast_to``."""
    def vertex(v):
        parts = F.split(F.trim(v), r"\s+")
        return F.struct(parts[0].cast(cast_to).alias("x"), parts[1].cast(cast_to).alias("y"))
    return F.transform(polygon_text, lambda poly: F.transform(poly, lambda ring: F.transform(ring, vertex)))


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(3.141592653589793 / 4) + F.radians(lat) / 2))


def to_web_mercator(ring: Column) -> Column:
    """Projects a ring of lon/lat vertices to EPSG:3857 metres."""
    return F.transform(ring, lambda v: F.struct(mercator_x(v["x"]).alias("x"), mercator_y(v["y"]).alias("y")))


def from_web_mercator(ring: Column) -> Column:
    """Inverse projection of a ring from EPSG:3857 metres to lon/lat degrees."""
    return F.transform(ring, lambda v: F.struct(
        F.degrees(v["x"] / F.lit(EARTH_RADIUS_M)).alias("x"),
        F.degrees(F.lit(2.0) * F.atan(F.exp(v["y"] / F.lit(EARTH_RADIUS_M)))
                  - F.lit(3.141592653589793 / 2)).alias("y")))


def _edge_sum(ring: Column, term) -> Column:
    """Sum over the ring's edges (i, i+1 mod n) of ``term(a, b)`` with a local origin."""
    n = F.size(ring)
    o = ring[0]
    def at(i):
        v = F.get(ring, i)
        return F.struct((v["x"] - o["x"]).alias("x"), (v["y"] - o["y"]).alias("y"))
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0),
                       lambda acc, i: acc + term(at(i), at(F.pmod(i + 1, n))))


def signed_area(ring: Column) -> Column:
    """Shoelace signed area (positive for counter-clockwise rings)."""
    return _edge_sum(ring, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]) / F.lit(2.0)


def centroid_moments(ring: Column) -> tuple[Column, Column]:
    """Signed first moments (sum of (xa + xb) * cross / 6) relative to the ring's first vertex."""
    mx = _edge_sum(ring, lambda a, b: (a["x"] + b["x"]) * (a["x"] * b["y"] - b["x"] * a["y"])) / F.lit(6.0)
    my = _edge_sum(ring, lambda a, b: (a["y"] + b["y"]) * (a["x"] * b["y"] - b["x"] * a["y"])) / F.lit(6.0)
    return mx, my


def ring_position(ring: Column, px: Column, py: Column) -> Column:
    """1 if (px, py) is strictly inside the ring, 0 on its boundary, -1 outside.

    Even-odd ray casting written with cross products only (no division), so
    with decimal coordinates the test is exact, including points on edges
    and vertices.
    """
    n = F.size(ring)

    def cross(a, b):
        return (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])

    def edge(i):
        return F.get(ring, i), F.get(ring, F.pmod(i + 1, n))

    def on_edge(i):
        a, b = edge(i)
        return ((cross(a, b) == 0)
                & px.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"]))
                & py.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"])))

    def crosses(i):
        a, b = edge(i)
        straddles = (a["y"] > py) != (b["y"] > py)
        return F.when(straddles & ((cross(a, b) > 0) == (b["y"] > a["y"])), F.lit(1)).otherwise(F.lit(0))

    idx = F.sequence(F.lit(0), n - 1)
    boundary = F.exists(idx, on_edge)
    count = F.aggregate(idx, F.lit(0), lambda acc, i: acc + crosses(i))
    return F.when(boundary, F.lit(0)).when(F.pmod(count, F.lit(2)) == 1, F.lit(1)).otherwise(F.lit(-1))


def bbox(polygon: Column) -> Column:
    """struct(min_x, min_y, max_x, max_y) of a polygon's outer ring."""
    outer = polygon[0]
    xs = F.transform(outer, lambda v: v["x"])
    ys = F.transform(outer, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))
