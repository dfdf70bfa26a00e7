"""Market share reports and the origin-destination graph."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabflow.plans import market_share


def test_shares_sum_to_one(spark, small):
    daily = market_share.daily_market_share(spark, small)
    off = daily.where((F.col("total") > 0) & (F.abs(
        F.col("yellow_share") + F.col("green_share") + F.col("fhvhv_total_share") - 1) > 1e-9))
    assert off.count() == 0


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src int, dst int, weight long")


def _vertices(spark, ids, no_centroid=()):
    return spark.createDataFrame(
        [(i, f"z{i}", "Manhattan" if i % 2 else "Queens", None if i in no_centroid else float(i),
          None if i in no_centroid else 1.0) for i in ids],
        "location_id int, zone_name string, borough string, centroid_lon double, centroid_lat double")
