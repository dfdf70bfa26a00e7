"""Positions and rolling windows on input large enough for Spark to sample its ranges."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.operators.sequence import positions_within


def test_positions_equal_plain_window_on_large_input(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("key"), F.xxhash64("id").alias("at"), "id",
        F.repeat(F.lit("payload"), (F.col("id") % 9).cast("int")).alias("note"))
    plain = F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    found = positions_within(rows, ["key"], ["at", "id"])
    assert found.withColumn("want", plain).where("pos <> want").count() == 0
    assert found.count() == 300_000
