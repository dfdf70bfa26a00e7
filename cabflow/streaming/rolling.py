"""Rolling statistics over the last n messages of a borough or a pickup zone.

Two policies: per borough, a missing value counts as 0 and the window is
the last n messages; per zone, missing values are skipped and each
attribute keeps its own last n valid values. The batch forms use the
skew-safe row windows of :mod:`cabflow.operators.sequence`. A stream uses the
same windows: each micro-batch stores the last n - 1 rows of every key, and the
next one starts from them. A stream that comes in order of arrival so gives the
rows of the batch form, whatever its micro-batch sizes and restarts. Messages
that come late are kept and count as the newest. A busy key is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.enrich import with_borough
from cabflow.operators.sequence import rolling_stats
from cabflow.streaming.messages import ARRIVAL_ORDER, MESSAGE_KEY

ATTRIBUTES = ("trip_distance", "passenger_count", "total_amount")
WINDOW = 100

# Adds the statistics of the last n rows: (rows, keys, values, n) -> rows with statistics.
Roll = Callable[[DataFrame, list[str], list[str], int], DataFrame]


def stats_fields(attrs=ATTRIBUTES) -> list[T.StructField]:
    out = []
    for a in attrs:
        out += [T.StructField(f"{a}_mean", T.DoubleType()), T.StructField(f"{a}_std", T.DoubleType()),
                T.StructField(f"{a}_count", T.IntegerType())]
    return out


def output_schema(key_name: str) -> T.StructType:
    return T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
        T.StructField(key_name, T.StringType()), *stats_fields()])


def _location(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("pulocationid").cast("string"), F.lit("Unknown"))


def roll_all(rows: DataFrame, keys: list[str], values: list[str], n: int) -> DataFrame:
    """Rolls over all rows of a table."""
    return rolling_stats(rows, keys, list(ARRIVAL_ORDER), values, n)


def roll_on(path: str, epoch: int) -> Roll:
    """Rolls over the rows of one micro-batch, starting from what the one before it left under ``path``.

    Two folders take turns, so a micro-batch that runs again finds what it
    found the first time.
    """
    def roll(rows: DataFrame, keys: list[str], values: list[str], n: int) -> DataFrame:
        order = ["epoch", *ARRIVAL_ORDER]
        rows = rows.withColumn("epoch", F.lit(epoch).cast("long"))
        if epoch:
            rows = rows.unionByName(rows.sparkSession.read.parquet(f"{path}/{(epoch - 1) % 2}"))
        newest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
        (rows.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") < n).drop("_back")
             .write.mode("overwrite").parquet(f"{path}/{epoch % 2}"))
        return rolling_stats(rows, keys, order, values, n).where(F.col("epoch") == epoch).drop("epoch")

    return roll


def rolling_borough_stats(valid: DataFrame, zones: DataFrame, n: int = WINDOW, roll: Roll = roll_all) -> DataFrame:
    """Per message: stats of the borough's last n messages (missing values as 0)."""
    df = with_borough(valid, zones, "pulocationid").select(
        "borough", *MESSAGE_KEY, "msg_timestamp", "event_time",
        *[F.coalesce(F.col(a).cast("double"), F.lit(0.0)).alias(a) for a in ATTRIBUTES])
    out = roll(df, ["borough"], list(ATTRIBUTES), n)
    return out.select(*[f.name for f in output_schema("borough").fields])


def rolling_location_stats(valid: DataFrame, n: int = WINDOW, roll: Roll = roll_all) -> DataFrame:
    """Per message: stats of the zone's last n valid values of each attribute (missing skipped)."""
    base = valid.select(*MESSAGE_KEY, "msg_timestamp", "event_time", _location(valid).alias("location"),
                        *[F.col(a).cast("double").alias(a) for a in ATTRIBUTES])
    long = base.unpivot([*MESSAGE_KEY, "msg_timestamp", "location"], list(ATTRIBUTES), "attr", "value")
    long = long.where(F.col("value").isNotNull())
    rolled = roll(long, ["location", "attr"], ["value"], n)
    aggs = []
    for a in ATTRIBUTES:
        for s in ("mean", "std", "count"):
            aggs.append(F.max(F.when(F.col("attr") == a, F.col(f"value_{s}"))).alias(f"{a}_{s}"))
    wide = rolled.groupBy(*MESSAGE_KEY).agg(*aggs)
    out = base.select(*MESSAGE_KEY, "event_time", "location").join(wide, list(MESSAGE_KEY), "left")
    return out.select(*[f.name for f in output_schema("location").fields])
