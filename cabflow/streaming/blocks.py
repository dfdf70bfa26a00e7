"""Blocks of arrivals put in order of event time, over a table or a stream.

A stream passes on a block as soon as it is full. The messages of an
unfinished block wait in a table for the next micro-batch, together with how
far each topic partition has come, so block numbers run on over micro-batches
and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.sequence import positions_within

PARTITION = ["topic", "partition"]
COLUMNS = ["topic", "partition", "offset", "block", "position", "event_time"]
SCHEMA = "topic string, partition int, offset long, block long, position int, event_time timestamp_ntz"


def _in_order(numbered: DataFrame, size: int) -> DataFrame:
    """Blocks of ``size`` numbers ``_n``, each sorted by event time; ties keep their order of arrival."""
    blocked = numbered.withColumn("block", F.floor((F.col("_n") - 1) / F.lit(size)).cast("long"))
    by_time = Window.partitionBy(*PARTITION, "block").orderBy("event_time", "offset")
    return blocked.withColumn("position", F.row_number().over(by_time).cast("int")).select(*COLUMNS)


def reorder_blocks(valid: DataFrame, size: int = 100) -> DataFrame:
    """Blocks of ``size`` arrivals per topic partition, each sorted by event time."""
    return _in_order(positions_within(valid, PARTITION, ["offset"], "_n"), size)


def reorder_batch(valid: DataFrame, path: str, epoch: int, size: int = 100) -> DataFrame:
    """The blocks that a micro-batch completes, in order of event time.

    A source hands on each topic partition in order of its offsets, as a
    broker does, so messages up to the last offset of earlier micro-batches are
    repeats and are dropped. What waits is stored under ``path``, in two folders
    that take turns.
    """
    spark = valid.sparkSession
    now, before = f"{path}/{epoch % 2}", f"{path}/{(epoch - 1) % 2}"
    new = valid.select(*PARTITION, "offset", "event_time").dropDuplicates([*PARTITION, "offset"])
    if epoch:
        reached = spark.read.parquet(before + "/reached").select(*PARTITION, "count", "last")
        new = new.join(reached, PARTITION, "left").where("last is null or offset > last")
    else:
        new = new.withColumn("count", F.lit(0).cast("long"))
    new = positions_within(new, PARTITION, ["offset"], "_n")
    new = new.select(*PARTITION, "offset", "event_time", (F.col("_n") + F.coalesce("count", F.lit(0))).alias("_n"))
    far = new.groupBy(*PARTITION).agg(F.max("_n").alias("count"), F.max("offset").alias("last"))
    if epoch:
        new = new.unionByName(spark.read.parquet(before + "/waiting"))
        far = far.unionByName(reached).groupBy(*PARTITION).agg(F.max("count").alias("count"), F.max("last").alias("last"))
    far.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(now + "/reached")
    full = F.floor(F.col("count") / F.lit(size)) * size
    known = new.join(spark.read.parquet(now + "/reached").select(*PARTITION, full.alias("_full")), PARTITION)
    known.where("_n > _full").drop("_full").write.mode("overwrite").parquet(now + "/waiting")
    return _in_order(known.where("_n <= _full"), size)


def waiting_blocks(spark: SparkSession, path: str, size: int = 100) -> DataFrame:
    """The unfinished blocks after the last micro-batch, as they would be passed on if the stream ended there."""
    last = spark.read.parquet(f"{path}/*/reached").agg(F.max("epoch")).first()[0]
    return _in_order(spark.read.parquet(f"{path}/{(last or 0) % 2}/waiting"), size)
