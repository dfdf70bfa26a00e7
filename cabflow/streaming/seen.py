"""Redelivered messages, told by the ranges of offsets seen before.

The offsets of a topic partition run on almost without gaps, so what a stream
has read is a few ranges per partition, however long it runs. A late first
copy of a message lies outside them and is kept; a repeat lies inside and is
dropped, however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.streaming.messages import MESSAGE_KEY

#: Offsets in one window while ranges are found, so that a busy topic partition is spread over tasks.
BLOCK_OFFSETS = 100_000


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Unbroken runs of offsets: ``topic, partition, first, last``, cut where a new block of offsets begins."""
    block = F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS))
    run = F.col("offset") - F.row_number().over(Window.partitionBy("topic", "partition", "_block").orderBy("offset"))
    return (messages.select(*MESSAGE_KEY).distinct().withColumn("_block", block).withColumn("_run", run)
            .groupBy("topic", "partition", "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .drop("_block", "_run"))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Joins ranges of a topic partition that touch or overlap."""
    before = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(before))
            .groupBy("topic", "partition", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_range"))


def new_messages(batch: DataFrame, path: str, epoch: int) -> DataFrame:
    """The messages of a micro-batch that no earlier one held, each once.

    The ranges seen so far are stored under ``path``. Two folders take turns,
    so a micro-batch that runs again finds what it found the first time.
    """
    ranges = offset_ranges(batch)
    fresh = batch.dropDuplicates(list(MESSAGE_KEY))
    if epoch:
        seen = batch.sparkSession.read.parquet(f"{path}/{(epoch - 1) % 2}")
        ranges = ranges.unionByName(seen)
        m, s = fresh.alias("m"), seen.alias("s")
        inside = F.col("m.offset").between(F.col("s.first"), F.col("s.last"))
        fresh = m.join(s, F.col("m.topic").eqNullSafe(F.col("s.topic"))
                       & F.col("m.partition").eqNullSafe(F.col("s.partition")) & inside, "left_anti")
    joined_ranges(ranges).write.mode("overwrite").parquet(f"{path}/{epoch % 2}")
    return fresh
