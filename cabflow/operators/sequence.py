"""Arrival positions and rolling row windows that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task; when one borough or one topic partition holds a third of all
messages, that task holds a third of the data. Here the rows are instead
range-partitioned on (key, order), so a hot key is split over many tasks;
each task numbers its rows, and a small per-(task, key) count table turns
the local numbers into exact positions within the key. Rolling windows are
then computed over blocks of consecutive positions that overlap by the
window length, each block a bounded window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import checkpoint_dir

# Rows per block for rolling windows over long keys.
ROLLING_BLOCK_ROWS = 50_000


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its key by ``order``.

    ``order`` must be a total order within a key (it ends with a unique
    column). The result is exact and does not depend on the layout.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sort = [*_cols(keys), *_cols(order)]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Spark samples the ranges anew for every plan that contains them, so counts and rows
    # agree only if both are read from one stored result
    checkpoint_dir(spark)
    tagged = tagged.checkpoint()
    stats = tagged.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_pid")
    stats = stats.withColumn("_offset", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    joined = tagged.join(stats, ["_pid", *keys])
    return joined.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).drop(
        "_pid", "_mid", "_first", "_offset")


def rolling_stats(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str], n: int = 100, block_rows: int = ROLLING_BLOCK_ROWS) -> DataFrame:
    """Per row: mean, sample deviation (0 for one value) and count of each value over
    the row and up to ``n - 1`` previous rows of its key.

    NULL values must be replaced before (they are not skipped here). Output
    columns are ``<value>_mean``, ``<value>_std`` and ``<value>_count``.
    """
    if block_rows < n:
        raise ValueError("block_rows must be at least the window length")
    keys = list(keys)
    with_pos = positions_within(df, keys, order, "_pos")
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long")
    own = with_pos.withColumn("_block", block).withColumn("_ctx", F.lit(False))
    ctx = (own.where(F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= F.lit(block_rows - (n - 1)))
              .withColumn("_block", F.col("_block") + 1).withColumn("_ctx", F.lit(True)))
    both = own.unionByName(ctx) if n > 1 else own
    w = Window.partitionBy(*keys, "_block").orderBy("_pos").rowsBetween(-(n - 1), 0)
    stats = {}
    for v in values:
        stats[f"{v}_mean"] = F.avg(v).over(w)
        stats[f"{v}_std"] = F.coalesce(F.stddev_samp(v).over(w), F.lit(0.0))
        stats[f"{v}_count"] = F.count(v).over(w).cast("int")
    return both.withColumns(stats).where(~F.col("_ctx")).drop("_block", "_ctx", "_pos")
