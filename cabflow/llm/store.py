"""Tables under a root folder and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import checkpoint_dir, ship_package


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts are long rows. Executor and Python worker each hold several batches at a time.
TEXTS_PER_BATCH = 2000


def prepare(spark: SparkSession) -> None:
    """Readies the session for Python over texts: ships this package and keeps Arrow batches small.

    A smaller batch size that the session already has stays.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` under ``root`` and makes this package
    importable by the session's Python workers."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A path of its own for each call, in the folder that all executors share."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back.

    Later steps then start from files that survive the loss of an executor,
    and a table that is used several times is computed once. The shuffle files
    of the write go with it, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    prepare(spark)  # for tables that did not come from read()
    path = scratch(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
