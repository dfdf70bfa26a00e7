"""Daily origin-destination demand models per service."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import models
from cabflow.plans import enrichment
from cabflow.session import dataset_path
from cabflow.sources.sinks import write_csv, write_parquet

GLOBAL = "GLOBAL"
PARALLEL_FITS = 8


def demand_features(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Daily zone-pair demand table of one year."""
    return models.demand_features(enrichment.flagged_trips(spark, root), year)


def demand_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    split = models.split_train_test(demand_features(spark, root))
    return split.select(*models.KEY, "is_test")


def standardize_demand_features(spark: SparkSession, root: str) -> DataFrame:
    split = models.split_train_test(demand_features(spark, root))
    return models.standardize(split).select(*models.KEY, "is_test", "trip_count", "z")


def _scores(spark: SparkSession, root: str, model_names, with_global: bool) -> list[tuple]:
    """Fits every model on every group, several at a time: a single fit is many short jobs that leave most cores idle.

    The scaled table is stored first, each group in a folder of its own with as many files as its size asks for, so that no
    fit runs over partitions without rows of its group, and the many plans of a fit begin at a file. The driver keeps every
    plan, and each task of the thousands of jobs of a fit reports to it.
    """
    path = dataset_path(spark, root, "demand_split")
    write_parquet(models.split_train_test(demand_features(spark, root)), path)
    rows = spark.read.parquet(path)
    names = sorted(r[0] for r in rows.select("service").distinct().collect())
    grouped = rows.withColumn("_group", F.col("service"))
    if with_global:
        names.append(GLOBAL)
        grouped = grouped.union(rows.withColumn("_group", F.lit(GLOBAL)))
    path = dataset_path(spark, root, "demand_scaled")
    write_parquet(models.standardize(grouped, group="_group"), path, partition_by=["_group"])
    scaled = spark.read.parquet(path)
    tasks = [(name, model, scaled.where(F.col("_group") == name).drop("_group")) for name in names for model in model_names]

    def fit(task):
        name, model, scaled = task
        return name, model, models.fit_and_score(scaled, model)

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(fit), tasks))


def _frame(spark, rows, cols):
    data = [tuple([name, model][: 2 if "model" in cols else 1] + [s[c] for c in cols[2 if "model" in cols else 1:]])
            for name, model, s in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {'string' if c in ('service', 'model') else ('bigint' if c.startswith('n_') else 'double')}" for c in cols))


def fit_linear_demand(spark: SparkSession, root: str) -> DataFrame:
    rows = _scores(spark, root, ["linear"], False)
    return _frame(spark, rows, ["service", "n_train", "n_test", "rmse_train", "rmse_test", "baseline_rmse_test"])


def fit_boosted_demand(spark: SparkSession, root: str) -> DataFrame:
    rows = _scores(spark, root, ["boosted"], False)
    return _frame(spark, rows, ["service", "n_train", "n_test", "rmse_train", "rmse_test",
                                "baseline_rmse_train", "baseline_rmse_test"])


def fit_boosted_demand_deep(spark: SparkSession, root: str) -> DataFrame:
    rows = _scores(spark, root, ["boosted_deep"], False)
    return _frame(spark, rows, ["service", "n_train", "n_test", "rmse_train", "rmse_test",
                                "baseline_rmse_train", "baseline_rmse_test"])


def compare_demand_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All three models per service and on the pooled rows; the score table is written as CSV."""
    rows = _scores(spark, root, list(models.MODELS), True)
    table = _frame(spark, rows, ["service", "model", "n_train", "n_test", "rmse_train", "rmse_test",
                                 "baseline_rmse_test", "fit_seconds"])
    out = out or dataset_path(spark, root, "model_scores")
    write_csv(table, out, single_file=True)
    return table
