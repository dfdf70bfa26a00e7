"""Demand models: feature table, seeded split, scaling and MLlib fits.

The feature table holds one row per (service, date, pickup zone, drop-off
zone), so it is far smaller than the trips; it is cached once and every fit
reads it. The split hashes each row's key with a seed, so it is the same on
any cluster layout. Only model parameters and scores reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schema import POI_FLAG_COLUMNS

KEY = ("service", "pickup_date", "pulocationid", "dolocationid")
MEAN_FEATURES = ("trip_distance", "avg_temp_c", "precip_mm", "wind_speed_km_h") + POI_FLAG_COLUMNS
# Feature order of the standardised vector.
FEATURE_ORDER = ("trip_distance", "pulocationid", "dolocationid", "avg_temp_c", "precip_mm",
                 "wind_speed_km_h") + POI_FLAG_COLUMNS
DISTANCE_SERVICES = ("yellow", "green")
# Ridge penalties of the linear model; the last leaves little but the mean.
PENALTIES = (0.0, 0.1, 1.0, 100.0)
FOLDS = 3


def demand_features(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trip count and feature means per (service, pickup_date, pickup zone, drop-off zone)."""
    # the range on the time itself reaches the scan, which the year of it cannot
    df = trips.where((F.col("pickup_datetime") >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
                     & (F.col("pickup_datetime") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")))
    df = df.withColumn("trip_distance", F.when(F.col("service").isin(*DISTANCE_SERVICES),
                                               F.col("trip_distance")).otherwise(F.lit(0.0)))
    df = df.withColumns({c: F.col(c).cast("double") for c in POI_FLAG_COLUMNS})
    df = df.na.drop(subset=["pickup_date", "pulocationid", "dolocationid", *MEAN_FEATURES])
    return df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("trip_count"),
                                *[F.avg(c).alias(c) for c in MEAN_FEATURES])


def split_train_test(df: DataFrame, keys: Sequence[str] = KEY, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test`` from a seeded hash of the key, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("is_test", bucket < F.lit(int(test * 1_000_000)))


def standardize(df: DataFrame, group: str = "service", cols: Sequence[str] = FEATURE_ORDER) -> DataFrame:
    """Adds ``z``: z-scores of ``cols`` with means and population deviations of the train rows.

    Fitted per ``group``; a constant feature scores 0.
    """
    train = df.where(~F.col("is_test"))
    fitted = train.groupBy(group).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    joined = df.join(F.broadcast(fitted), group, "left")  # one row per group; a shuffle would put a group in one task
    z = F.array(*[F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
                  .otherwise(F.lit(0.0)) for c in cols])
    return joined.withColumn("z", z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def rmse(df: DataFrame, label: str = "trip_count", prediction: str = "prediction") -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def score(pred: DataFrame, train_mean: float | None) -> dict:
    """n, model RMSE and mean-predictor RMSE on each side of the split, in one aggregate."""
    err = F.pow(F.col("trip_count") - F.col("prediction"), 2)
    base = F.pow(F.col("trip_count") - F.lit(train_mean).cast("double"), 2)
    row = pred.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test"),
        F.sqrt(F.avg(F.when(~F.col("is_test"), err))).alias("rmse_train"),
        F.sqrt(F.avg(F.when(F.col("is_test"), err))).alias("rmse_test"),
        F.sqrt(F.avg(F.when(~F.col("is_test"), base))).alias("baseline_rmse_train"),
        F.sqrt(F.avg(F.when(F.col("is_test"), base))).alias("baseline_rmse_test")).first()
    return row.asDict()


def fit_linear(train: DataFrame):
    """Least squares with an intercept; the ridge penalty is chosen by cross-validation over hashed folds.

    The strongest penalty whose error is within one standard error of the least
    is taken, so that a few rare counts do not decide.
    With too few rows to fill every fold there is nothing to choose by, and
    the strongest penalty stands.
    """
    linear = LinearRegression(featuresCol="features", labelCol="trip_count", solver="normal", regParam=PENALTIES[-1])
    folded = train.withColumn("fold", F.pmod(F.xxhash64(*KEY, F.lit(43)), F.lit(FOLDS)).cast("int"))
    if folded.select("fold").distinct().count() < FOLDS:
        return linear.fit(train)
    search = CrossValidator(estimator=linear, evaluator=RegressionEvaluator(labelCol="trip_count", metricName="rmse"),
                            estimatorParamMaps=ParamGridBuilder().addGrid(linear.regParam, PENALTIES).build(),
                            numFolds=FOLDS, foldCol="fold")
    found = search.fit(folded)
    limit = min(e + d / FOLDS ** 0.5 for e, d in zip(found.avgMetrics, found.stdMetrics) if e == min(found.avgMetrics))
    strongest = max(p for p, e in zip(PENALTIES, found.avgMetrics) if e <= limit)
    return linear.copy({linear.regParam: strongest}).fit(train)


def boosted_trees(depth: int = 5, rounds: int = 100, rate: float = 0.1) -> GBTRegressor:
    """Squared-error boosted trees that run all ``rounds`` over all train rows."""
    return GBTRegressor(featuresCol="features", labelCol="trip_count", maxIter=rounds, stepSize=rate,
                        maxDepth=depth, lossType="squared", maxBins=64, seed=42)


def _vectors(df: DataFrame, kind: str) -> DataFrame:
    if kind == "linear":
        return df.withColumn("features", array_to_vector("z"))
    return VectorAssembler(inputCols=list(FEATURE_ORDER), outputCol="features").transform(df)


MODELS = {
    "linear": ("linear", fit_linear),
    "boosted": ("raw", lambda train: boosted_trees(5).fit(train)),
    "boosted_deep": ("raw", lambda train: boosted_trees(6).fit(train)),
}


def fit_and_score(df: DataFrame, model: str) -> dict:
    """Fits ``model`` on the train rows of ``df`` and scores both sides.

    ``df`` is one group's split rows (with ``z`` for the linear model). Without
    train rows nothing can be fitted: the row counts stand, all errors are null.
    """
    kind, fit = MODELS[model]
    data = _vectors(df, kind).select(*KEY, "is_test", "trip_count", "features").cache()
    try:
        train = data.where(~F.col("is_test"))
        train_mean = train.agg(F.avg("trip_count")).first()[0]
        start = time.perf_counter()
        fitted = fit(train).transform(data) if train_mean is not None else data.withColumn(
            "prediction", F.lit(None).cast("double"))
        seconds = time.perf_counter() - start
        return score(fitted, train_mean) | {"fit_seconds": seconds}
    finally:
        data.unpersist()
