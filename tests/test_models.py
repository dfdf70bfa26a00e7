"""Demand models recover a planted signal; the split is layout independent."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cabflow.operators import models


def _demand(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        temp = float(rng.normal(10, 8))
        dist = float(rng.uniform(0.5, 10))
        # made-up planted signal: counts rise with temperature and fall with distance
        count = max(1, int(round(20 + 0.8 * temp - 1.5 * dist + rng.normal(0, 1))))
        rows.append(("yellow", dt.date(2024, 1, 1) + dt.timedelta(days=i % 300), 1 + i % 50, 1 + (i // 50) % 60,
                     count, dist, temp, 0.0, 5.0, *([1.0] * 4), *([0.0] * 4)))
    cols = ("service string, pickup_date date, pulocationid int, dolocationid int, trip_count long, "
            "trip_distance double, avg_temp_c double, precip_mm double, wind_speed_km_h double, "
            + ", ".join(f"{c} double" for c in models.POI_FLAG_COLUMNS))
    return spark.createDataFrame(rows, cols)


def test_split_is_layout_independent(spark):
    df = _demand(spark)
    a = models.split_train_test(df).select(*models.KEY, "is_test")
    b = models.split_train_test(df.repartition(7)).select(*models.KEY, "is_test")
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 <= share <= 0.25


def test_standardize_uses_train_rows(spark):
    z = models.standardize(models.split_train_test(_demand(spark)))
    train = z.where(~F.col("is_test")).select(F.col("z")[3].alias("t"), F.col("z")[6].alias("const"))
    stats = train.agg(F.avg("t"), F.stddev_pop("t"), F.max(F.abs("const"))).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9 and stats[2] == 0.0


def test_linear_recovers_signal(spark):
    z = models.standardize(models.split_train_test(_demand(spark)))
    s = models.fit_and_score(z, "linear")
    assert s["rmse_test"] < 0.3 * s["baseline_rmse_test"]
    assert s["n_train"] + s["n_test"] == 3000


def test_boosted_beats_mean(spark):
    split = models.split_train_test(_demand(spark, n=1500))
    s = models.fit_and_score(split, "boosted")
    assert s["rmse_train"] <= s["baseline_rmse_train"]
    assert s["rmse_test"] <= 1.02 * s["baseline_rmse_test"]


def test_errors_are_null_without_train_rows(spark):
    held_out = models.split_train_test(_demand(spark, n=20)).withColumn("is_test", F.lit(True))
    s = models.fit_and_score(held_out, "boosted")
    assert (s["n_train"], s["n_test"]) == (0, 20)
    assert s["rmse_train"] is None and s["rmse_test"] is None and s["baseline_rmse_test"] is None


def test_demand_features_means_and_year(spark):
    when = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 23), dt.datetime(2025, 1, 1), dt.datetime(2023, 12, 31, 23, 59)]
    rows = [("yellow", t, t.date(), 1, 2, d, 5.0, 0.0, 1.0, *([True] * 8)) for t, d in zip(when, (1.0, 3.0, 9.0, 9.0))]
    cols = ("service string, pickup_datetime timestamp_ntz, pickup_date date, pulocationid int, dolocationid int, "
            "trip_distance double, avg_temp_c double, precip_mm double, wind_speed_km_h double, "
            + ", ".join(f"{c} boolean" for c in models.POI_FLAG_COLUMNS))
    row, = models.demand_features(spark.createDataFrame(rows, cols)).collect()
    assert (row.pickup_date, row.trip_count, row.trip_distance) == (dt.date(2024, 1, 1), 2, 2.0)


def test_fits_start_from_stored_rows(spark, small, monkeypatch):
    """A fit runs many plans, so none of them may repeat the joins that scale its rows."""
    from cabflow.plans import demand
    given = {}

    def note(df, model):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return {"plan": plan, "rows": df.count()}

    monkeypatch.setattr(demand.models, "fit_and_score", note)
    for name, _, found in demand._scores(spark, small, ["linear"], True):
        assert "Join" not in found["plan"] and "Aggregate" not in found["plan"]
        given[name] = found["rows"]
    assert given.pop(demand.GLOBAL) == sum(given.values()) > 0


def test_fits_read_only_their_group(spark, small, monkeypatch):
    """A fit has thousands of jobs, so none of their tasks may be spent on files of other groups."""
    from cabflow.plans import demand

    def note(df, model):
        return {"plan": df._jdf.queryExecution().executedPlan().toString()}

    monkeypatch.setattr(demand.models, "fit_and_score", note)
    for name, _, found in demand._scores(spark, small, ["boosted"], True):
        assert "(_group#" in found["plan"].split("PartitionFilters: ")[1].split("]")[0] and f"= {name})" in found["plan"]
