"""Yellow reports against their reference SQL."""

from __future__ import annotations

import pytest

from cabflow.plans import enrichment, yellow_reports as y
from tests.oracle import assert_same_rows, duck

CASES = [
    (enrichment.holiday_calendar, y.HOLIDAY_CALENDAR_SQL),
    (y.trips_by_hour, y.TRIPS_BY_HOUR_SQL),
    (y.hourly_trips_by_period, y.HOURLY_TRIPS_BY_PERIOD_SQL),
    (y.fare_by_rate_code, y.FARE_BY_RATE_CODE_SQL),
    (y.congestion_by_hour, y.CONGESTION_BY_HOUR_SQL),
    (y.monthly_revenue, y.MONTHLY_REVENUE_SQL),
    (y.holiday_trip_counts, y.HOLIDAY_TRIP_COUNTS_SQL),
    (y.top_holidays, y.TOP_HOLIDAYS_SQL),
    (y.daily_weather_demand, y.DAILY_WEATHER_DEMAND_SQL),
    (y.daily_holiday_volume, y.DAILY_HOLIDAY_VOLUME_SQL),
    (y.daily_rain_volume, y.DAILY_RAIN_VOLUME_SQL),
    (y.fare_temperature_by_hour, y.FARE_TEMPERATURE_BY_HOUR_SQL),
    (y.weather_trend, y.WEATHER_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql, rel=1e-7, abs_=1e-7)


def test_weather_correlation_p_values(spark, small):
    """r matches a direct computation; p matches the Student-t tail by numerical integration."""
    import math

    import numpy as np
    daily = y.daily_weather_demand(spark, small).toPandas()
    daily["year"] = [d.year for d in daily["pickup_date"]]
    got = {(r["year"], r["measure"]): r for r in y.weather_correlation(spark, small).collect()}
    for (year, measure), r in got.items():
        sub = daily[(daily["year"] == year) & daily[measure].notna()]
        assert r["n_days"] == len(sub)
        if r["r"] is None:
            continue
        rr = np.corrcoef(sub[measure].astype(float), sub["trips"].astype(float))[0, 1]
        assert abs(r["r"] - rr) < 1e-9
        dof = len(sub) - 2
        t = abs(rr) * math.sqrt(dof / (1 - rr * rr))
        xs = np.linspace(t, t + 200, 400001)
        dens = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi) \
            * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
        p = 2 * np.trapezoid(dens, xs)
        assert abs(r["p_value"] - p) < 1e-5


def test_export_round_trip(spark, small, scratch_dir):
    from tests.oracle import assert_same_frames
    from cabflow.operators import reports
    out = y.export_period_extracts(spark, small, periods=((2016, 2019), (2022, 2025)), out=scratch_dir + "/x")
    pre = y._pre(spark, small)
    expected = reports.compare_periods(lambda df, by: df, pre, [("2016-2019", 2016, 2019), ("2022-2025", 2022, 2025)])
    assert_same_frames(out, expected.select(*out.columns))


def test_describe_columns_exact_parts(spark, small):
    import numpy as np
    got = {r["column_name"]: r for r in y.describe_trip_columns(spark, small).collect()}
    hw = y._hw(spark, small).select(*y.DESCRIBED_COLUMNS).toPandas()
    for c, r in got.items():
        v = hw[c].dropna().astype(float).to_numpy()
        assert r["n"] == len(v) and r["dtype"] == "double"
        assert abs(r["mean"] - v.mean()) < 1e-9 and r["min"] == v.min() and r["max"] == v.max()
        assert abs(r["stddev"] - v.std(ddof=1)) < 1e-9
        s = np.sort(v)
        for q, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            ranks = np.where(s == r[name])[0]
            assert len(ranks) and min(abs(ranks - q * len(v))) <= 0.01 * len(v) + 1
