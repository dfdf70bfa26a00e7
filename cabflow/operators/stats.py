"""Correlation, significance and least-squares lines per group."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cabflow.session import ship_package


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; NULL for fewer than two rows or a constant series."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _student_t_sf(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Upper tail P(T > t) of Student's t, via the regularised incomplete beta function."""
    out = np.full(t.shape, np.nan)
    for i, (tv, dv) in enumerate(zip(t, df)):
        if not np.isfinite(tv) or dv <= 0 or np.isnan(dv):
            continue
        x = dv / (dv + tv * tv)
        out[i] = 0.5 * _betainc(dv / 2.0, 0.5, x) if tv >= 0 else 1 - 0.5 * _betainc(dv / 2.0, 0.5, x)
    return out


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a


@F.pandas_udf(T.DoubleType())
def two_sided_t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    tv = t.to_numpy(dtype="float64", na_value=np.nan)
    dv = dof.to_numpy(dtype="float64", na_value=np.nan)
    p = 2.0 * _student_t_sf(np.abs(tv), dv)
    p = np.where(np.isinf(tv) & (dv > 0), 0.0, p)
    return pd.Series(np.clip(p, 0.0, 1.0))


def correlation_test(df: DataFrame, keys: list[str], x: str, y: str, min_n: int = 3) -> DataFrame:
    """Per group: n, Pearson r of x and y, t statistic and two-sided p-value.

    Rows where either value is NULL are left out. r and p are NULL when
    n < ``min_n`` or either series is constant; p is 0 when |r| = 1.
    """
    ship_package(df.sparkSession)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"), pearson(F.col(x), F.col(y)).alias("r"))
    r = F.when(F.col("n_days") >= min_n, F.col("r"))
    n = F.col("n_days").cast("double")
    t = F.when(F.abs(r) >= 1.0, F.lit(float("inf"))).otherwise(
        r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))
    out = agg.withColumn("r", r).withColumn("_t", t)
    p = F.when(F.col("r").isNull(), F.lit(None).cast("double")).when(
        F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(two_sided_t_pvalue(F.col("_t"), n - 2))
    return out.withColumn("p_value", p).drop("_t")


def least_squares(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per group: n, slope, intercept and r² of the OLS line y = intercept + slope * x.

    NULL when n < 2 or x is constant.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
        F.var_pop(F.col(x)).alias("_vx"),
    )
    ok = (F.col("n_days") >= 2) & (F.col("_vx") > 0)
    return agg.select(*keys, "n_days", *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])
