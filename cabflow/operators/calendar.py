"""The dated holiday calendar, built from a table of holiday rules.

A rule is a fixed month and day, the nth weekday of a month or the last
weekday of a month (weekday 0 is Monday). With ``observed_shift`` a date on a
Saturday is also observed on the Friday before, and one on a Sunday on the
Monday after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_YEAR = 2012
LAST_YEAR = 2025


def holiday_calendar(rules: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """One row per (holiday_date, holiday_name) of the years [first_year, last_year].

    Columns: holiday_date, holiday_name, observed, scope. Observed days keep
    the rule's name followed by `` (observed)`` and are kept even when they
    fall into a neighbouring year.
    """
    lo = F.greatest(F.col("first_year"), F.lit(first_year))
    hi = F.least(F.coalesce(F.col("last_year"), F.lit(last_year)), F.lit(last_year))
    per_year = (rules.where(lo <= hi)
                     .withColumn("y", F.explode(F.sequence(lo, hi))))
    first_of_month = F.make_date(F.col("y"), F.col("month"), F.lit(1))
    fixed = F.date_add(first_of_month, F.col("day") - 1)
    offset = F.pmod(F.col("weekday") - F.weekday(first_of_month) + 7, F.lit(7))
    nth = F.date_add(first_of_month, offset + 7 * (F.col("nth") - 1))
    month_end = F.last_day(first_of_month)
    last = F.date_sub(month_end, F.pmod(F.weekday(month_end) - F.col("weekday") + 7, F.lit(7)))
    kind = F.lower(F.col("kind"))
    date = (F.when(kind == "fixed", fixed)
             .when(kind == "nth_weekday", nth)
             .when(kind == "last_weekday", last))
    dated = (per_year.withColumn("holiday_date", date)
                     .where(F.col("holiday_date").isNotNull()
                            & (F.month("holiday_date") == F.col("month"))))
    base = dated.select("holiday_date", "holiday_name", F.lit(False).alias("observed"), "scope",
                        "observed_shift")
    wd = F.weekday("holiday_date")
    shifted = (base.where(F.col("observed_shift") & wd.isin(5, 6))
                   .select(F.when(wd == 5, F.date_sub("holiday_date", 1))
                            .otherwise(F.date_add("holiday_date", 1)).alias("holiday_date"),
                           F.concat(F.col("holiday_name"), F.lit(" (observed)")).alias("holiday_name"),
                           F.lit(True).alias("observed"), "scope"))
    both = base.drop("observed_shift").unionByName(shifted)
    return (both.groupBy("holiday_date", "holiday_name")
                .agg(F.min("observed").alias("observed"), F.min("scope").alias("scope")))


def holidays_by_date(calendar: DataFrame) -> DataFrame:
    """One row per holiday date with the day's names sorted and joined by ``'; '``."""
    return (calendar.groupBy(F.col("holiday_date").alias("pickup_date"))
                    .agg(F.array_join(F.array_sort(F.collect_set("holiday_name")), "; ")
                          .alias("holiday_name")))
