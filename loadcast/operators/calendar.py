"""Holiday calendar joins and calendar feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.config import HOLIDAY_PROXIMITY, TS
from loadcast.functions import calendar as cal
from loadcast.runtime import cut_lineage


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates; names are ignored and a date listed twice counts once."""
    return holidays.select(F.col("holiday_date").alias("_hday")).where("_hday IS NOT NULL").distinct()


def with_holiday_flag(df: DataFrame, holidays: DataFrame, ts: str = TS) -> DataFrame:
    """``is_holiday``: 1 when the wall-clock date of ``ts`` is a holiday.

    The calendar is tiny and does not grow with the fleet; it is broadcast
    after a size check.
    """
    days = cut_lineage(holiday_days(holidays).withColumn("_hit", F.lit(1)))
    return (df.join(days, F.to_date(F.col(ts)) == F.col("_hday"), "left")
            .withColumn("is_holiday", F.coalesce(F.col("_hit"), F.lit(0)).cast("int"))
            .drop("_hday", "_hit"))


def with_calendar_features(df: DataFrame, holidays: DataFrame, ts: str = TS) -> DataFrame:
    """Calendar parts and working-time flags."""
    df = with_holiday_flag(df, holidays, ts)
    return df.withColumns({
        **cal.calendar_parts(ts),
        "is_peak": cal.peak_flag(ts),
        "is_work": cal.workday_flag(ts, "is_holiday"),
        "is_month_begin": cal.month_begin_flag(ts),
        "is_month_end": cal.month_end_flag(ts),
    })


def with_holiday_proximity_days(df: DataFrame, holidays: DataFrame, ts: str = TS,
                                offsets=HOLIDAY_PROXIMITY) -> DataFrame:
    """Day-unit proximity: before_holiday_n when date + n days is a holiday,
    after_holiday_n when date - n days is."""
    days = holiday_days(holidays)
    parts = []
    for n in offsets:
        parts.append(days.select(F.date_sub("_hday", n).alias("_d"), F.lit(f"before_holiday_{n}").alias("_f")))
        parts.append(days.select(F.date_add("_hday", n).alias("_d"), F.lit(f"after_holiday_{n}").alias("_f")))
    marks = parts[0]
    for p in parts[1:]:
        marks = marks.unionByName(p)
    names = [f"before_holiday_{n}" for n in offsets] + [f"after_holiday_{n}" for n in offsets]
    wide = marks.groupBy("_d").agg(*[
        F.max(F.when(F.col("_f") == n, 1)).alias(n) for n in names])
    out = df.join(cut_lineage(wide), F.to_date(F.col(ts)) == F.col("_d"), "left").drop("_d")
    return out.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("int") for n in names})
