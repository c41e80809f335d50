"""Calendar columns of a wall-clock timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.config import PEAK_END_MINUTE, PEAK_START_MINUTE
from loadcast.functions.numeric import col_of


def calendar_parts(ts) -> dict[str, Column]:
    """hour, minute, weekday (Monday 0), month and day of month."""
    ts = col_of(ts)
    return {
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "weekday": F.weekday(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }


def peak_flag(ts) -> Column:
    """1 from 08:30 to 17:30 inclusive, seconds ignored, else 0."""
    ts = col_of(ts)
    m = F.hour(ts) * 60 + F.minute(ts)
    return m.between(PEAK_START_MINUTE, PEAK_END_MINUTE).cast("int")


def month_begin_flag(ts) -> Column:
    return (F.dayofmonth(col_of(ts)) <= 3).cast("int")


def month_end_flag(ts) -> Column:
    ts = col_of(ts)
    return (F.to_date(ts) == F.last_day(ts)).cast("int")


def workday_flag(ts, is_holiday) -> Column:
    """1 Monday to Friday when the day is not a holiday."""
    return ((F.weekday(col_of(ts)) < 5) & (col_of(is_holiday) == 0)).cast("int")


def cyclical_time(ts, with_minutes: bool = True) -> dict[str, Column]:
    """Sine and cosine of the hour of day and of the weekday."""
    ts = col_of(ts)
    h = F.hour(ts) + F.minute(ts) / 60.0 if with_minutes else F.hour(ts).cast("double")
    wd = F.weekday(ts).cast("double")
    day_angle = F.lit(2 * math.pi) * h / 24.0
    week_angle = F.lit(2 * math.pi) * wd / 7.0
    return {
        "sin_hour": F.sin(day_angle),
        "cos_hour": F.cos(day_angle),
        "sin_wday": F.sin(week_angle),
        "cos_wday": F.cos(week_angle),
    }


def add_minutes(ts, minutes) -> Column:
    """``ts`` plus a whole number of minutes, keeping the timestamp type."""
    return F.timestamp_add("MINUTE", col_of(minutes), col_of(ts))
