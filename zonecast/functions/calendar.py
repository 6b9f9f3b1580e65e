"""Gas-day calendar and weather expressions.

A gas day is the calendar date of a reading, with no time-zone conversion; weather
run dates are stored as ``yyyyMMdd`` text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base temperature (degrees C) below which a day accrues heating degree days.
HDD_BASE_C = 15.5

# The six model inputs, in order, and the target.
FEATURE_COLUMNS = ["hdd", "avg_wind_ms", "linepack", "day_of_week", "is_weekend", "month"]
TARGET_COLUMN = "demand_mcm"


def gas_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp (the gas day it belongs to)."""
    return F.to_date(ts)


def run_day(run_date: str | Column) -> Column:
    """``yyyyMMdd`` run date text as a date."""
    return F.to_date(run_date, "yyyyMMdd")


def yyyymmdd(day: str | Column) -> Column:
    """A date as ``yyyyMMdd`` text, the stored weather key format."""
    return F.date_format(day, "yyyyMMdd")


def valid_day(run_date: str | Column, step_hours: str | Column) -> Column:
    """Date of run date at midnight plus the lead hours."""
    start = F.to_timestamp_ntz(F.to_date(run_date, "yyyyMMdd"))
    return F.to_date(F.timestamp_add("HOUR", F.col(step_hours) if isinstance(step_hours, str) else step_hours, start))


def hdd(avg_t2m: str | Column, base: float = HDD_BASE_C) -> Column:
    """Heating degree days of a daily mean temperature; null stays null."""
    t = F.col(avg_t2m) if isinstance(avg_t2m, str) else avg_t2m
    return F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(base) - t))


def calendar_columns(day: str | Column) -> dict[str, Column]:
    """day_of_week (Monday 0), is_weekend (1 on Saturday and Sunday), month 1-12."""
    d = F.col(day) if isinstance(day, str) else day
    dow = F.weekday(d)
    return {
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "month": F.month(d).cast("int"),
    }
