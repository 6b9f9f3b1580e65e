"""Column expressions shared by the jobs: calendar, weather and error metrics."""

from zonecast.functions.calendar import (
    HDD_BASE_C, calendar_columns, gas_day, hdd, run_day, valid_day, yyyymmdd,
)
from zonecast.functions.metrics import error_metrics, round_half_away

__all__ = [
    "HDD_BASE_C", "calendar_columns", "gas_day", "hdd", "run_day", "valid_day",
    "yyyymmdd", "error_metrics", "round_half_away",
]
