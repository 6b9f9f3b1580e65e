"""Forecast error metrics as aggregate expressions.

The metrics are plain aggregates, so Spark computes them partially on each
partition and merges the partial sums: no group of pairs is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles does exactly this)."""
    return F.round(c, digits)


def error_metrics(forecast: str | Column, actual: str | Column, rounded: bool = True) -> dict[str, Column]:
    """RMSE, MAE and MAPE of forecast against actual.

    MAPE divides by the actual, or by 1 where the actual is 0, and is in percent.
    Rounded to 2 dp (RMSE, MAE) and 1 dp (MAPE) unless ``rounded`` is False.
    """
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    a = F.col(actual) if isinstance(actual, str) else actual
    e = f - a
    denom = F.when(a == 0, F.lit(1.0)).otherwise(a)
    rmse = F.sqrt(F.avg(e * e))
    mae = F.avg(F.abs(e))
    mape = F.avg(F.abs(e) / denom) * 100.0
    if rounded:
        rmse, mae, mape = round_half_away(rmse, 2), round_half_away(mae, 2), round_half_away(mape, 1)
    return {"rmse_mcm": rmse, "mae_mcm": mae, "mape_pct": mape}
