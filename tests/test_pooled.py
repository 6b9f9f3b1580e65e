"""Pooled and network-wide models against direct fits on pandas rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from zonecast.functions.calendar import FEATURE_COLUMNS
from zonecast.plans import features, pooled
from zonecast.sources.tables import empty_table, read_table

AS_OF = dt.date(2024, 6, 30)
ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]


def direct_ridge(x: np.ndarray, y: np.ndarray, block: np.ndarray):
    """Predictor of a ridge fit on standardised inputs whose penalty has the best mean R2 over five blocks."""
    mean, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    z = (x - mean) / scale

    def fit(rows, alpha):
        m, t = z[rows].mean(axis=0), y[rows].mean()
        beta = np.linalg.solve((z[rows] - m).T @ (z[rows] - m) + alpha * np.eye(x.shape[1]), (z[rows] - m).T @ (y[rows] - t))
        return lambda new: t + (new - m) @ beta

    def r2(alpha):
        scores = []
        for k in range(5):
            held = block == k
            error = y[held] - fit(~held, alpha)(z[held])
            scores.append(1 - (error ** 2).sum() / ((y[held] - y[held].mean()) ** 2).sum())
        return np.mean(scores)

    best = fit(np.ones(len(y), bool), max(ALPHAS, key=r2))
    return lambda new: best((new - mean) / scale)


def blocks_of(days: pd.Series) -> np.ndarray:
    order = np.unique(days)
    return pd.Series(np.repeat(range(5), [len(p) for p in np.array_split(order, 5)]), order).loc[days].to_numpy()


@pytest.fixture(scope="module")
def frames(spark):
    tables = [read_table(spark, data_dir(), t) for t in ("gas_readings", "weather", "weather_payloads")]
    none = empty_table(spark, "outage_notices")
    daily = features.build_daily_features(tables[0], tables[1], none)
    return daily, features.build_horizon_features(tables[1], tables[2], tables[0], none, AS_OF)


def test_pooled_forecasts_equal_a_direct_fit(spark, frames):
    daily, horizon = (f.toPandas() for f in frames)
    short = sorted(daily["zone"].unique())[0]
    cut = daily[(daily["zone"] != short) | (daily["gas_date"] > AS_OF - dt.timedelta(days=20))]   # one zone is new
    kept = frames[0].filter((F.col("zone") != short) | (F.col("gas_date") > F.lit(AS_OF - dt.timedelta(days=20))))
    got = pooled.build_pooled_forecasts(kept, frames[1], AS_OF).toPandas().set_index(["zone", "gas_date"])

    rows = cut.dropna(subset=[*FEATURE_COLUMNS, "demand_mcm"])
    size = rows.groupby("zone")["demand_mcm"].transform("size")
    demand, pack = (rows.groupby("zone")[c].transform("mean") for c in ("demand_mcm", "linepack"))
    x = rows[FEATURE_COLUMNS].astype(float).assign(linepack=rows["linepack"] / pack)
    used = (size >= 60).to_numpy()
    model = direct_ridge(x.to_numpy()[used], (rows["demand_mcm"] / demand).to_numpy()[used], blocks_of(rows["gas_date"][used]))
    level = rows.groupby("zone")["demand_mcm"].sum() / pd.Series(model(x.to_numpy()), rows["zone"]).groupby(level=0).sum()
    packs = rows.groupby("zone")["linepack"].mean()
    ahead = horizon.dropna(subset=FEATURE_COLUMNS)
    ahead = ahead[ahead["zone"].isin(level.index)]
    inputs = ahead[FEATURE_COLUMNS].astype(float).assign(linepack=ahead["linepack"] / ahead["zone"].map(packs))
    expected = model(inputs.to_numpy()) * ahead["zone"].map(level).to_numpy()
    assert len(got) == len(ahead) and short in set(ahead["zone"])
    assert np.allclose(got.loc[list(zip(ahead["zone"], ahead["gas_date"])), "forecast_mcm"], expected, rtol=1e-7)
    assert 0 < got.loc[short, "history_rows"].iloc[0] < 60


def test_doubling_a_zone_changes_only_its_own_forecasts(spark, frames):
    zone = frames[0].agg(F.max("zone")).first()[0]
    doubled = frames[0].withColumn("demand_mcm", F.col("demand_mcm") * F.when(F.col("zone") == zone, 2).otherwise(1))
    a, b = (pooled.build_pooled_forecasts(f, frames[1], AS_OF).toPandas().sort_values(["zone", "gas_date"])
            for f in (frames[0], doubled))
    assert np.allclose(b["forecast_mcm"], a["forecast_mcm"] * np.where(a["zone"] == zone, 2, 1), rtol=1e-9)


def test_national_series_equals_a_direct_fit(spark):
    got = pooled.national_series_forecast(spark, data_dir()).toPandas().sort_values("gas_date")
    readings = read_table(spark, data_dir(), "gas_readings").toPandas()
    weather = read_table(spark, data_dir(), "weather").filter("step_hours = 0").toPandas()
    readings["day"] = readings["applicable_at"].dt.normalize()
    every = pd.date_range(readings["day"].min(), readings["day"].max())

    def network(item):
        daily = readings[readings["data_item"] == item].groupby(["day", "zone"])["value"].max().unstack()
        return daily.reindex(every).ffill().sum(axis=1, min_count=1)

    demand_days = readings[(readings["data_item"] == "actual_demand") & readings["value"].notna()]["day"].unique()
    seen = weather.groupby(pd.to_datetime(weather["run_date"]))[["t2m_c", "wind_ms"]].mean()
    rows = seen[seen.index.isin(demand_days) & (seen.index <= pd.Timestamp(AS_OF))].copy()
    rows["demand"], rows["linepack"] = network("actual_demand"), network("linepack")

    def inputs(days, t2m, wind, pack):
        return np.column_stack([np.maximum(0, 15.5 - t2m), wind, pack, days.weekday, days.weekday >= 5, days.month]).astype(float)

    rows = rows.dropna()
    m = len(rows) * 4 // 5
    x = inputs(rows.index, rows["t2m_c"], rows["wind_ms"], rows["linepack"])[:m]
    model = direct_ridge(x, rows["demand"].to_numpy()[:m], blocks_of(pd.Series(rows.index[:m])))
    days = pd.DatetimeIndex(got["gas_date"])
    ahead = np.column_stack([got["hdd"], got["avg_wind_ms"], got["linepack"], days.weekday, days.weekday >= 5, days.month])
    assert len(got) == 7 and got["linepack"].iloc[0] == pytest.approx(network("linepack")[pd.Timestamp(AS_OF)])
    assert np.allclose(got["forecast_mcm"], model(ahead.astype(float)), rtol=1e-7)


def test_no_history_gives_no_forecasts(spark, frames):
    assert pooled.build_pooled_forecasts(frames[0].limit(0), frames[1], AS_OF).count() == 0
