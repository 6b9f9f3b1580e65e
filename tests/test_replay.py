"""Replayed weekly forecasts against jobs that see only the rows loaded by a cut-off."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from zonecast.plans.features import build_daily_features, build_horizon_features
from zonecast.plans.replay import build_weekly_replay, replay_weekly_forecasts, with_ranges
from zonecast.plans.ridge import predict, qualifying_rows, zone_fit
from zonecast.sources.tables import empty_table, read_table

LAST = dt.date(2024, 6, 30)


def inputs(spark, scale="sf0.01"):
    return [read_table(spark, data_dir(scale), t) for t in ("gas_readings", "weather", "weather_payloads")]


@pytest.fixture(scope="module")
def replayed(spark):
    return replay_weekly_forecasts(spark, data_dir()).toPandas()


@pytest.mark.parametrize("cutoff", [LAST, LAST - dt.timedelta(weeks=2), LAST - dt.timedelta(weeks=23)])
def test_equals_a_run_on_the_rows_loaded_by_the_cutoff(spark, replayed, cutoff):
    def loaded(df, column):
        return df.filter(F.col(column) < F.lit(cutoff + dt.timedelta(days=1)).cast("timestamp"))

    readings, weather, payloads = inputs(spark)
    readings, weather, payloads = loaded(readings, "created_at"), loaded(weather, "created_at"), loaded(payloads, "requested_at")
    none = empty_table(spark, "outage_notices")
    fits = zone_fit(qualifying_rows(build_daily_features(readings, weather, none)))
    horizon = build_horizon_features(weather, payloads, readings, none, cutoff, 7)
    expected = predict(horizon, fits.drop("alpha"), ["zone"]).filter("predicted is not null").select(
        "zone", "gas_date", "hdd", "avg_wind_ms", "predicted").toPandas()
    own = replayed[replayed["cutoff"] == cutoff][["zone", "gas_date", "hdd", "avg_wind_ms", "predicted"]]
    assert len(own) > 0
    assert_same_rows(rows_of(own), rows_of(expected), rel=1e-7)


def test_later_revisions_change_no_earlier_forecast(spark, replayed):
    readings, weather, payloads = inputs(spark)
    later = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    revised = readings.withColumns({"value": F.col("value") * 3 + 1, "created_at": F.lit(later)})
    warmer = weather.withColumns({"t2m_c": F.col("t2m_c") + 9, "created_at": F.lit(later)})
    again = build_weekly_replay(readings.unionByName(revised), weather.unionByName(warmer), payloads, LAST).toPandas()
    columns = ["zone", "cutoff", "gas_date", "hdd", "avg_wind_ms", "predicted"]

    def before(df):
        return rows_of(df[df["cutoff"] < dt.date(2024, 5, 1)][columns])

    assert len(before(replayed)) > 0
    assert_same_rows(before(again), before(replayed), rel=1e-7)
    assert rows_of(again[columns]) != rows_of(replayed[columns])


def test_each_day_is_forecast_from_the_sunday_before(replayed):
    assert set(replayed["lead_days"]) == set(range(1, 8))
    assert all(d.weekday() == 6 for d in replayed["cutoff"])
    assert not replayed.duplicated(["zone", "gas_date"]).any()
    known = replayed.dropna(subset=["actual"])
    assert (known["error"] - (known["predicted"] - known["actual"])).abs().max() < 1e-9


def test_empty_tables_give_no_rows(spark):
    tables = [empty_table(spark, t) for t in ("gas_readings", "weather", "weather_payloads")]
    assert build_weekly_replay(*tables, LAST).count() == 0


def test_ranges_come_from_errors_known_at_the_cutoff(spark, replayed):
    ranged = with_ranges(spark.createDataFrame(replayed.astype(object).where(replayed.notna(), None), (
        "zone string, cutoff date, gas_date date, lead_days int, hdd double, avg_wind_ms double, predicted double, "
        "actual double, error double"))).toPandas().set_index(["zone", "gas_date"])
    assert len(ranged) == len(replayed) and ranged["lower_mcm"].notna().any()
    for row in replayed.itertuples():
        past = replayed[(replayed["zone"] == row.zone) & (replayed["lead_days"] == row.lead_days)
                        & (replayed["gas_date"] < row.cutoff)]["error"].dropna()
        own = ranged.loc[(row.zone, row.gas_date)]
        assert own["n_errors"] == len(past)
        if len(past) < 10:
            assert np.isnan(own["lower_mcm"]) and np.isnan(own["upper_mcm"]) and own["inside"] is None
        else:
            low, high = row.predicted - np.quantile(past, 0.9), row.predicted - np.quantile(past, 0.1)
            assert (own["lower_mcm"], own["upper_mcm"]) == pytest.approx((low, high))
            assert own["inside"] == (low <= row.actual <= high) if not np.isnan(row.actual) else own["inside"] is None
