"""Forecasts under weather scenarios and weather-corrected demand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from zonecast.plans import outlook
from zonecast.plans.features import daily_features
from zonecast.plans.ridge import qualifying_rows, zone_fit


def test_corrected_demand_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        assert_matches_sql(outlook.weather_corrected_demand(spark, data_dir(scale)), outlook.WEATHER_CORRECTED_DEMAND_SQL,
                           data_dir(scale), rel=1e-7)


def test_correction_of_a_small_example(spark):
    # made-up demand of 60 + 3 * hdd, with January at 12 and then 8 degree days
    days = [(2022, m, d, h) for m, d, h in [(1, 1, 12.0), (1, 2, 12.0), (3, 1, 4.0)]] + [(2023, 1, 1, 8.0), (2023, 1, 2, 8.0), (2023, 5, 1, 0.0)]
    pairs = spark.createDataFrame([("Z", dt.date(y, m, d), 60 + 3 * h, h) for y, m, d, h in days],
                                  "zone string, gas_date date, demand_mcm double, hdd double")
    found = {r["month"]: r for r in outlook.build_corrected_demand(pairs).collect()}
    assert found["2022-01"]["normal_hdd"] == 10 and found["2022-01"]["corrected_mcm"] == pytest.approx(90)
    assert found["2023-01"]["year_before_mcm"] == pytest.approx(90) and found["2023-05"]["year_before_mcm"] is None


def test_scenarios_change_only_the_weather(spark):
    fits = zone_fit(qualifying_rows(daily_features(spark, data_dir()))).cache()
    horizon = outlook.horizon_features(spark, data_dir()).cache()
    found = outlook.build_scenarios(horizon, fits).toPandas()
    expected = found[found["scenario"] == "expected"]
    assert len(found) == 4 * len(expected) > 0
    assert (expected["forecast_mcm"] - expected["expected_mcm"]).abs().max() < 1e-9
    both = found[found["scenario"] == "mild"].merge(expected, on=["zone", "gas_date"])
    warm = both[both["hdd_y"] == 0]
    assert len(warm) > 0 and (warm["forecast_mcm_x"] - warm["forecast_mcm_y"]).abs().max() < 1e-9
    cold = found[found["scenario"] == "cold"]
    assert ((cold["hdd"] - (15.5 - cold["avg_t2m"]).clip(lower=0)).abs() < 1e-9).all()
    own = outlook.build_scenarios(horizon, fits, [outlook.Scenario("colder", -5, 1)]).toPandas()
    assert sorted(own["forecast_mcm"]) == pytest.approx(sorted(cold["forecast_mcm"]))
    # the same inputs given as an ordinary horizon give the same forecast
    colder = outlook.predict(horizon.withColumn("avg_t2m", F.col("avg_t2m") - 5).withColumn("hdd", outlook.hdd("avg_t2m")),
                             fits.drop("alpha"), ["zone"]).filter("predicted is not null").toPandas()
    assert sorted(colder["predicted"]) == pytest.approx(sorted(cold["forecast_mcm"]))
