"""Properties: row order and partitioning change nothing; zones do not affect each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from zonecast.plans.features import build_daily_features, build_horizon_features
from zonecast.plans.ridge import coefficient_rows, qualifying_rows, zone_fit
from zonecast.sources.tables import read_table


def _tables(spark):
    return {t: read_table(spark, data_dir(), t) for t in
            ("gas_readings", "weather", "outage_notices", "weather_payloads")}


def test_row_order_and_partitioning_do_not_change_features(spark):
    t = _tables(spark)
    base = build_daily_features(t["gas_readings"], t["weather"], t["outage_notices"])
    shuffled = build_daily_features(t["gas_readings"].orderBy(F.rand(7)).repartition(5),
                                    t["weather"].orderBy(F.rand(8)).repartition(3),
                                    t["outage_notices"].repartition(7))
    assert_same_rows(rows_of(shuffled.toPandas()), rows_of(base.toPandas()))


def test_a_zone_is_not_affected_by_other_zones(spark):
    t = _tables(spark)
    zone = "NZ-0003"

    def one(df):
        return df.filter(F.col("zone") == zone)

    alone = build_daily_features(one(t["gas_readings"]), one(t["weather"]), one(t["outage_notices"]))
    together = build_daily_features(t["gas_readings"], t["weather"], t["outage_notices"]).filter(F.col("zone") == zone)
    assert_same_rows(rows_of(alone.toPandas()), rows_of(together.toPandas()))
    h_alone = build_horizon_features(one(t["weather"]), one(t["weather_payloads"]), one(t["gas_readings"]),
                                     one(t["outage_notices"]), "2024-06-30", 7)
    h_all = build_horizon_features(t["weather"], t["weather_payloads"], t["gas_readings"], t["outage_notices"],
                                   "2024-06-30", 7).filter(F.col("zone") == zone)
    assert_same_rows(rows_of(h_alone.toPandas()), rows_of(h_all.toPandas()))
    fit_alone = coefficient_rows(zone_fit(qualifying_rows(alone))).toPandas()
    fit_all = coefficient_rows(zone_fit(qualifying_rows(
        build_daily_features(t["gas_readings"], t["weather"], t["outage_notices"])))).filter(
        F.col("zone") == zone).toPandas()
    assert_same_rows(rows_of(fit_alone), rows_of(fit_all), rel=1e-9, abs_=1e-9)
