"""Reports and audits on small hand-made tables, with every expected value written out."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from zonecast.plans import accuracy, audits, features, ingest, reports
from zonecast.sources.tables import SCHEMAS

EARLY, LATE = (dt.datetime(2024, 6, d, 6, tzinfo=dt.timezone.utc) for d in (1, 2))
DAY = dt.date(2024, 6, 30)


@pytest.fixture
def tables(spark):
    """Write made-up rows, given as dicts per table, to a folder of tables; tables not given are empty."""
    def write(**rows) -> str:
        root = tempfile.mkdtemp(prefix="made-up-")
        for name, schema in SCHEMAS.items():
            data = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])]
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
        return root
    return write


def found(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def forecast(zone, day, model, value, created):
    return {"zone": zone, "forecast_date": dt.date(2024, 6, day), "model_name": model, "forecast_demand_mcm": value,
            "created_at": created}


def reading(day, value, created=EARLY, item="actual_demand", zone="A"):
    return {"zone": zone, "applicable_at": dt.datetime(2024, 6, day), "data_item": item, "value": value, "unit": "mcm/d",
            "created_at": created}


def station(run_date, t2m, created=EARLY, step=0, zone="A", wind=3.0):
    return {"run_date": run_date, "location": "s", "zone": zone, "step_hours": step, "t2m_c": t2m, "wind_ms": wind,
            "tp_mm": 0.0, "created_at": created}


def test_newest_run_its_first_day_and_severity(spark, tables):
    def notice(zone, capacity, status="Active", archived="No"):
        return {"id": "n", "zone": zone, "eventStatus": status, "isArchived": archived, "unavailableCapacity": capacity}
    root = tables(
        demand_forecasts=[forecast("A", 3, "gbm", 1.0, EARLY), forecast("A", 4, "gbm", 2.0, LATE), forecast("A", 5, "gbm", 3.0, LATE),
                          forecast("A", 4, "rf", 4.0, LATE), forecast("A", 3, "linear", 5.0, EARLY), forecast("B", 9, "lstm", 6.0, EARLY)],
        outage_notices=[notice("A", 60.0), notice("A", 40.0), notice("A", None), notice("A", 9.0, archived="Yes"),
                        notice("A", 9.0, archived=None), notice("A", 9.0, status="active"), notice("C", 100.1)])
    assert found(reports.latest_forecasts(spark, root), "zone", "model_name", "forecast_demand_mcm") == [
        ("A", "gbm", 2.0), ("A", "rf", 4.0), ("B", "lstm", 6.0)]
    kpis = reports.kpi_summary(spark, root)
    assert found(kpis, "zone", "linear_mcm", "gbm_mcm", "lstm_mcm", "active_outages", "capacity_mcm", "severity") == [
        ("A", None, 2.0, None, 3, 100.0, "warning"), ("B", None, None, 6.0, 0, 0.0, "normal"), ("C", None, None, None, 1, 100.1, "danger")]


def test_national_total_compares_only_zones_with_an_actual(spark, tables):
    root = tables(demand_forecasts=[forecast("A", 4, "gbm", 10.0, LATE), forecast("B", 4, "gbm", 20.0, LATE), forecast("B", 5, "gbm", 7.0, LATE)],
                  gas_readings=[reading(4, 11.0), reading(4, 12.0, LATE), reading(4, None, zone="B")])
    assert found(reports.national_demand_outlook(spark, root), "forecast_date", "zones", "forecast_mcm", "matched_zones",
                 "matched_forecast_mcm", "actual_mcm") == [
        (dt.date(2024, 6, 4), 2, 30.0, 1, 10.0, 12.0), (dt.date(2024, 6, 5), 1, 7.0, 0, None, None)]


def test_leaderboard_takes_each_models_latest_row(spark, tables):
    def row(model, rmse, train, at):
        return {"model": model, "zone": "A", "rmse_mcm": rmse, "train_rmse_mcm": train, "trained_at": at}
    root = tables(model_evaluations=[row("gbm", 1.0, 1.0, EARLY), row("gbm", 4.0, 1.0, LATE), row("gbm", 4.0, 1.0, LATE),
                                     row("rf", 4.0, 2.0, EARLY), row("linear", 3.0, None, LATE)])
    assert found(reports.training_leaderboard(spark, root), "rank", "model", "gap_mcm", "overfit") == [
        (1, "linear", None, None), (2, "gbm", 3.0, True), (3, "rf", 2.0, False)]


def test_station_history_and_forecast_skill(spark, tables):
    root = tables(weather=[station("20240601", 10.0), station("20240601", 12.0, LATE), station("20240603", None),
                           station("20240603", None), station("20240602", 11.0, step=24), station("20240531", 13.0, step=24),
                           station("20240531", 9.0, step=48), station("20240601", 15.0, step=48, wind=None)])
    assert found(audits.station_coverage(spark, root), "first_day", "last_day", "days_present", "days_missing",
                 "null_temp_days", "extra_rows") == [(dt.date(2024, 6, 1), dt.date(2024, 6, 3), 2, 1, 1, 2)]
    # 31 May + 24 h meets the later row of 1 June (12 degrees); 3 June has wind but no temperature
    assert found(accuracy.weather_forecast_skill(spark, root), "step_hours", "t2m_pairs", "mae_t2m", "bias_t2m", "wind_pairs", "mae_wind") == [
        (24, 1, 1.0, 1.0, 2, 0.0), (48, 0, None, None, 0, None)]


def payload(number, values, month=6, status=200, received=EARLY):
    records = [{"applicableFor": f"2024-{month:02d}-{d:02d}", "value": v} for d, v in values.items()]
    return {"payload_id": number, "zone": "A", "range_start": dt.date(2024, month, 1), "range_end": dt.date(2024, month, 30),
            "received_at": received, "http_status": status,
            "body": json.dumps([{"publicationId": "PUBA01", "publications": records}]) if status == 200 else None}


def test_grid_reconciliation_and_refetch_plan(spark, tables):
    root = tables(gas_readings=[reading(1, 5.0, LATE), reading(1, 9.0), reading(2, 7.0), reading(3, 7.0), reading(5, None)],
                  grid_payloads=[payload(1, {1: "5.004", 2: "8", 4: "1", 5: "2"}), payload(2, {2: "7.1"}, received=LATE),
                                 payload(3, {}, month=4, status=500), payload(4, {}, month=4, status=429, received=LATE)])
    assert [(t.day, a, b, c) for t, a, b, c in found(ingest.grid_reconciliation(spark, root), "applicable_at", "stored_value",
                                                     "payload_value", "status")] == [
        (1, 5.0, 5.004, "match"), (2, 7.0, 7.1, "differs"), (3, 7.0, None, "missing_in_payloads"),
        (4, None, 1.0, "missing_in_store"), (5, None, 2.0, "differs")]
    assert found(ingest.grid_refetch_plan(spark, root), "chunk_start", "chunk_end", "attempts", "last_status") == [
        (dt.date(2024, 4, 1), dt.date(2024, 4, 30), 2, 429), (dt.date(2024, 5, 1), dt.date(2024, 5, 31), 0, None)]


def test_horizon_takes_stored_run_or_payloads_as_a_whole(spark, tables):
    hours = {"time": ["2024-07-01T00:00", "2024-07-01T01:00", "2024-07-02T00:00"], "temperature_2m": [10.0, 12.0, 20.0],
             "windspeed_10m": [1.0, 3.0, 5.0]}
    outlook = [{"payload_id": i, "location": z, "zone": z, "kind": "forecast", "requested_at": at, "first_day": DAY,
                "body": json.dumps({"hourly": hours})} for i, (z, at) in enumerate((("A", EARLY), ("B", EARLY)))]
    root = tables(weather=[station("20240629", 1.0, step=48), station("20240630", 4.0, step=24), station("20240630", None, step=48),
                           station("20240629", 1.0, step=48, zone="B"), station("20240630", None, step=24, zone="B")],
                  weather_payloads=outlook,
                  gas_readings=[reading(28, 300.0, item="linepack"), reading(29, None, item="linepack"),
                                reading(28, 310.0, LATE, item="linepack")])
    assert found(features.horizon_features(spark, root), "zone", "gas_date", "avg_t2m", "hdd", "linepack", "weather_source") == [
        ("A", dt.date(2024, 7, 1), 4.0, 11.5, 310.0, "store"), ("A", dt.date(2024, 7, 2), None, None, 310.0, "store"),
        ("B", dt.date(2024, 7, 1), 11.0, 4.5, 0.0, "payload"), ("B", dt.date(2024, 7, 2), 20.0, 0.0, 0.0, "payload")]
