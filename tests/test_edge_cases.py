"""Hand-built rows for the small rules: HDD, calendar, largest-not-latest, fills, filters and payloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonecast.functions.calendar import calendar_columns, hdd
from zonecast.functions.metrics import error_metrics
from zonecast.operators.splits import chronological_split, cv_fold_rows, index_rows
from zonecast.plans.features import build_daily_features, outage_snapshot, latest_linepack
from zonecast.plans.forecasting import build_outbox
from zonecast.plans.ingest import (
    current_notices, merge_grid_readings, merge_weather, month_chunks, version_retention,
)
from zonecast.plans.reports import build_top_outages
from zonecast.plans.training_data import build_sequences
from zonecast.sources.payloads import grid_observations, grid_rejects, weather_hours, weather_rejects
from zonecast.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def test_hdd_and_calendar(spark):
    df = spark.createDataFrame([(5.5,), (15.5,), (20.0,), (None,)], "t double")
    assert [r[0] for r in df.select(hdd("t")).collect()] == [10.0, 0.0, 0.0, None]
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 6),)], "d date")
    cal = calendar_columns("d")
    got = days.select(cal["day_of_week"], cal["is_weekend"], cal["month"]).collect()
    assert [tuple(r) for r in got] == [(0, 0, 1), (5, 1, 1)]


def _reading(zone, day, item, value, hour=0):
    return {"zone": zone, "applicable_at": dt.datetime(2024, 1, day, hour), "data_item": item, "value": value,
            "unit": "mcm/d", "created_at": T0}


def _obs(zone, day, t2m, loc="L1"):
    return {"run_date": f"202401{day:02d}", "location": loc, "zone": zone, "step_hours": 0, "t2m_c": t2m,
            "wind_ms": 3.0, "created_at": T0}


def test_daily_features_largest_value_fill_and_hdd_after_mean(spark):
    readings = frame(spark, "gas_readings", [
        _reading("Z", 1, "actual_demand", 300.0), _reading("Z", 1, "actual_demand", 280.0, hour=6),
        _reading("Z", 2, "actual_demand", 310.0), _reading("Z", 2, "linepack", 340.0),
        _reading("Z", 3, "actual_demand", 320.0),
        _reading("Z", 4, "actual_demand", 330.0), _reading("Z", 4, "linepack", 350.0),
        _reading("Y", 1, "linepack", None)])
    weather = frame(spark, "weather", [_obs("Z", d, 10.5) for d in (1, 2, 3, 4)]
                    + [_obs("Z", d, 20.5, loc="L2") for d in (1, 2, 3, 4)] + [_obs("Y", 1, None)])
    outages = frame(spark, "outage_notices", [])
    got = {(r.zone, r.gas_date.day): r for r in build_daily_features(readings, weather, outages).collect()}
    assert got[("Z", 1)].demand_mcm == 300.0
    assert [got[("Z", d)].linepack for d in (1, 2, 3, 4)] == [None, 340.0, 340.0, 350.0]
    assert got[("Z", 1)].hdd == 0.0          # mean 15.5 first, then HDD: not the mean of per-city HDD
    assert got[("Z", 1)].umm_count == 0 and got[("Z", 1)].umm_capacity_unavailable == 0.0
    assert got[("Y", 1)].hdd is None


def test_active_outage_filter_and_empty_snapshot(spark):
    def notice(i, archived, status="Active", cap=10.0):
        return {"id": str(i), "zone": "Z", "eventStatus": status, "isArchived": archived, "unavailableCapacity": cap,
                "eventStart": dt.datetime(2024, 1, 1), "affectedAssetName": "A", "published_at": T0}
    rows = frame(spark, "outage_notices", [notice(1, "No"), notice(2, "Yes"), notice(3, None), notice(4, "No", " Active")])
    snap = outage_snapshot(rows).collect()
    assert [(r.umm_capacity_unavailable, r.umm_count) for r in snap] == [(10.0, 1)]
    assert outage_snapshot(frame(spark, "outage_notices", [])).count() == 0
    assert latest_linepack(frame(spark, "gas_readings", []), dt.date(2024, 1, 1)).count() == 0


def test_error_metrics_example(spark):
    df = spark.createDataFrame([(0.0, 1.0), (100.0, 90.0)], "a double, f double")
    m = error_metrics("f", "a")
    r = df.agg(*[v.alias(k) for k, v in m.items()]).first()
    assert (r.rmse_mcm, r.mae_mcm, r.mape_pct) == (7.11, 5.5, 55.0)


def test_split_and_folds(spark):
    rows = spark.range(200).select(F.lit("Z").alias("zone"), F.date_add(F.lit(dt.date(2020, 1, 1)),
                                                                         F.col("id").cast("int")).alias("gas_date"))
    idx = index_rows(rows)
    split = chronological_split(idx.filter(F.col("row_index") < 60).drop("n").transform(index_rows))
    assert split.filter(F.col("role") == "train").count() == 48
    folds = cv_fold_rows(idx).filter(F.col("role") == "validate").groupBy("fold").agg(
        F.min("row_index").alias("start"), F.count(F.lit(1)).alias("k")).orderBy("fold").collect()
    assert [(r.start, r.k) for r in folds] == [(35, 33), (68, 33), (101, 33), (134, 33), (167, 33)]


def test_sequences_of_twenty_rows(spark):
    rows = spark.range(20).select(F.lit("Z").alias("zone"), F.date_add(F.lit(dt.date(2020, 1, 1)),
                                                                        F.col("id").cast("int")).alias("gas_date"),
                                  *[F.col("id").cast("double").alias(c) for c in
                                    ["hdd", "avg_wind_ms", "linepack", "day_of_week", "is_weekend", "month"]],
                                  (F.col("id") * 10.0).alias("demand_mcm"))
    seq = build_sequences(rows).orderBy("gas_date").collect()
    assert len(seq) == 6
    assert [s[0] for s in seq[0].sequence] == list(map(float, range(14))) and seq[0].target == 140.0


def test_month_chunks():
    assert month_chunks(dt.date(2024, 1, 15), dt.date(2024, 3, 10)) == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 10))]
    assert month_chunks(dt.date(2024, 3, 1), dt.date(2024, 2, 1)) == []


# Made-up payload bodies for the tests below, including deliberately broken ones.
GRID_BODY = ('[{"publicationId":"PUBA01","publications":[{"applicableFor":"2024-01-01","value":"300.5"},'
             '{"applicableFor":"","value":"1"},{"applicableFor":"2024-01-02","value":null},'
             '{"applicableFor":"2024-01-03","value":"n/a"}]},'
             '{"publicationId":"PUBX99","publications":[{"applicableFor":"2024-01-01","value":"7"}]}]')


def _grid(pid, body, status=200, received=T0):
    return {"payload_id": pid, "zone": "Z", "range_start": dt.date(2024, 1, 1), "range_end": dt.date(2024, 1, 31),
            "received_at": received, "http_status": status, "body": body}


def test_grid_payload_records_and_rejects(spark):
    p = frame(spark, "grid_payloads", [_grid(1, GRID_BODY), _grid(2, None, 429), _grid(3, ""), _grid(4, '[{"publ'),
                                       _grid(5, '{"publicationId":"PUBA01"}'), _grid(6, "[]")])
    obs = {(r.data_item, r.applicable_at.day): r.value for r in grid_observations(p).collect()}
    assert obs == {("actual_demand", 1): 300.5, ("PUBX99", 1): 7.0}
    rej = sorted((r.payload_id, r.reason) for r in grid_rejects(p).collect())
    assert rej == [(1, "bad_value"), (1, "missing_date"), (1, "missing_value"), (2, "http_status"),
                   (3, "empty_body"), (4, "malformed"), (5, "malformed")]


def test_grid_upsert_latest_load_wins_and_is_idempotent(spark):
    stored = frame(spark, "gas_readings", [_reading("Z", 1, "actual_demand", 280.0)])
    later = T0 + dt.timedelta(days=1)
    p = frame(spark, "grid_payloads", [_grid(1, GRID_BODY, received=later), _grid(2, GRID_BODY, received=later)])
    once = merge_grid_readings(stored, p)
    twice = merge_grid_readings(once, p)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.value for r in once.filter(F.col("data_item") == "actual_demand").collect()} == {300.5}


def _wx(pid, kind, hourly, requested=T0, location="L1"):
    import json
    return {"payload_id": pid, "location": location, "zone": "Z", "kind": kind, "requested_at": requested,
            "first_day": dt.date(2024, 1, 1), "body": json.dumps({"hourly": hourly})}


def test_weather_payload_rejects_and_daily_rollup(spark):
    good = {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-02T00:00"], "temperature_2m": [1.0, None, 3.0],
            "windspeed_10m": [10.0, 20.0, 30.0], "precipitation": [None, None, 0.5]}
    p = frame(spark, "weather_payloads", [
        _wx(1, "archive", good),
        _wx(2, "archive", {**good, "temperature_2m": [1.0]}),
        _wx(3, "archive", {k: v for k, v in good.items() if k != "precipitation"}),
        _wx(4, "forecast", {k: v for k, v in good.items() if k != "precipitation"}),
        {**_wx(5, "archive", good), "body": '{"hourly": {"time": ["2024-01'}])
    rej = sorted((r.payload_id, r.reason) for r in weather_rejects(p).collect())
    assert rej == [(2, "length_mismatch"), (3, "missing_array"), (5, "malformed")]
    assert weather_hours(p).filter(F.col("payload_id") == 4).select("precip_mm").distinct().collect()[0][0] is None
    merged = {r.run_date: r for r in merge_weather(frame(spark, "weather", []), p).collect()}
    assert merged["20240101"].t2m_c == 1.0 and merged["20240101"].tp_mm == 0.0
    assert merged["20240101"].wind_ms == 15.0 and merged["20240102"].tp_mm == 0.5


def test_current_notice_and_retention(spark):
    def n(i, pub, cap):
        return {"id": i, "zone": "Z", "eventStatus": "Active", "isArchived": "No", "unavailableCapacity": cap,
                "eventStart": dt.datetime(2024, 1, 1), "affectedAssetName": "A", "published_at": pub}
    notices = frame(spark, "outage_notices", [n("a", T0, 1.0), n("a", T0 + dt.timedelta(hours=1), None),
                                             n("a", T0 + dt.timedelta(hours=1), 5.0)])
    assert current_notices(notices).first().unavailableCapacity == 5.0
    versions = frame(spark, "model_versions", [
        {"model_name": "gbm", "zone": "Z", "saved_at": T0 + dt.timedelta(days=i), "artifact_uri": f"u{i}",
         "size_bytes": 1} for i in range(5)])
    acts = {r.artifact_uri: (r.action, r.is_current) for r in version_retention(versions).collect()}
    assert acts == {"u4": ("keep", True), "u3": ("keep", False), "u2": ("keep", False), "u1": ("expire", False),
                    "u0": ("expire", False)}


def test_top_outage_text_fields(spark):
    long_name = "  Ünïcode asset name that is clearly longer than thirty  "
    notices = frame(spark, "outage_notices", [
        {"id": str(i), "zone": "Z", "eventStatus": "Active", "isArchived": "No", "unavailableCapacity": cap,
         "eventStart": dt.datetime(2024, 1, 2, 5), "eventStop": None, "affectedAssetName": long_name,
         "published_at": T0} for i, cap in enumerate([12.0, None, 0.25, 3.04, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])])
    top = build_top_outages(notices).orderBy("rank").collect()
    assert len(top) == 8 and top[0].capacity_text == "12.0" and top[0].asset == long_name[:30]
    assert top[0].start_day == "2024-01-02" and top[0].stop_day is None
    assert all(r.unavailableCapacity is not None for r in top)


def test_outbox_message_order_and_nulls(spark):
    import json
    rows = frame(spark, "demand_forecasts", [
        {"forecast_date": dt.date(2024, 1, 2), "zone": "Z", "model_name": m, "forecast_demand_mcm": 1.5, "hdd": None,
         "avg_wind_ms": 2.0, "created_at": T0} for m in ["zeta", "rf", "linear", "gbm", "lstm"]]
        + [{"forecast_date": dt.date(2024, 1, 1), "zone": "Z", "model_name": "rf", "forecast_demand_mcm": 1.0,
            "hdd": 1.0, "avg_wind_ms": 2.0, "created_at": T0}])
    msg = build_outbox(rows).first()
    items = json.loads(msg.message)
    assert msg.n_rows == 6
    assert [(i["forecast_date"], i["model_name"]) for i in items] == [
        ("2024-01-01", "rf"), ("2024-01-02", "linear"), ("2024-01-02", "gbm"), ("2024-01-02", "rf"),
        ("2024-01-02", "lstm"), ("2024-01-02", "zeta")]
    assert items[1]["hdd"] is None and items[0]["created_at"].startswith("2024-01-01T00:00:00")


def test_approximate_quantiles_are_within_rank_error(spark):
    import os
    from zonecast.plans import accuracy, audits
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    q = audits.feed_latency_quantiles(spark, root).toPandas()
    msgs = spark.read.parquet(f"{root}/feed_messages.parquet").select(
        "queue", F.to_date("sent_at").alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6).alias("l")).toPandas()
    for (queue, day), g in msgs.groupby(["queue", "day"]):
        row = q[(q.queue == queue) & (q.day == day)].iloc[0]
        lat = g["l"].to_numpy()
        n = len(lat)
        assert row.n == n and row.max_s == pytest.approx(lat.max())
        for qq, v in ((0.5, row.p50_s), (0.99, row.p99_s)):
            assert v in set(lat)
            assert (lat < v).sum() <= qq * n + 0.01 * n and (lat <= v).sum() >= qq * n - 0.01 * n
    dq = accuracy.demand_quantiles_monthly(spark, root).toPandas()
    assert (dq.min_mcm <= dq.p10_mcm).all() and (dq.p10_mcm <= dq.p50_mcm).all() and (dq.p90_mcm <= dq.max_mcm).all()


def _check_quantile(values, q, v):
    n = len(values)
    assert v in set(values)
    assert (values < v).sum() <= q * n + 0.01 * n and (values <= v).sum() >= q * n - 0.01 * n


def test_demand_and_error_quantiles_are_within_rank_error(spark):
    import os

    import duckdb
    from zonecast.plans import accuracy
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("gas_readings", "demand_forecasts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    daily = con.execute("""SELECT zone, strftime(CAST(applicable_at AS DATE), '%Y-%m') AS month,
                                  CAST(applicable_at AS DATE) AS d, MAX(value) AS v
                           FROM gas_readings WHERE data_item = 'actual_demand' AND value IS NOT NULL
                           GROUP BY 1, 2, 3""").df()
    got = accuracy.demand_quantiles_monthly(spark, root).toPandas()
    assert len(got) == daily.groupby(["zone", "month"]).ngroups
    for _, r in got.iterrows():
        vals = daily[(daily.zone == r.zone) & (daily.month == r.month)]["v"].to_numpy()
        assert r.n_days == len(vals) and r.min_mcm == vals.min() and r.max_mcm == vals.max()
        for q, v in ((0.1, r.p10_mcm), (0.5, r.p50_mcm), (0.9, r.p90_mcm)):
            _check_quantile(vals, q, v)
    errs = con.execute("""WITH a AS (SELECT zone, CAST(applicable_at AS DATE) AS d, MAX(value) AS actual
                                     FROM gas_readings WHERE data_item = 'actual_demand' AND value IS NOT NULL
                                     GROUP BY 1, 2)
                          SELECT f.zone, model_name, ABS(forecast_demand_mcm - actual) AS e
                          FROM demand_forecasts f JOIN a ON f.zone = a.zone AND f.forecast_date = a.d""").df()
    got = accuracy.forecast_error_quantiles(spark, root).toPandas()
    for _, r in got.iterrows():
        vals = errs[(errs.zone == r.zone) & (errs.model_name == r.model_name)]["e"].to_numpy()
        assert r.n == len(vals)
        _check_quantile(vals, 0.5, r.p50_mcm)
        _check_quantile(vals, 0.9, r.p90_mcm)
