"""Resumable backfills into keyed stores, and a missing optional table."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from conftest import assert_same_rows, data_dir, rows_of
from zonecast.operators.partitioned import KeyedTable, start_table, stored_rows, upsert
from zonecast.operators.versioned import committed_versions
from zonecast.plans import features, ingest
from zonecast.sources import payloads
from zonecast.sources.tables import read_optional_table, read_table


def test_grid_backfill_resumes_step_by_step(spark):
    folder = tempfile.mkdtemp(prefix="grid-backfill-")
    store, rejects = f"{folder}/store", f"{folder}/rejects"
    p = read_table(spark, data_dir(), "grid_payloads")
    start, end = p.agg({"range_start": "min"}).first()[0], p.agg({"range_end": "max"}).first()[0]
    ingest.run_grid_backfill(spark, data_dir(), store, rejects, start, end, months_per_step=3, max_steps=2)
    assert committed_versions(spark, f"{store}/applied") == [1, 2]
    final = ingest.run_grid_backfill(spark, data_dir(), store, rejects, start, end, months_per_step=3)
    versions = committed_versions(spark, f"{store}/applied")
    again = ingest.run_grid_backfill(spark, data_dir(), store, rejects, start, end, months_per_step=3)
    assert committed_versions(spark, f"{store}/applied") == versions          # nothing applied twice
    expected = ingest.backfill_grid_observations(spark, data_dir())
    assert_same_rows(rows_of(final.toPandas()), rows_of(expected.toPandas()))
    assert_same_rows(rows_of(again.toPandas()), rows_of(expected.toPandas()))
    rej = spark.read.parquet(rejects).drop("version")
    assert rej.count() == ingest.quarantine_grid_payloads(spark, data_dir()).count()


def test_weather_backfill_is_committed_once(spark):
    folder = tempfile.mkdtemp(prefix="weather-backfill-")
    out = ingest.run_weather_backfill(spark, data_dir("sf0.001"), f"{folder}/store", f"{folder}/rejects")
    assert committed_versions(spark, f"{folder}/store/applied") == [1]
    expected = ingest.backfill_weather_observed(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of(out.toPandas()), rows_of(expected.toPandas()))


def _land(spark, root, table, rows):
    """A table folder with only these rows of one table and links to all others."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for name in os.listdir(root):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(root, name), os.path.join(folder, name))
    rows.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_payloads_that_land_later_are_added(spark):
    folder, root = tempfile.mkdtemp(prefix="late-"), data_dir("sf0.001")
    half = _land(spark, root, "weather_payloads", read_table(spark, root, "weather_payloads").filter("payload_id % 2 = 0"))
    ingest.run_weather_backfill(spark, half, f"{folder}/store", f"{folder}/rejects")
    out = ingest.run_weather_backfill(spark, root, f"{folder}/store", f"{folder}/rejects")
    assert_same_rows(rows_of(out.toPandas()), rows_of(ingest.backfill_weather_observed(spark, root).toPandas()))


def test_grid_backfill_can_be_extended(spark):
    folder, root = tempfile.mkdtemp(prefix="extended-"), data_dir("sf0.001")
    p = read_table(spark, root, "grid_payloads")
    start, end = p.agg({"range_start": "min"}).first()[0], p.agg({"range_end": "max"}).first()[0]
    middle = start + (end - start) / 2
    ingest.run_grid_backfill(spark, root, f"{folder}/store", f"{folder}/rejects", start, middle, 2)
    out = ingest.run_grid_backfill(spark, root, f"{folder}/store", f"{folder}/rejects", start, end, 2)
    assert_same_rows(rows_of(out.toPandas()), rows_of(ingest.backfill_grid_observations(spark, root).toPandas()))


def _files(folder):
    """Modification time of every data file below a folder."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def _small_table(spark, folder):
    """Twelve months of made-up rows, one per day."""
    schema = spark.createDataFrame([], "day date, v long").schema
    table = KeyedTable(schema, ["day"], ["v"], "date_format(day, 'yyyy-MM')")
    days = spark.sql("select explode(sequence(date'2023-01-01', date'2023-12-31')) as day, 1L as v")
    start_table(spark, folder, table, days)
    return table


def test_a_late_row_rewrites_one_month(spark):
    folder = tempfile.mkdtemp(prefix="late-row-")
    table = _small_table(spark, folder)
    before = _files(f"{folder}/rows")
    late = spark.createDataFrame([(dt.date(2023, 3, 5), 7), (dt.date(2023, 3, 6), 0)], table.schema)
    assert upsert(spark, folder, table, late) == ["2023-03"]
    after = _files(f"{folder}/rows")
    same = {f for f in before if after.get(f) == before[f]}
    assert {f for f in before if "part=2023-03" not in f} == same
    rows = {r["day"]: r["v"] for r in stored_rows(spark, folder, table).collect()}
    assert len(rows) == 365 and rows[dt.date(2023, 3, 5)] == 7 and rows[dt.date(2023, 3, 6)] == 1


def test_no_rows_are_lost_when_a_merge_stops_halfway(spark):
    folder = tempfile.mkdtemp(prefix="stopped-")
    table = _small_table(spark, folder)
    late = spark.createDataFrame([(dt.date(2023, 3, 5), 7)], table.schema)
    upsert(spark, folder, table, late)
    os.rename(f"{folder}/rows/part=2023-03", f"{folder}/gone")   # as if stopped between removing and replacing a month
    assert stored_rows(spark, folder, table).count() == 365 - 31
    upsert(spark, folder, table, late)                             # the replayed batch
    assert stored_rows(spark, folder, table).count() == 365
    start_table(spark, folder, table, late.withColumn("v", late["v"] + 1))   # a started table is not filled again
    assert stored_rows(spark, folder, table).agg({"v": "sum"}).first()[0] == 364 + 7


def test_odd_payload_values(spark):
    # Made-up payload bodies with values that a plain cast would take for numbers.
    values = ["1.5", "NaN", "12d", "0x1p3", "Infinity", " 2 ", "1e2"]
    records = ",".join(f'{{"applicableFor":"2024-01-0{i + 1}","value":"{v}"}}' for i, v in enumerate(values))
    body = f'[{{"publicationId":"PUBA01","publications":[{records}]}}]'
    schema = "payload_id long, zone string, received_at timestamp, http_status int, body string"
    when = dt.datetime(2024, 2, 1)
    grid = spark.createDataFrame([(1, "z", when, 200, body), (2, "z", when, 200, "  "), (3, "z", when, 200, "")], schema)
    assert sorted(r["value"] for r in payloads.grid_observations(grid).collect()) == [1.5, 2.0, 100.0]
    assert {r["payload_id"]: r["reason"] for r in payloads.grid_rejects(grid).collect()} == {
        1: "bad_value", 2: "malformed", 3: "empty_body"}
    hourly = ('{"hourly":{"time":["2024-01-01T00:00",null],"temperature_2m":["x",3],"windspeed_10m":[4.5,null],'
              '"precipitation":[1,2]}}')
    weather = spark.createDataFrame([(1, "l", "z", "archive", when, hourly)],
                                    "payload_id long, location string, zone string, kind string, requested_at timestamp, body string")
    assert payloads.weather_rejects(weather).count() == 0
    assert [(r["gas_date"], r["hours"], r["t2m_c"], r["wind_ms"], r["tp_mm"])
            for r in payloads.payload_daily_rows(weather).collect()] == [(dt.date(2024, 1, 1), 1, None, 4.5, 1.0)]


def test_chunks_start_three_years_before_a_leap_day(spark):
    chunks = ingest.grid_backfill_chunks(spark, data_dir("sf0.001"), as_of="2024-02-29")
    assert chunks.agg({"chunk_start": "min"}).first()[0] == dt.date(2021, 2, 1)


def test_missing_outage_table_reads_as_empty(spark):
    root = tempfile.mkdtemp(prefix="no-outages-")
    for t in ("gas_readings", "weather"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    assert read_optional_table(spark, root, "outage_notices").count() == 0
    f = features.daily_features(spark, root).toPandas()
    assert len(f) > 0 and (f["umm_count"] == 0).all()
