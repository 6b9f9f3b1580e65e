"""Streams equal their batch jobs, also when stopped and resumed from the checkpoint with new files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from zonecast.plans.ingest import backfill_grid_observations, backfill_weather_observed, current_outage_notices
from zonecast.sources.tables import read_table
from zonecast.streaming import feeds, upserts


def _land_in_two_parts(spark, name, key):
    """Write a table to a landing folder in two appends; returns (folder, second-part writer)."""
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = read_table(spark, data_dir(), name)
    part = F.abs(F.hash(key)) % 2
    df.filter(part == 0).repartition(3).write.mode("append").parquet(landing)

    def second():
        df.filter(part == 1).repartition(3).write.mode("append").parquet(landing)

    return landing, second


def _same(a, b):
    assert_same_rows(rows_of(a.toPandas()), rows_of(b.toPandas()))


def test_outage_stream_resumes_and_equals_batch(spark):
    landing, second = _land_in_two_parts(spark, "outage_notices", "id")
    folder = tempfile.mkdtemp(prefix="outage-stream-")
    upserts.outage_current_stream(spark, landing, folder, max_files_per_trigger=1).awaitTermination()
    second()
    upserts.outage_current_stream(spark, landing, folder, max_files_per_trigger=2).awaitTermination()
    _same(upserts.current_notices_of(spark, folder), current_outage_notices(spark, data_dir()))


def test_grid_upsert_stream_resumes_and_equals_backfill(spark):
    landing, second = _land_in_two_parts(spark, "grid_payloads", "payload_id")
    folder = tempfile.mkdtemp(prefix="grid-stream-")
    seed = read_table(spark, data_dir(), "gas_readings")
    upserts.grid_upsert_stream(spark, landing, seed, folder, max_files_per_trigger=1).awaitTermination()
    second()
    upserts.grid_upsert_stream(spark, landing, seed, folder, max_files_per_trigger=1).awaitTermination()
    _same(upserts.current_readings(spark, folder), backfill_grid_observations(spark, data_dir()))


def test_weather_upsert_stream_equals_backfill(spark):
    landing, second = _land_in_two_parts(spark, "weather_payloads", "payload_id")
    second()
    folder = tempfile.mkdtemp(prefix="weather-stream-")
    seed = read_table(spark, data_dir(), "weather")
    upserts.weather_upsert_stream(spark, landing, seed, folder, max_files_per_trigger=2).awaitTermination()
    _same(upserts.current_weather(spark, folder), backfill_weather_observed(spark, data_dir()))


def test_feed_count_stream_resumes_and_equals_batch(spark):
    landing, second = _land_in_two_parts(spark, "feed_messages", "msg_id")
    folder = tempfile.mkdtemp(prefix="feed-stream-")
    feeds.feed_count_stream(spark, landing, folder, max_files_per_trigger=1).awaitTermination()
    second()
    feeds.feed_count_stream(spark, landing, folder, max_files_per_trigger=1).awaitTermination()
    _same(feeds.current_feed_counts(spark, folder), feeds.batch_feed_counts(spark, data_dir()))


def test_replayed_batches_keep_the_store_exact(spark):
    from zonecast.operators.partitioned import start_table, stored_rows, upsert
    from zonecast.sources.payloads import grid_observations
    store = tempfile.mkdtemp(prefix="replay-")
    start_table(spark, store, upserts.READINGS, read_table(spark, data_dir(), "gas_readings"))
    payloads = read_table(spark, data_dir(), "grid_payloads")
    for part in (2, 0, 1, 0, 2):   # in any order, some twice
        upsert(spark, store, upserts.READINGS, grid_observations(payloads.filter(F.col("payload_id") % 3 == part)))
    _same(stored_rows(spark, store, upserts.READINGS), backfill_grid_observations(spark, data_dir()))


def test_reports_may_be_empty_at_any_refresh(spark):
    import datetime as dt
    import os

    from zonecast.plans.reports import kpi_summary
    from zonecast.streaming import refresh
    root, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="reports-")
    for name in ("weather", "gas_readings", "demand_forecasts", "model_evaluations"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    notices, table = read_table(spark, data_dir("sf0.001"), "outage_notices"), os.path.join(root, "outage_notices.parquet")

    notices.limit(0).write.parquet(table)   # empty on the first refresh, then filled, then empty again
    refresh.refresh_reports(spark, root, out, 0)
    assert refresh.read_report(spark, out, "active_outages").count() == 0
    notices.write.mode("overwrite").parquet(table)
    refresh.refresh_reports(spark, root, out, 1)
    active = notices.filter("eventStatus = 'Active' and isArchived <> 'Yes'").count()
    assert refresh.read_report(spark, out, "active_outages").count() == active > 0
    notices.limit(0).write.mode("overwrite").parquet(table)
    refresh.refresh_reports(spark, root, out, 2)
    assert refresh.read_report(spark, out, "active_outages").count() == 0
    _same(refresh.read_report(spark, out, "kpi_summary"), kpi_summary(spark, root))


def test_timed_refresh_moves_on_with_the_day(spark):
    import datetime as dt
    import time

    from zonecast.operators.versioned import committed_versions
    from zonecast.plans.reports import supply_vs_demand
    from zonecast.streaming import refresh
    out, root, days = tempfile.mkdtemp(prefix="timed-"), data_dir("sf0.001"), []

    def today():
        days.append(dt.date(2024, 6, 10 + 10 * min(len(days), 1)))
        return days[-1]

    query = refresh.report_refresh_stream(spark, root, out, "1 second", today)
    try:
        deadline = time.time() + 150
        while time.time() < deadline and query.isActive and len(committed_versions(spark, f"{out}/manifest")) < 2:
            time.sleep(1)
    finally:
        query.stop()
    _same(refresh.read_report(spark, out, "supply_vs_demand"), supply_vs_demand(spark, root, dt.date(2024, 6, 20)))
