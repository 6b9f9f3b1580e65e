"""The incremental zone report equals a full recomputation, however its input arrives."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from zonecast.operators.partitioned import accumulate
from zonecast.sources.tables import read_table
from zonecast.streaming import zone_report as report


def test_one_pass_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        assert_matches_sql(report.incremental_zone_report(spark, data_dir(scale)), report.ZONE_REPORT_SQL, data_dir(scale))


def test_files_that_land_later_are_merged_alone(spark):
    paths = {t: tempfile.mkdtemp(prefix=f"landing-{t}-") for t in ("gas_readings", "weather")}
    folder = tempfile.mkdtemp(prefix="zone-report-")

    def land(part):
        for table, path in paths.items():
            rows = read_table(spark, data_dir(), table)
            # corrections and copies of a row can land in another part than the row itself
            (rows.filter(F.pmod(F.xxhash64(*rows.columns, F.lit(5)), F.lit(3)) == part).repartition(2)
             .write.mode("append").parquet(path))
        report.zone_report_stream(spark, *paths.values(), folder, max_files_per_trigger=1).awaitTermination()

    for part in (2, 0, 1):
        land(part)
    assert_matches_sql(report.current_zone_report(spark, folder), report.ZONE_REPORT_SQL, data_dir())


def test_a_late_row_touches_one_month_and_a_replayed_batch_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="zone-report-")
    readings, weather = (read_table(spark, data_dir("sf0.001"), t) for t in ("gas_readings", "weather"))

    def apply(readings, weather, batch_id):
        rows = report.reduce_rows(report.report_partials(readings, weather))
        return accumulate(spark, f"{folder}/report", report.REPORT, rows, report.MERGED, batch_id)

    late = weather.filter("step_hours = 0 and run_date = '20240615'")
    rest = weather.exceptAll(late)
    apply(readings, rest, 0)
    apply(readings, rest, 0)
    assert apply(readings.limit(0), late, 1) == ["2024-06"]
    # as if the job stopped after replacing no month but before the stream noted the batch
    assert os.path.isdir(f"{folder}/report/rows/part=2024-06")
    apply(readings.limit(0), late, 1)
    assert_matches_sql(report.current_zone_report(spark, folder), report.ZONE_REPORT_SQL, data_dir("sf0.001"))
