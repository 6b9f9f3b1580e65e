"""Report tables recomputed on a timer, so dashboards read tables instead of raw data.

The timer is a Structured Streaming trigger over Spark's rate source: every
``every`` one micro-batch fires and recomputes each report into a new folder.
When all are written, a manifest row per report names its folder.  Readers follow
the newest manifest, so they see reports of one refresh only, also those that have
become empty, and a refresh that fails half-way changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.versioned import read_latest, write_version
from zonecast.plans import accuracy, reports
from zonecast.plans.features import DEFAULT_AS_OF
from zonecast.session import job_folder

REPORTS = {
    "actuals_and_forecasts": lambda s, r, a: reports.actuals_and_forecasts(s, r, a),
    "latest_forecasts": lambda s, r, a: reports.latest_forecasts(s, r),
    "active_outages": lambda s, r, a: reports.active_outages(s, r),
    "top_outages": lambda s, r, a: reports.top_outages(s, r),
    "supply_vs_demand": lambda s, r, a: reports.supply_vs_demand(s, r, a),
    "hdd_vs_demand": lambda s, r, a: reports.hdd_vs_demand(s, r),
    "hdd_demand_trend": lambda s, r, a: reports.hdd_demand_trend(s, r),
    "multi_day_forecast": lambda s, r, a: reports.multi_day_forecast(s, r, a),
    "latest_model_evaluation": lambda s, r, a: reports.latest_model_evaluation(s, r),
    "kpi_summary": lambda s, r, a: reports.kpi_summary(s, r),
    "training_leaderboard": lambda s, r, a: reports.training_leaderboard(s, r),
    "forecast_accuracy": lambda s, r, a: accuracy.forecast_accuracy(s, r),
}

MANIFEST = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType()),
                         T.StructField("as_of", T.StringType()), T.StructField("path", T.StringType())])


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def refresh_reports(spark: SparkSession, root: str, out_dir: str, version: int,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recompute every report as ``version`` under ``out_dir``; returns (report, rows, version) per table."""
    written = []
    for name, build in REPORTS.items():
        path = f"{out_dir}/{name}/{uuid.uuid4().hex}"
        build(spark, root, as_of).write.parquet(path)
        written.append((name, spark.read.parquet(path).count(), str(as_of), path))
    manifest = spark.createDataFrame(written, MANIFEST)
    write_version(manifest, f"{out_dir}/manifest", version)
    return manifest.select("report", "rows", F.lit(version).cast("long").alias("version"))


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A report as of the newest complete refresh."""
    _, manifest = read_latest(spark, f"{out_dir}/manifest", MANIFEST)
    if manifest is None:
        raise FileNotFoundError(f"no refresh has been completed in {out_dir}")
    return spark.read.parquet(manifest.filter(F.col("report") == name).first()["path"])


def report_refresh_stream(spark: SparkSession, root: str, out_dir: str, every: str = "60 seconds",
                          today: Callable[[], dt.date] = utc_today):
    """Start the long-running refresh: one recomputation of all reports per trigger, as of the day it then is."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def handle(_batch: DataFrame, batch_id: int) -> None:
        refresh_reports(spark, root, out_dir, batch_id, today())

    return (ticks.writeStream.foreachBatch(handle).trigger(processingTime=every)
            .option("checkpointLocation", f"{out_dir}/_checkpoint").start())


def refresh_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of all report tables into a fresh folder; returns the row count of each."""
    return refresh_reports(spark, root, job_folder(spark, "report_refresh"), 0)
