"""The daily zone report, kept current from newly arrived rows alone.

Readings and weather are read as one stream.  Each batch is reduced to one partial row per
zone and day (largest values, sums and counts), which is merged into that day's row of the
report table; only months with new rows are read and rewritten.  A late row thus corrects
its old day at the cost of a month, and no raw row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.calendar import gas_day, hdd, run_day
from zonecast.operators.partitioned import KeyedTable, accumulate, stored_rows
from zonecast.session import job_folder
from zonecast.streaming.upserts import read_stream, run_batches, table_stream_path

ITEMS = {"demand_mcm": "actual_demand", "supply_mcm": "total_supply", "linepack": "linepack",
         "operator_forecast_mcm": "demand_forecast"}
SUMS = {"t2m": "t2m_c", "wind": "wind_ms"}
MERGED = {**dict.fromkeys(ITEMS, F.max), **dict.fromkeys([*SUMS, *[f"n_{c}" for c in SUMS], "weather_rows"], F.sum)}
REPORT = KeyedTable(
    T.StructType([T.StructField("zone", T.StringType()), T.StructField("gas_date", T.DateType()),
                  *[T.StructField(c, T.DoubleType()) for c in [*ITEMS, *SUMS]],
                  *[T.StructField(c, T.LongType()) for c in [*[f"n_{c}" for c in SUMS], "weather_rows", "batch"]]]),
    ["zone", "gas_date"], ["batch"], "date_format(gas_date, 'yyyy-MM')")


def report_partials(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of both tables side by side, before they are reduced; works on batch and streaming frames."""
    grid = readings.select("zone", gas_day("applicable_at").alias("gas_date"),
                           *[F.when(F.col("data_item") == item, F.col("value")).alias(c) for c, item in ITEMS.items()])
    observed = weather.filter(F.col("step_hours") == 0).select(
        "zone", run_day("run_date").alias("gas_date"), *[F.col(source).alias(c) for c, source in SUMS.items()],
        F.lit(1).cast("long").alias("weather_rows"))
    return grid.unionByName(observed, allowMissingColumns=True)


def reduce_rows(rows: DataFrame) -> DataFrame:
    """One partial row per zone and day."""
    return rows.groupBy("zone", "gas_date").agg(
        *[F.max(c).alias(c) for c in ITEMS], *[F.sum(c).alias(c) for c in SUMS],
        *[F.count(c).alias(f"n_{c}") for c in SUMS], F.count("weather_rows").alias("weather_rows"))


def finish_report(days: DataFrame) -> DataFrame:
    """The report's columns from merged partial rows."""
    means = {"avg_t2m": F.try_divide("t2m", "n_t2m"), "avg_wind_ms": F.try_divide("wind", "n_wind")}
    return (days.withColumns(means).withColumn("hdd", hdd("avg_t2m"))
            .select("zone", "gas_date", *ITEMS, "avg_t2m", "avg_wind_ms", "hdd", "weather_rows"))


def zone_report_stream(spark: SparkSession, readings_path: str, weather_path: str, folder: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True, every: str = "1 minute"):
    """Start the stream that keeps the report under ``folder``: once over all new files, or on a timer.

    ``folder`` also holds the stream's checkpoint; the two belong together.
    """
    rows = report_partials(read_stream(spark, readings_path, "gas_readings", max_files_per_trigger),
                           read_stream(spark, weather_path, "weather", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        accumulate(spark, f"{folder}/report", REPORT, reduce_rows(batch), MERGED, batch_id)

    return run_batches(rows, handle, f"{folder}/checkpoint", available_now, every)


def current_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as of the last batch."""
    return finish_report(stored_rows(spark, f"{folder}/report", REPORT))


def incremental_zone_report(spark: SparkSession, root: str) -> DataFrame:
    """Stream all readings and weather rows into the daily zone report and return it."""
    folder = job_folder(spark, "zone_report")
    zone_report_stream(spark, table_stream_path(root, "gas_readings"), table_stream_path(root, "weather"),
                       folder).awaitTermination()
    return current_zone_report(spark, folder)


ZONE_REPORT_SQL = """
WITH g AS (
  SELECT zone, CAST(applicable_at AS DATE) AS gas_date,
         MAX(value) FILTER (WHERE data_item = 'actual_demand') AS demand_mcm,
         MAX(value) FILTER (WHERE data_item = 'total_supply') AS supply_mcm,
         MAX(value) FILTER (WHERE data_item = 'linepack') AS linepack,
         MAX(value) FILTER (WHERE data_item = 'demand_forecast') AS operator_forecast_mcm
  FROM gas_readings GROUP BY 1, 2),
w AS (
  SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, AVG(t2m_c) AS avg_t2m,
         AVG(wind_ms) AS avg_wind_ms, COUNT(*) AS weather_rows
  FROM weather WHERE step_hours = 0 GROUP BY 1, 2)
SELECT COALESCE(g.zone, w.zone) AS zone, COALESCE(g.gas_date, w.gas_date) AS gas_date, demand_mcm, supply_mcm, linepack,
       operator_forecast_mcm, avg_t2m, avg_wind_ms,
       CASE WHEN avg_t2m IS NOT NULL THEN GREATEST(0.0, 15.5 - avg_t2m) END AS hdd, COALESCE(weather_rows, 0) AS weather_rows
FROM g FULL JOIN w ON g.zone = w.zone AND g.gas_date = w.gas_date
"""
