"""Daily training features and forecast-horizon features per zone.

Raw tables are reduced to (zone, day) aggregates first, each one a partial plus
final aggregate, and only those small daily tables are joined.  The only window
(forward-filling linepack) runs after the joins, partitioned by zone over one row
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import calendar_columns, gas_day, hdd, run_day, valid_day, yyyymmdd
from zonecast.sources.payloads import weather_hours
from zonecast.sources.tables import read_optional_table, read_table

DEFAULT_AS_OF = dt.date(2024, 6, 30)

DAILY_FEATURE_COLUMNS = [
    "zone", "gas_date", "demand_mcm", "linepack", "ngt_forecast_mcm", "avg_t2m", "avg_wind_ms",
    "umm_capacity_unavailable", "umm_count", "hdd", "day_of_week", "is_weekend", "month",
]
HORIZON_COLUMNS = [
    "zone", "gas_date", "avg_t2m", "avg_wind_ms", "linepack", "umm_capacity_unavailable", "umm_count",
    "hdd", "day_of_week", "is_weekend", "month", "weather_source",
]


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# ------------------------------------------------------------ daily aggregates

def daily_readings(readings: DataFrame) -> DataFrame:
    """Largest value of each item per zone and gas day (largest, not latest).

    Every reading row counts towards the day, whatever its item, as the day exists
    once the grid published anything for it.
    """
    def item(name: str):
        return F.max(F.when(F.col("data_item") == name, F.col("value")))

    return (readings.groupBy("zone", gas_day("applicable_at").alias("gas_date"))
            .agg(item("actual_demand").alias("demand_mcm"),
                 item("linepack").alias("linepack"),
                 item("demand_forecast").alias("ngt_forecast_mcm")))


def daily_observed_weather(weather: DataFrame) -> DataFrame:
    """Mean observed temperature and wind per zone and day over all station rows."""
    return (weather.filter(F.col("step_hours") == 0)
            .groupBy("zone", run_day("run_date").alias("gas_date"))
            .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_ms").alias("avg_wind_ms")))


def is_active_outage():
    """Status exactly 'Active' and an archive flag that is present and not 'Yes'."""
    return ((F.col("eventStatus") == "Active") & F.col("isArchived").isNotNull()
            & (F.col("isArchived") != "Yes"))


def daily_outages(outages: DataFrame) -> DataFrame:
    """Active unarchived capacity and notice count per zone and start day."""
    return (outages.filter(is_active_outage())
            .groupBy("zone", gas_day("eventStart").alias("gas_date"))
            .agg(F.sum("unavailableCapacity").alias("umm_capacity_unavailable"),
                 F.count(F.lit(1)).alias("umm_count")))


def with_model_inputs(df: DataFrame) -> DataFrame:
    cal = calendar_columns("gas_date")
    return (df.withColumn("hdd", hdd("avg_t2m"))
            .withColumn("day_of_week", cal["day_of_week"])
            .withColumn("is_weekend", cal["is_weekend"])
            .withColumn("month", cal["month"]))


def build_daily_features(readings: DataFrame, weather: DataFrame, outages: DataFrame) -> DataFrame:
    """One training feature row per zone and gas day.

    Readings join observed weather (inner) and daily outages (left, 0 when none).
    A null linepack takes the zone's last earlier non-null value in date order.
    """
    joined = (daily_readings(readings)
              .join(daily_observed_weather(weather), ["zone", "gas_date"], "inner")
              .join(daily_outages(outages), ["zone", "gas_date"], "left")
              .withColumn("umm_capacity_unavailable", F.coalesce("umm_capacity_unavailable", F.lit(0.0)))
              .withColumn("umm_count", F.coalesce("umm_count", F.lit(0)).cast("bigint")))
    fill = Window.partitionBy("zone").orderBy("gas_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("linepack", F.last("linepack", ignorenulls=True).over(fill))
    return with_model_inputs(filled).select(*DAILY_FEATURE_COLUMNS)


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily feature table from the stored tables under ``root``.

    A missing outage table counts as no outages; any other read error fails.
    """
    return build_daily_features(read_table(spark, root, "gas_readings"),
                                read_table(spark, root, "weather"),
                                read_optional_table(spark, root, "outage_notices"))


def write_daily_features(features: DataFrame, path: str) -> None:
    """Persist the feature table, replacing any earlier build."""
    features.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------ forecast weather

def forecast_run_weather(weather: DataFrame) -> DataFrame:
    """Daily zone weather of every stored forecast run, by valid day and lead."""
    fc = weather.filter(F.col("step_hours") > 0)
    return (fc.groupBy("zone", run_day("run_date").alias("run_date"),
                       valid_day("run_date", "step_hours").alias("valid_date"))
            .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_ms").alias("avg_wind_ms"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("lead_days", F.date_diff("valid_date", "run_date").cast("int"))
            .select("zone", "run_date", "valid_date", "lead_days", "avg_t2m", "avg_wind_ms", "rows"))


def latest_run_weather(weather: DataFrame, as_of: dt.date) -> DataFrame:
    """Per zone, the latest forecast run issued on or before as_of, as daily means by valid day.

    One scan: forecast rows are first reduced to (zone, run, valid day) means, a
    partial aggregate, and the latest run per zone is then picked by a window over
    that small table.  The run date is compared as ``yyyyMMdd`` text, so the
    filter reaches the scan.
    """
    fc = weather.filter((F.col("step_hours") > 0) & (F.col("run_date") <= as_of.strftime("%Y%m%d")))
    runs = (fc.groupBy("zone", F.col("run_date").cast("int").alias("_run"),
                       valid_day("run_date", "step_hours").alias("gas_date"))
            .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_ms").alias("avg_wind_ms")))
    newest = F.max("_run").over(Window.partitionBy("zone"))
    return runs.withColumn("_newest", newest).filter(F.col("_run") == F.col("_newest")).drop("_run", "_newest")


def fallback_weather(payloads: DataFrame, as_of: dt.date, n: int = 7) -> DataFrame:
    """Daily zone outlook from each location's latest forecast payload at as_of.

    The latest payload per location is chosen on metadata only (no bodies move);
    a chosen payload that fails to parse leaves its location out.  Hours of all
    chosen payloads of a zone are pooled into one mean per day; the first n days
    after as_of are kept.
    """
    fc = payloads.filter((F.col("kind") == "forecast") & (F.to_date("requested_at") <= F.lit(as_of)))
    chosen = (fc.groupBy("location")
              .agg(F.max_by("payload_id", F.struct("requested_at", "payload_id")).alias("payload_id")))
    hours = weather_hours(fc.join(chosen, ["location", "payload_id"], "left_semi"))
    daily = (hours.filter(F.col("gas_date") > F.lit(as_of))
             .groupBy("zone", "gas_date")
             .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_kmh").alias("avg_wind_ms")))
    first_n = Window.partitionBy("zone").orderBy("gas_date")
    return (daily.withColumn("_k", F.row_number().over(first_n)).filter(F.col("_k") <= n).drop("_k")
            .select("zone", "gas_date", "avg_t2m", "avg_wind_ms"))


def latest_linepack(readings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per zone, the latest non-null linepack with gas day on or before as_of."""
    lp = readings.filter((F.col("data_item") == "linepack") & F.col("value").isNotNull()
                         & (gas_day("applicable_at") <= F.lit(as_of)))
    return lp.groupBy("zone").agg(
        F.max_by("value", F.struct("applicable_at", "created_at", "value")).alias("linepack"))


def outage_snapshot(outages: DataFrame) -> DataFrame:
    """Per zone, total capacity (0 if none) and count of active unarchived notices."""
    return (outages.filter(is_active_outage()).groupBy("zone")
            .agg(F.coalesce(F.sum("unavailableCapacity"), F.lit(0.0)).alias("umm_capacity_unavailable"),
                 F.count(F.lit(1)).alias("umm_count")))


def build_horizon_features(weather: DataFrame, payloads: DataFrame, readings: DataFrame,
                           outages: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, n: int = 7) -> DataFrame:
    """Feature rows for D+1..D+n per zone, without a target.

    Weather comes from the zone's latest stored run; when that run has no
    temperature on D+1..D+n the zone takes the payload outlook instead, all or
    nothing.  Linepack and the outage snapshot are carried onto every day.
    """
    as_of = _as_date(as_of)
    lo, hi = as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=n)
    in_horizon = F.col("gas_date").between(F.lit(lo), F.lit(hi))
    store = latest_run_weather(weather, as_of).filter(in_horizon).withColumn("weather_source", F.lit("store"))
    fallback = fallback_weather(payloads, as_of, n).filter(in_horizon).withColumn("weather_source", F.lit("payload"))
    # All or nothing per zone: the stored run if it has any temperature in the horizon, else the payloads.
    from_store = F.col("weather_source") == "store"
    store_ok = F.max(F.when(from_store & F.col("avg_t2m").isNotNull(), 1).otherwise(0)).over(Window.partitionBy("zone"))
    wx = (store.unionByName(fallback).withColumn("_store_ok", store_ok)
          .filter(F.when(F.col("_store_ok") == 1, from_store).otherwise(~from_store)).drop("_store_ok"))
    snap = outage_snapshot(outages)
    out = (wx.join(latest_linepack(readings, as_of), "zone", "left")
           .join(snap, "zone", "left")
           .withColumn("linepack", F.coalesce("linepack", F.lit(0.0)))
           .withColumn("umm_capacity_unavailable", F.coalesce("umm_capacity_unavailable", F.lit(0.0)))
           .withColumn("umm_count", F.coalesce("umm_count", F.lit(0)).cast("bigint")))
    return with_model_inputs(out).select(*HORIZON_COLUMNS)


def horizon_features(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, n: int = 7) -> DataFrame:
    """Feature rows for the n days after as_of per zone, scored by the forecast models."""
    return build_horizon_features(read_table(spark, root, "weather"), read_table(spark, root, "weather_payloads"),
                                  read_table(spark, root, "gas_readings"),
                                  read_optional_table(spark, root, "outage_notices"), as_of, n)


def next_day_features(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The D+1 feature row per zone: the horizon with n = 1."""
    return horizon_features(spark, root, as_of, 1)


def fallback_forecast_weather(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                              n: int = 7) -> DataFrame:
    """Daily zone outlook for the n days after as_of from each location's latest forecast payload."""
    return fallback_weather(read_table(spark, root, "weather_payloads"), _as_date(as_of), n)


def forecast_run_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily zone weather of every stored forecast run by valid day and lead."""
    return forecast_run_weather(read_table(spark, root, "weather"))


__all__ = [
    "DEFAULT_AS_OF", "build_daily_features", "daily_features", "build_horizon_features", "horizon_features",
    "next_day_features", "fallback_forecast_weather", "forecast_run_daily_weather", "yyyymmdd",
]


DAILY_FEATURES_SQL = """
WITH r AS (
  SELECT zone, CAST(applicable_at AS DATE) AS gas_date,
         MAX(CASE WHEN data_item = 'actual_demand' THEN value END) AS demand_mcm,
         MAX(CASE WHEN data_item = 'linepack' THEN value END) AS linepack,
         MAX(CASE WHEN data_item = 'demand_forecast' THEN value END) AS ngt_forecast_mcm
  FROM gas_readings GROUP BY 1, 2),
w AS (
  SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, AVG(t2m_c) AS avg_t2m,
         AVG(wind_ms) AS avg_wind_ms
  FROM weather WHERE step_hours = 0 GROUP BY 1, 2),
o AS (
  SELECT zone, CAST(eventStart AS DATE) AS gas_date, SUM(unavailableCapacity) AS cap, COUNT(*) AS n
  FROM outage_notices WHERE eventStatus = 'Active' AND isArchived IS NOT NULL AND isArchived <> 'Yes'
  GROUP BY 1, 2),
j AS (
  SELECT r.zone, r.gas_date, demand_mcm,
         LAST_VALUE(linepack IGNORE NULLS) OVER (PARTITION BY r.zone ORDER BY r.gas_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS linepack,
         ngt_forecast_mcm, avg_t2m, avg_wind_ms,
         COALESCE(cap, 0.0) AS umm_capacity_unavailable, CAST(COALESCE(n, 0) AS BIGINT) AS umm_count
  FROM r JOIN w ON r.zone = w.zone AND r.gas_date = w.gas_date
  LEFT JOIN o ON r.zone = o.zone AND r.gas_date = o.gas_date)
SELECT *, CASE WHEN avg_t2m IS NULL THEN NULL ELSE GREATEST(0.0, 15.5 - avg_t2m) END AS hdd,
       CAST(isodow(gas_date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(gas_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(gas_date) AS INTEGER) AS month
FROM j
"""

FORECAST_RUN_DAILY_WEATHER_SQL = """
SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS run_date,
       CAST(strptime(run_date, '%Y%m%d') + step_hours * INTERVAL 1 HOUR AS DATE) AS valid_date,
       CAST(CAST(strptime(run_date, '%Y%m%d') + step_hours * INTERVAL 1 HOUR AS DATE)
            - CAST(strptime(run_date, '%Y%m%d') AS DATE) AS INTEGER) AS lead_days,
       AVG(t2m_c) AS avg_t2m, AVG(wind_ms) AS avg_wind_ms, COUNT(*) AS rows
FROM weather WHERE step_hours > 0 GROUP BY 1, 2, 3, 4
"""


def _horizon_sql(n: int, with_features: bool = True) -> str:
    """Reference SQL of the horizon (as_of 2024-06-30, n days); fallback rows alone without features."""
    from zonecast.sources.payloads import WEATHER_HOURS_CTE
    lo, hi = "DATE '2024-07-01'", f"DATE '2024-06-30' + INTERVAL {n} DAY"
    fallback = f"""WITH {WEATHER_HOURS_CTE},
chosen AS (
  SELECT payload_id FROM (
    SELECT payload_id, ROW_NUMBER() OVER (PARTITION BY location ORDER BY requested_at DESC, payload_id DESC) AS rn
    FROM weather_payloads
    WHERE kind = 'forecast' AND CAST(timezone('UTC', requested_at) AS DATE) <= DATE '2024-06-30') WHERE rn = 1),
fb_days AS (
  SELECT zone, gas_date, AVG(t2m_c) AS avg_t2m, AVG(wind_kmh) AS avg_wind_ms FROM hours
  WHERE payload_id IN (SELECT payload_id FROM chosen) AND gas_date > DATE '2024-06-30' GROUP BY 1, 2),
fb AS (SELECT zone, gas_date, avg_t2m, avg_wind_ms FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY zone ORDER BY gas_date) AS k FROM fb_days) WHERE k <= {n})"""
    if not with_features:
        return fallback + " SELECT * FROM fb"
    return fallback + f""",
fc AS (SELECT zone, CAST(run_date AS INTEGER) AS run,
              CAST(strptime(run_date, '%Y%m%d') + step_hours * INTERVAL 1 HOUR AS DATE) AS gas_date, t2m_c, wind_ms
       FROM weather WHERE step_hours > 0 AND run_date <= '20240630'),
latest AS (SELECT zone, MAX(run) AS run FROM fc GROUP BY zone),
store AS (SELECT fc.zone, gas_date, AVG(t2m_c) AS avg_t2m, AVG(wind_ms) AS avg_wind_ms
          FROM fc JOIN latest ON fc.zone = latest.zone AND fc.run = latest.run
          WHERE gas_date BETWEEN {lo} AND {hi} GROUP BY 1, 2),
ok AS (SELECT zone FROM store GROUP BY zone HAVING COUNT(avg_t2m) > 0),
wx AS (SELECT *, 'store' AS weather_source FROM store WHERE zone IN (SELECT zone FROM ok)
       UNION ALL
       SELECT *, 'payload' FROM fb WHERE zone NOT IN (SELECT zone FROM ok) AND gas_date BETWEEN {lo} AND {hi}),
lp AS (SELECT zone, value AS linepack FROM (
         SELECT zone, value, ROW_NUMBER() OVER (PARTITION BY zone ORDER BY applicable_at DESC, created_at DESC,
                value DESC) AS rn
         FROM gas_readings WHERE data_item = 'linepack' AND value IS NOT NULL
           AND CAST(applicable_at AS DATE) <= DATE '2024-06-30') WHERE rn = 1),
snap AS (SELECT zone, COALESCE(SUM(unavailableCapacity), 0.0) AS cap, COUNT(*) AS n FROM outage_notices
         WHERE eventStatus = 'Active' AND isArchived IS NOT NULL AND isArchived <> 'Yes' GROUP BY zone)
SELECT wx.zone, CAST(gas_date AS DATE) AS gas_date, avg_t2m, avg_wind_ms, COALESCE(linepack, 0.0) AS linepack,
       COALESCE(cap, 0.0) AS umm_capacity_unavailable, CAST(COALESCE(n, 0) AS BIGINT) AS umm_count,
       CASE WHEN avg_t2m IS NULL THEN NULL ELSE GREATEST(0.0, 15.5 - avg_t2m) END AS hdd,
       CAST(isodow(gas_date) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(gas_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(gas_date) AS INTEGER) AS month, weather_source
FROM wx LEFT JOIN lp ON wx.zone = lp.zone LEFT JOIN snap ON wx.zone = snap.zone
"""


HORIZON_FEATURES_SQL = _horizon_sql(7)
NEXT_DAY_FEATURES_SQL = _horizon_sql(1)
FALLBACK_FORECAST_WEATHER_SQL = _horizon_sql(7, with_features=False)


def zone_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Observed weather per zone and day: reporting stations, rows, mean, lowest and highest temperature, mean wind.

    The weather half of the feature table on its own, to see how many stations
    and rows stand behind each day's mean.  A partial plus final aggregate.
    """
    w = read_table(spark, root, "weather").filter(F.col("step_hours") == 0)
    return (w.groupBy("zone", run_day("run_date").alias("gas_date"))
            .agg(F.count_distinct("location").alias("stations"), F.count(F.lit(1)).alias("rows"),
                 F.avg("t2m_c").alias("avg_t2m"), F.min("t2m_c").alias("min_t2m"), F.max("t2m_c").alias("max_t2m"),
                 F.avg("wind_ms").alias("avg_wind_ms")))


ZONE_WEATHER_DAILY_SQL = """
SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, COUNT(DISTINCT location) AS stations,
       COUNT(*) AS rows, AVG(t2m_c) AS avg_t2m, MIN(t2m_c) AS min_t2m, MAX(t2m_c) AS max_t2m,
       AVG(wind_ms) AS avg_wind_ms
FROM weather WHERE step_hours = 0 GROUP BY 1, 2
"""
