"""Report tables behind the dashboards: forecasts, outages, demand and evaluations.

Each report is a keyed aggregate or a per-zone "newest rows" filter.  Newest rows
and top-k lists use a ranked window that Spark limits per partition before the
shuffle, so a whole zone is never sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import gas_day, hdd, run_day
from zonecast.operators.latest import first_ranked, latest_per_key
from zonecast.plans.features import DEFAULT_AS_OF, _as_date, is_active_outage
from zonecast.sources.tables import read_table

# Display names of the series in the actuals-and-forecasts chart; other model
# names are shown as stored.
SERIES_ACTUAL = "Actual"
SERIES_OPERATOR = "NGT Forecast"
SERIES_BY_MODEL = {"linear": "Linear Model", "gbm": "GBM Model"}
KPI_MODELS = ["linear", "gbm", "rf", "lstm"]


def _daily_item_max(readings: DataFrame, items: dict[str, str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("data_item") == item, F.col("value"))).alias(name) for name, item in items.items()]
    return readings.groupBy("zone", gas_day("applicable_at").alias("gas_date")).agg(*aggs)


def actuals_and_forecasts(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                          days: int = 60) -> DataFrame:
    """Long table of actual demand, operator forecast and stored model forecasts since as_of - days."""
    cut = _as_date(as_of) - dt.timedelta(days=days)
    readings = read_table(spark, root, "gas_readings").filter(
        F.col("data_item").isin("actual_demand", "demand_forecast") & (gas_day("applicable_at") >= F.lit(cut)))
    grid = (_daily_item_max(readings, {"a": "actual_demand", "f": "demand_forecast"})
            .select("zone", "gas_date", F.inline(F.array(
                F.struct(F.lit(SERIES_ACTUAL).alias("series"), F.col("a").alias("value_mcm")),
                F.struct(F.lit(SERIES_OPERATOR).alias("series"), F.col("f").alias("value_mcm")))))
            .filter(F.col("value_mcm").isNotNull()))
    mapping = F.create_map(*[F.lit(x) for kv in SERIES_BY_MODEL.items() for x in kv])
    models = (read_table(spark, root, "demand_forecasts").filter(F.col("forecast_date") >= F.lit(cut))
              .select("zone", F.col("forecast_date").alias("gas_date"),
                      F.coalesce(F.try_element_at(mapping, F.col("model_name")), F.col("model_name")).alias("series"),
                      F.col("forecast_demand_mcm").alias("value_mcm")))
    return grid.unionByName(models)


ACTUALS_AND_FORECASTS_SQL = """
WITH d AS (
  SELECT zone, CAST(applicable_at AS DATE) AS gas_date,
         MAX(CASE WHEN data_item = 'actual_demand' THEN value END) AS a,
         MAX(CASE WHEN data_item = 'demand_forecast' THEN value END) AS f
  FROM gas_readings
  WHERE CAST(applicable_at AS DATE) >= DATE '2024-06-30' - INTERVAL 60 DAY
  GROUP BY 1, 2)
SELECT zone, gas_date, 'Actual' AS series, a AS value_mcm FROM d WHERE a IS NOT NULL
UNION ALL
SELECT zone, gas_date, 'NGT Forecast', f FROM d WHERE f IS NOT NULL
UNION ALL
SELECT zone, forecast_date, CASE model_name WHEN 'linear' THEN 'Linear Model' WHEN 'gbm' THEN 'GBM Model'
       ELSE model_name END, forecast_demand_mcm
FROM demand_forecasts WHERE forecast_date >= DATE '2024-06-30' - INTERVAL 60 DAY
"""


def newest_run(forecasts: DataFrame) -> DataFrame:
    """Rows of each zone's newest forecast run (created_at equal to the zone's maximum)."""
    return first_ranked(forecasts.filter(F.col("created_at").isNotNull()), ["zone"], [F.desc("created_at")])


def build_latest_forecasts(forecasts: DataFrame, horizon: str = "first") -> DataFrame:
    """Headline forecast per zone and model from the zone's newest run.

    horizon 'first' keeps the run's earliest forecast date (its D+1); 'last' keeps
    the zone's latest forecast date over the whole table.
    """
    if horizon == "first":
        pick = first_ranked(forecasts.filter(F.col("created_at").isNotNull()), ["zone"],
                            [F.desc("created_at"), F.asc_nulls_last("forecast_date")])
        pick = pick.filter(F.col("forecast_date").isNotNull())
    elif horizon == "last":
        last = forecasts.groupBy("zone").agg(F.max("forecast_date").alias("forecast_date"))
        pick = newest_run(forecasts).join(last, ["zone", "forecast_date"], "left_semi")
    else:
        raise ValueError("horizon must be 'first' or 'last'")
    return pick.select("zone", "model_name", "forecast_demand_mcm", "hdd", "avg_wind_ms", "forecast_date",
                       "created_at")


def latest_forecasts(spark: SparkSession, root: str, horizon: str = "first") -> DataFrame:
    """Headline forecast of each model from each zone's newest forecast run."""
    return build_latest_forecasts(read_table(spark, root, "demand_forecasts"), horizon)


LATEST_FORECASTS_SQL = """
WITH run AS (
  SELECT f.* FROM demand_forecasts f
  JOIN (SELECT zone, MAX(created_at) AS m FROM demand_forecasts GROUP BY zone) x
    ON f.zone = x.zone AND f.created_at = x.m),
first AS (SELECT zone, MIN(forecast_date) AS d FROM run GROUP BY zone)
SELECT r.zone, model_name, forecast_demand_mcm, hdd, avg_wind_ms, forecast_date, created_at
FROM run r JOIN first ON r.zone = first.zone AND r.forecast_date = first.d
"""


def build_active_outages(outages: DataFrame) -> DataFrame:
    """Every stored active, unarchived notice row, largest capacity first."""
    return (outages.filter(is_active_outage())
            .select("id", "zone", "eventStatus", "unavailableCapacity", "eventStart", "eventStop",
                    "affectedAssetName", "remarks")
            .orderBy(F.desc_nulls_last("unavailableCapacity")))


def active_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored active, unarchived outage notice row, largest capacity first."""
    return build_active_outages(read_table(spark, root, "outage_notices"))


ACTIVE_OUTAGES_SQL = """
SELECT id, zone, eventStatus, unavailableCapacity, eventStart, eventStop, affectedAssetName, remarks
FROM outage_notices
WHERE eventStatus = 'Active' AND isArchived IS NOT NULL AND isArchived <> 'Yes'
"""


def build_top_outages(outages: DataFrame, k: int = 8) -> DataFrame:
    """The k largest distinct active outages per zone with shortened display text."""
    active = build_active_outages(outages).distinct()
    w = Window.partitionBy("zone").orderBy(F.desc_nulls_last("unavailableCapacity"), F.asc("id"),
                                           F.asc("eventStart"))
    top = active.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    cap = F.col("unavailableCapacity")
    return top.select(
        "zone", "rank", "id",
        F.substring("affectedAssetName", 1, 30).alias("asset"),
        F.date_format("eventStart", "yyyy-MM-dd").alias("start_day"),
        F.date_format("eventStop", "yyyy-MM-dd").alias("stop_day"),
        F.when(cap.isNull(), F.lit("")).otherwise(F.format_string("%.1f", F.round(cap, 1))).alias("capacity_text"),
        "unavailableCapacity")


def top_outages(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The eight largest distinct active outages per zone with shortened display text."""
    return build_top_outages(read_table(spark, root, "outage_notices"), k)


TOP_OUTAGES_SQL = """
WITH a AS (
  SELECT DISTINCT id, zone, eventStatus, unavailableCapacity, eventStart, eventStop, affectedAssetName, remarks
  FROM outage_notices
  WHERE eventStatus = 'Active' AND isArchived IS NOT NULL AND isArchived <> 'Yes'),
r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY zone ORDER BY unavailableCapacity DESC NULLS LAST,
         id ASC, eventStart ASC) AS INTEGER) AS rank FROM a)
SELECT zone, rank, id, substr(affectedAssetName, 1, 30) AS asset,
       strftime(eventStart, '%Y-%m-%d') AS start_day, strftime(eventStop, '%Y-%m-%d') AS stop_day,
       CASE WHEN unavailableCapacity IS NULL THEN '' ELSE printf('%.1f', round(unavailableCapacity, 1)) END
         AS capacity_text,
       unavailableCapacity
FROM r WHERE rank <= 8
"""


def supply_vs_demand(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    """Daily demand, supply and linepack per zone since as_of - days, in date order."""
    cut = _as_date(as_of) - dt.timedelta(days=days)
    readings = read_table(spark, root, "gas_readings").filter(gas_day("applicable_at") >= F.lit(cut))
    return (_daily_item_max(readings, {"demand_mcm": "actual_demand", "supply_mcm": "total_supply",
                                       "linepack": "linepack"})
            .orderBy("zone", "gas_date"))


SUPPLY_VS_DEMAND_SQL = """
SELECT zone, CAST(applicable_at AS DATE) AS gas_date,
       MAX(CASE WHEN data_item = 'actual_demand' THEN value END) AS demand_mcm,
       MAX(CASE WHEN data_item = 'total_supply' THEN value END) AS supply_mcm,
       MAX(CASE WHEN data_item = 'linepack' THEN value END) AS linepack
FROM gas_readings
WHERE CAST(applicable_at AS DATE) >= DATE '2024-06-30' - INTERVAL 30 DAY
GROUP BY 1, 2
"""


def build_hdd_vs_demand(weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily observed temperature, HDD and actual demand per zone, complete pairs only."""
    t = (weather.filter(F.col("step_hours") == 0)
         .groupBy("zone", run_day("run_date").alias("gas_date")).agg(F.avg("t2m_c").alias("avg_t2m")))
    d = (readings.filter(F.col("data_item") == "actual_demand")
         .groupBy("zone", gas_day("applicable_at").alias("gas_date")).agg(F.max("value").alias("demand_mcm")))
    return (t.join(d, ["zone", "gas_date"], "inner")
            .filter(F.col("avg_t2m").isNotNull() & F.col("demand_mcm").isNotNull())
            .withColumn("hdd", hdd("avg_t2m")))


def hdd_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily observed temperature, heating degree days and actual demand per zone."""
    return build_hdd_vs_demand(read_table(spark, root, "weather"), read_table(spark, root, "gas_readings"))


HDD_VS_DEMAND_SQL = """
WITH t AS (SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, AVG(t2m_c) AS avg_t2m
           FROM weather WHERE step_hours = 0 GROUP BY 1, 2),
d AS (SELECT zone, CAST(applicable_at AS DATE) AS gas_date, MAX(value) AS demand_mcm
      FROM gas_readings WHERE data_item = 'actual_demand' GROUP BY 1, 2)
SELECT t.zone, t.gas_date, avg_t2m, demand_mcm, GREATEST(0.0, 15.5 - avg_t2m) AS hdd
FROM t JOIN d ON t.zone = d.zone AND t.gas_date = d.gas_date
WHERE avg_t2m IS NOT NULL AND demand_mcm IS NOT NULL
"""


def trend_lines(pairs: DataFrame) -> DataFrame:
    """Least-squares line of demand on degree days per zone, for zones with over five days and any difference between them."""
    return (pairs.groupBy("zone")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("hdd").alias("_lo"), F.max("hdd").alias("_hi"),
                 F.regr_slope("demand_mcm", "hdd").alias("slope"),
                 F.regr_intercept("demand_mcm", "hdd").alias("intercept"))
            .filter((F.col("_n") > 5) & (F.col("_lo") < F.col("_hi"))))


def hdd_demand_trend(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Least-squares demand-on-HDD line per zone, sampled at evenly spaced HDD points."""
    fit = trend_lines(hdd_vs_demand(spark, root))
    pt = F.col("point")
    return (fit.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("hdd", F.col("_lo") + pt * (F.col("_hi") - F.col("_lo")) / (points - 1))
            .withColumn("demand_fit", F.col("intercept") + F.col("slope") * F.col("hdd"))
            .select("zone", F.col("point").cast("int").alias("point"), "hdd", "demand_fit", "slope", "intercept"))


HDD_DEMAND_TREND_SQL = """
WITH t AS (SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, AVG(t2m_c) AS avg_t2m
           FROM weather WHERE step_hours = 0 GROUP BY 1, 2),
d AS (SELECT zone, CAST(applicable_at AS DATE) AS gas_date, MAX(value) AS demand_mcm
      FROM gas_readings WHERE data_item = 'actual_demand' GROUP BY 1, 2),
p AS (SELECT t.zone, demand_mcm, GREATEST(0.0, 15.5 - avg_t2m) AS hdd
      FROM t JOIN d ON t.zone = d.zone AND t.gas_date = d.gas_date
      WHERE avg_t2m IS NOT NULL AND demand_mcm IS NOT NULL),
f AS (SELECT zone, COUNT(*) AS n, MIN(hdd) AS lo, MAX(hdd) AS hi,
             REGR_SLOPE(demand_mcm, hdd) AS slope, REGR_INTERCEPT(demand_mcm, hdd) AS intercept
      FROM p GROUP BY zone HAVING COUNT(*) > 5 AND MIN(hdd) < MAX(hdd))
SELECT zone, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99 AS hdd,
       intercept + slope * (lo + i * (hi - lo) / 99) AS demand_fit, slope, intercept
FROM f, range(100) r(i)
"""


def multi_day_forecast(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every model's forecast from each zone's newest run, for days from as_of on."""
    run = newest_run(read_table(spark, root, "demand_forecasts"))
    return (run.filter(F.col("forecast_date") >= F.lit(_as_date(as_of)))
            .select("zone", "forecast_date", "model_name", "forecast_demand_mcm", "hdd", "avg_wind_ms")
            .orderBy("zone", "forecast_date", "model_name"))


MULTI_DAY_FORECAST_SQL = """
SELECT f.zone, forecast_date, model_name, forecast_demand_mcm, hdd, avg_wind_ms
FROM demand_forecasts f
JOIN (SELECT zone, MAX(created_at) AS m FROM demand_forecasts GROUP BY zone) x
  ON f.zone = x.zone AND f.created_at = x.m
WHERE forecast_date >= DATE '2024-06-30'
"""


def latest_evaluations(evaluations: DataFrame) -> DataFrame:
    """Each model's own latest evaluation row per zone (copies collapse)."""
    return latest_per_key(evaluations, ["zone", "model"], ["trained_at"])


def national_demand_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of all zones summed per day and model, and again over just the zones with an actual demand."""
    actuals = _daily_item_max(read_table(spark, root, "gas_readings").filter(F.col("data_item") == "actual_demand"),
                              {"actual": "actual_demand"}).filter(F.col("actual").isNotNull())
    value = F.col("forecast_demand_mcm")
    return (read_table(spark, root, "demand_forecasts")
            .join(actuals.withColumnRenamed("gas_date", "forecast_date"), ["zone", "forecast_date"], "left")
            .groupBy("forecast_date", "model_name")
            .agg(F.count(value).alias("zones"), F.sum(value).alias("forecast_mcm"),
                 F.count(F.when(value.isNotNull(), F.col("actual"))).alias("matched_zones"),
                 F.sum(F.when(F.col("actual").isNotNull(), value)).alias("matched_forecast_mcm"),
                 F.sum(F.when(value.isNotNull(), F.col("actual"))).alias("actual_mcm")))


NATIONAL_DEMAND_OUTLOOK_SQL = """
WITH a AS (SELECT zone, CAST(applicable_at AS DATE) AS day, MAX(value) AS actual FROM gas_readings
           WHERE data_item = 'actual_demand' GROUP BY 1, 2 HAVING MAX(value) IS NOT NULL)
SELECT forecast_date, model_name, COUNT(*) AS zones, SUM(forecast_demand_mcm) AS forecast_mcm,
       COUNT(actual) AS matched_zones, SUM(forecast_demand_mcm) FILTER (actual IS NOT NULL) AS matched_forecast_mcm,
       SUM(actual) AS actual_mcm
FROM demand_forecasts f LEFT JOIN a ON f.zone = a.zone AND f.forecast_date = a.day GROUP BY 1, 2
"""


def latest_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Each model's own latest evaluation metrics and row counts per zone."""
    return (latest_evaluations(read_table(spark, root, "model_evaluations"))
            .select("zone", "model", "rmse_mcm", "mae_mcm", "mape_pct", "trained_at", "train_rows", "test_rows"))


LATEST_MODEL_EVALUATION_SQL = """
SELECT DISTINCT e.zone, e.model, rmse_mcm, mae_mcm, mape_pct, trained_at, train_rows, test_rows
FROM model_evaluations e
JOIN (SELECT zone, model, MAX(trained_at) AS m FROM model_evaluations GROUP BY 1, 2) x
  ON e.zone = x.zone AND e.model = x.model AND e.trained_at = x.m
"""


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row per zone: headline forecasts per model, active outages and severity."""
    forecasts = read_table(spark, root, "demand_forecasts")
    outages = read_table(spark, root, "outage_notices")
    head = (build_latest_forecasts(forecasts).groupBy("zone")
            .agg(F.min("forecast_date").alias("forecast_date"),
                 *[F.max(F.when(F.col("model_name") == m, F.col("forecast_demand_mcm"))).alias(f"{m}_mcm")
                   for m in KPI_MODELS]))
    snap = (outages.filter(is_active_outage()).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("active_outages"), F.sum("unavailableCapacity").alias("capacity_mcm")))
    zones = forecasts.select("zone").union(outages.select("zone")).distinct()
    cap = F.coalesce(F.col("capacity_mcm"), F.lit(0.0))
    return (zones.join(head, "zone", "left").join(snap, "zone", "left")
            .select("zone", "forecast_date", *[f"{m}_mcm" for m in KPI_MODELS],
                    F.coalesce("active_outages", F.lit(0)).cast("bigint").alias("active_outages"),
                    cap.alias("capacity_mcm"),
                    F.when(cap > 100, "danger").when(cap > 0, "warning").otherwise("normal").alias("severity")))


KPI_SUMMARY_SQL = """
WITH run AS (
  SELECT f.* FROM demand_forecasts f
  JOIN (SELECT zone, MAX(created_at) AS m FROM demand_forecasts GROUP BY zone) x
    ON f.zone = x.zone AND f.created_at = x.m),
head AS (
  SELECT r.zone, MIN(forecast_date) AS forecast_date,
         MAX(CASE WHEN model_name = 'linear' THEN forecast_demand_mcm END) AS linear_mcm,
         MAX(CASE WHEN model_name = 'gbm' THEN forecast_demand_mcm END) AS gbm_mcm,
         MAX(CASE WHEN model_name = 'rf' THEN forecast_demand_mcm END) AS rf_mcm,
         MAX(CASE WHEN model_name = 'lstm' THEN forecast_demand_mcm END) AS lstm_mcm
  FROM run r JOIN (SELECT zone, MIN(forecast_date) AS d FROM run GROUP BY zone) m
    ON r.zone = m.zone AND r.forecast_date = m.d
  GROUP BY r.zone),
snap AS (
  SELECT zone, COUNT(*) AS n, SUM(unavailableCapacity) AS cap FROM outage_notices
  WHERE eventStatus = 'Active' AND isArchived IS NOT NULL AND isArchived <> 'Yes' GROUP BY zone),
zones AS (SELECT zone FROM demand_forecasts UNION SELECT zone FROM outage_notices)
SELECT z.zone, forecast_date, linear_mcm, gbm_mcm, rf_mcm, lstm_mcm,
       COALESCE(n, 0) AS active_outages, COALESCE(cap, 0.0) AS capacity_mcm,
       CASE WHEN COALESCE(cap, 0.0) > 100 THEN 'danger' WHEN COALESCE(cap, 0.0) > 0 THEN 'warning'
            ELSE 'normal' END AS severity
FROM zones z LEFT JOIN head USING (zone) LEFT JOIN snap USING (zone)
"""


def training_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Latest evaluation of each model per zone, ranked by test RMSE, with an overfit flag."""
    ev = latest_evaluations(read_table(spark, root, "model_evaluations"))
    gap = F.col("rmse_mcm") - F.col("train_rmse_mcm")
    w = Window.partitionBy("zone").orderBy(F.asc("rmse_mcm"), F.asc("model"))
    return (ev.withColumn("gap_mcm", gap)
            .withColumn("overfit", F.col("gap_mcm") > 0.5 * F.col("rmse_mcm"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("zone", "model", "rank", "train_rmse_mcm", "rmse_mcm", "gap_mcm", "mape_pct", "cv_rmse_mcm",
                    "cv_rmse_std", "overfit"))


TRAINING_LEADERBOARD_SQL = """
WITH l AS (
  SELECT DISTINCT e.* FROM model_evaluations e
  JOIN (SELECT zone, model, MAX(trained_at) AS m FROM model_evaluations GROUP BY 1, 2) x
    ON e.zone = x.zone AND e.model = x.model AND e.trained_at = x.m)
SELECT zone, model,
       CAST(ROW_NUMBER() OVER (PARTITION BY zone ORDER BY rmse_mcm, model) AS INTEGER) AS rank,
       train_rmse_mcm, rmse_mcm, rmse_mcm - train_rmse_mcm AS gap_mcm, mape_pct, cv_rmse_mcm, cv_rmse_std,
       (rmse_mcm - train_rmse_mcm) > 0.5 * rmse_mcm AS overfit
FROM l
"""
