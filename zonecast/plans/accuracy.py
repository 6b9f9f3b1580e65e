"""Forecast accuracy: stored model forecasts, the operator's forecast and weather skill.

Errors are aggregated with partial aggregates (sums of squares, absolute errors)
and quantiles with ``percentile_approx``, a mergeable sketch, so a zone with a
large share of the pairs is still combined across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import gas_day, valid_day, yyyymmdd
from zonecast.functions.metrics import error_metrics
from zonecast.operators.latest import latest_in_table
from zonecast.sources.tables import read_table

# percentile_approx accuracy: relative rank error 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def daily_actual_demand(readings: DataFrame) -> DataFrame:
    """Largest non-null actual_demand value per zone and gas day."""
    return (readings.filter((F.col("data_item") == "actual_demand") & F.col("value").isNotNull())
            .groupBy("zone", gas_day("applicable_at").alias("gas_date"))
            .agg(F.max("value").alias("actual")))


def forecast_pairs(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored forecasts paired with the day's actual demand; days without one drop out."""
    act = daily_actual_demand(readings).withColumnRenamed("gas_date", "forecast_date")
    return forecasts.join(act, ["zone", "forecast_date"], "inner")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and MAPE of stored forecasts per zone and model."""
    pairs = forecast_pairs(read_table(spark, root, "demand_forecasts"), read_table(spark, root, "gas_readings"))
    m = error_metrics("forecast_demand_mcm", "actual")
    return pairs.groupBy("zone", "model_name").agg(F.count(F.lit(1)).alias("n"), *[v.alias(k) for k, v in m.items()])


_ACTUAL_CTE = """act AS (SELECT zone, CAST(applicable_at AS DATE) AS gas_date, MAX(value) AS actual
  FROM gas_readings WHERE data_item = 'actual_demand' AND value IS NOT NULL GROUP BY 1, 2)"""

FORECAST_ACCURACY_SQL = f"""
WITH {_ACTUAL_CTE},
p AS (SELECT f.zone, model_name, forecast_demand_mcm - actual AS e, actual
      FROM demand_forecasts f JOIN act ON f.zone = act.zone AND f.forecast_date = act.gas_date)
SELECT zone, model_name, COUNT(*) AS n, ROUND(SQRT(AVG(e * e)), 2) AS rmse_mcm, ROUND(AVG(ABS(e)), 2) AS mae_mcm,
       ROUND(100 * AVG(ABS(e) / CASE WHEN actual = 0 THEN 1 ELSE actual END), 1) AS mape_pct
FROM p GROUP BY 1, 2
"""


def operator_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the grid operator's day-ahead forecast per zone (largest of the day's updates)."""
    readings = read_table(spark, root, "gas_readings").filter(
        F.col("data_item").isin("actual_demand", "demand_forecast"))
    daily = (readings.groupBy("zone", gas_day("applicable_at").alias("gas_date"))
             .agg(F.max(F.when(F.col("data_item") == "actual_demand", F.col("value"))).alias("actual"),
                  F.max(F.when(F.col("data_item") == "demand_forecast", F.col("value"))).alias("forecast"))
             .filter(F.col("actual").isNotNull() & F.col("forecast").isNotNull()))
    m = error_metrics("forecast", "actual")
    return daily.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), F.min("gas_date").alias("first_date"),
                                     F.max("gas_date").alias("last_date"), *[v.alias(k) for k, v in m.items()])


OPERATOR_FORECAST_ACCURACY_SQL = """
WITH d AS (
  SELECT zone, CAST(applicable_at AS DATE) AS gas_date,
         MAX(CASE WHEN data_item = 'actual_demand' THEN value END) AS actual,
         MAX(CASE WHEN data_item = 'demand_forecast' THEN value END) AS forecast
  FROM gas_readings GROUP BY 1, 2)
SELECT zone, COUNT(*) AS n, MIN(gas_date) AS first_date, MAX(gas_date) AS last_date,
       ROUND(SQRT(AVG((forecast - actual) * (forecast - actual))), 2) AS rmse_mcm,
       ROUND(AVG(ABS(forecast - actual)), 2) AS mae_mcm,
       ROUND(100 * AVG(ABS(forecast - actual) / CASE WHEN actual = 0 THEN 1 ELSE actual END), 1) AS mape_pct
FROM d WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY zone
"""


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error and bias of stored forecasts by lead days (forecast date - run date)."""
    pairs = forecast_pairs(read_table(spark, root, "demand_forecasts"), read_table(spark, root, "gas_readings"))
    e = F.col("forecast_demand_mcm") - F.col("actual")
    return (pairs.withColumn("lead_days", F.date_diff("forecast_date", F.to_date("created_at")).cast("int"))
            .groupBy("zone", "model_name", "lead_days")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae_mcm"), F.avg(e).alias("bias_mcm")))


FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH {_ACTUAL_CTE}
SELECT f.zone, model_name,
       CAST(forecast_date - CAST(timezone('UTC', created_at) AS DATE) AS INTEGER) AS lead_days,
       COUNT(*) AS n, AVG(ABS(forecast_demand_mcm - actual)) AS mae_mcm, AVG(forecast_demand_mcm - actual) AS bias_mcm
FROM demand_forecasts f JOIN act ON f.zone = act.zone AND f.forecast_date = act.gas_date
GROUP BY 1, 2, 3
"""


def forecast_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute forecast error per zone and model."""
    pairs = forecast_pairs(read_table(spark, root, "demand_forecasts"), read_table(spark, root, "gas_readings"))
    err = F.abs(F.col("forecast_demand_mcm") - F.col("actual"))
    q = F.percentile_approx(err, [0.5, 0.9], QUANTILE_ACCURACY)
    return (pairs.groupBy("zone", "model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("zone", "model_name", "n", F.col("_q")[0].alias("p50_mcm"), F.col("_q")[1].alias("p90_mcm")))


def demand_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of daily actual demand per zone and calendar month."""
    daily = daily_actual_demand(read_table(spark, root, "gas_readings"))
    q = F.percentile_approx("actual", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (daily.groupBy("zone", F.date_format("gas_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("actual").alias("min_mcm"), q.alias("_q"),
                 F.max("actual").alias("max_mcm"))
            .select("zone", "month", "n_days", "min_mcm", F.col("_q")[0].alias("p10_mcm"),
                    F.col("_q")[1].alias("p50_mcm"), F.col("_q")[2].alias("p90_mcm"), "max_mcm"))


def dedupe_weather(weather: DataFrame) -> DataFrame:
    """One row per (run_date, location, step_hours): latest load, then larger values, nulls last."""
    return latest_in_table(weather, ["run_date", "location", "step_hours"],
                           ["created_at", "t2m_c", "wind_ms", "tp_mm", "msl_hpa"], step="step_hours")


def weather_forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Forecast-minus-observed temperature and wind errors per zone and lead hours."""
    cur = dedupe_weather(read_table(spark, root, "weather"))
    fc = (cur.filter(F.col("step_hours") > 0)
          .select("zone", "location", yyyymmdd(valid_day("run_date", "step_hours")).alias("obs_date"), "step_hours",
                  F.col("t2m_c").alias("f_t"), F.col("wind_ms").alias("f_w")))
    ob = (cur.filter(F.col("step_hours") == 0)
          .select("location", F.col("run_date").alias("obs_date"), F.col("t2m_c").alias("o_t"),
                  F.col("wind_ms").alias("o_w")))
    dt_ = F.when(F.col("o_t").isNotNull(), F.col("f_t") - F.col("o_t"))
    dw = F.when(F.col("o_w").isNotNull(), F.col("f_w") - F.col("o_w"))
    return (fc.join(ob, ["location", "obs_date"], "inner")
            .groupBy("zone", "step_hours")
            .agg(F.count(dt_).alias("t2m_pairs"), F.avg(F.abs(dt_)).alias("mae_t2m"), F.avg(dt_).alias("bias_t2m"),
                 F.count(dw).alias("wind_pairs"), F.avg(F.abs(dw)).alias("mae_wind")))


_DEDUPE_WEATHER_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, location, step_hours ORDER BY created_at DESC,
           t2m_c DESC NULLS LAST, wind_ms DESC NULLS LAST, tp_mm DESC NULLS LAST, msl_hpa DESC NULLS LAST) AS rn
    FROM weather) WHERE rn = 1)"""

DEDUPE_WEATHER_STORE_SQL = f"WITH {_DEDUPE_WEATHER_CTE} SELECT * FROM cur"

WEATHER_FORECAST_SKILL_SQL = f"""
WITH {_DEDUPE_WEATHER_CTE},
fc AS (SELECT zone, location, step_hours, t2m_c AS f_t, wind_ms AS f_w,
         strftime(CAST(strptime(run_date, '%Y%m%d') + step_hours * INTERVAL 1 HOUR AS DATE), '%Y%m%d') AS obs_date
       FROM cur WHERE step_hours > 0),
ob AS (SELECT location, run_date AS obs_date, t2m_c AS o_t, wind_ms AS o_w FROM cur WHERE step_hours = 0),
p AS (SELECT zone, step_hours, f_t - o_t AS dt, f_w - o_w AS dw FROM fc JOIN ob USING (location, obs_date))
SELECT zone, step_hours, COUNT(dt) AS t2m_pairs, AVG(ABS(dt)) AS mae_t2m, AVG(dt) AS bias_t2m,
       COUNT(dw) AS wind_pairs, AVG(ABS(dw)) AS mae_wind
FROM p GROUP BY 1, 2
"""


def dedupe_weather_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored weather table collapsed to one current row per (run_date, location, step_hours)."""
    return dedupe_weather(read_table(spark, root, "weather"))


def forecast_skill_score(spark: SparkSession, root: str) -> DataFrame:
    """Skill of each stored model against the grid operator's forecast, per zone.

    Over the days where the model's stored forecast, the operator's forecast
    (largest of the day's updates) and actual demand all exist: n days, both
    RMSEs and skill = 1 - model RMSE / operator RMSE (null when the operator was
    exact).  Positive skill means the model beats the benchmark.
    """
    readings = read_table(spark, root, "gas_readings").filter(
        F.col("data_item").isin("actual_demand", "demand_forecast"))
    daily = (readings.groupBy("zone", gas_day("applicable_at").alias("forecast_date"))
             .agg(F.max(F.when(F.col("data_item") == "actual_demand", F.col("value"))).alias("actual"),
                  F.max(F.when(F.col("data_item") == "demand_forecast", F.col("value"))).alias("operator"))
             .filter(F.col("actual").isNotNull() & F.col("operator").isNotNull()))
    pairs = read_table(spark, root, "demand_forecasts").join(daily, ["zone", "forecast_date"], "inner")
    em = F.col("forecast_demand_mcm") - F.col("actual")
    eo = F.col("operator") - F.col("actual")
    out = pairs.groupBy("zone", "model_name").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sqrt(F.avg(em * em)).alias("model_rmse_mcm"),
                                                  F.sqrt(F.avg(eo * eo)).alias("operator_rmse_mcm"))
    skill = F.when(F.col("operator_rmse_mcm") > 0, 1 - F.col("model_rmse_mcm") / F.col("operator_rmse_mcm"))
    return out.withColumn("skill", skill)


FORECAST_SKILL_SCORE_SQL = """
WITH d AS (
  SELECT zone, CAST(applicable_at AS DATE) AS forecast_date,
         MAX(CASE WHEN data_item = 'actual_demand' THEN value END) AS actual,
         MAX(CASE WHEN data_item = 'demand_forecast' THEN value END) AS operator
  FROM gas_readings WHERE data_item IN ('actual_demand', 'demand_forecast') GROUP BY 1, 2),
p AS (SELECT f.zone, model_name, forecast_demand_mcm - actual AS em, operator - actual AS eo
      FROM demand_forecasts f JOIN d ON f.zone = d.zone AND f.forecast_date = d.forecast_date
      WHERE actual IS NOT NULL AND operator IS NOT NULL),
a AS (SELECT zone, model_name, COUNT(*) AS n, SQRT(AVG(em * em)) AS model_rmse_mcm, SQRT(AVG(eo * eo)) AS operator_rmse_mcm
      FROM p GROUP BY 1, 2)
SELECT *, CASE WHEN operator_rmse_mcm > 0 THEN 1 - model_rmse_mcm / operator_rmse_mcm END AS skill FROM a
"""
