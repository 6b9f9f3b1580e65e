"""Demand under other weather: forecasts for scenarios, and past demand corrected to a normal year."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, hdd
from zonecast.plans.features import daily_features, horizon_features
from zonecast.plans.reports import hdd_vs_demand, trend_lines
from zonecast.plans.ridge import predict, qualifying_rows, zone_fit
from zonecast.session import materialize


class Scenario(NamedTuple):
    """Weather that differs from the forecast by a temperature shift in degrees and a wind factor."""

    name: str
    t2m_shift: float
    wind_factor: float


SCENARIOS = (Scenario("expected", 0.0, 1.0), Scenario("cold", -5.0, 1.0), Scenario("cold_still", -5.0, 0.5),
             Scenario("mild", 5.0, 1.0))


def build_scenarios(horizon: DataFrame, fits: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS) -> DataFrame:
    """Forecasts of ``fits`` (from ``zone_fit``) for every complete horizon row under every scenario."""
    expected = (predict(horizon.dropna(subset=FEATURE_COLUMNS), fits.drop("alpha"), ["zone"])
                .select("zone", "gas_date", "avg_t2m", *FEATURE_COLUMNS, F.col("predicted").alias("expected_mcm")))
    cases = F.array(*[F.struct(F.lit(s.name).alias("scenario"), F.lit(float(s.t2m_shift)).alias("shift"),
                               F.lit(float(s.wind_factor)).alias("factor")) for s in scenarios])
    changed = (expected.select("*", F.inline(cases))
               .withColumns({"avg_t2m": F.col("avg_t2m") + F.col("shift"), "avg_wind_ms": F.col("avg_wind_ms") * F.col("factor")})
               .withColumn("hdd", hdd("avg_t2m")))   # demand for heating does not fall below none
    return predict(changed, fits.drop("alpha"), ["zone"]).select(
        "scenario", "zone", "gas_date", "avg_t2m", "hdd", "avg_wind_ms", F.col("predicted").alias("forecast_mcm"), "expected_mcm")


def scenario_forecast(spark: SparkSession, root: str, scenarios: Sequence[Scenario] = SCENARIOS) -> DataFrame:
    """Seven-day forecasts per zone under weather scenarios, such as a cold snap without wind."""
    fits = materialize(zone_fit(qualifying_rows(daily_features(spark, root))))
    return build_scenarios(horizon_features(spark, root), fits, scenarios)


def build_corrected_demand(pairs: DataFrame) -> DataFrame:
    """Monthly demand per zone as it would have been in normal weather; ``pairs`` as from ``hdd_vs_demand``."""
    calendar_month = F.month("gas_date").alias("calendar_month")
    normal = pairs.groupBy("zone", calendar_month).agg(F.avg("hdd").alias("normal_hdd"))
    months = (pairs.groupBy("zone", calendar_month, F.trunc("gas_date", "month").alias("first_day"))
              .agg(F.count("*").alias("days"), F.avg("demand_mcm").alias("demand_mcm"), F.avg("hdd").alias("hdd")))
    corrected = (months.join(normal, ["zone", "calendar_month"]).join(trend_lines(pairs).select("zone", "slope"), "zone")
                 .withColumn("corrected_mcm", F.col("demand_mcm") - F.col("slope") * (F.col("hdd") - F.col("normal_hdd"))))
    earlier = Window.partitionBy("zone", "calendar_month").orderBy("first_day")
    year_before = F.when(F.add_months(F.lag("first_day").over(earlier), 12) == F.col("first_day"),
                         F.lag("corrected_mcm").over(earlier))
    return corrected.withColumn("year_before_mcm", year_before).select(
        "zone", F.date_format("first_day", "yyyy-MM").alias("month"), "days", "demand_mcm", "hdd", "normal_hdd",
        "corrected_mcm", "year_before_mcm")


def weather_corrected_demand(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand per zone corrected to normal weather, beside the same month of the year before."""
    return build_corrected_demand(materialize(hdd_vs_demand(spark, root)))


WEATHER_CORRECTED_DEMAND_SQL = """
WITH t AS (SELECT zone, CAST(strptime(run_date, '%Y%m%d') AS DATE) AS gas_date, AVG(t2m_c) AS avg_t2m
           FROM weather WHERE step_hours = 0 GROUP BY 1, 2),
d AS (SELECT zone, CAST(applicable_at AS DATE) AS gas_date, MAX(value) AS demand_mcm
      FROM gas_readings WHERE data_item = 'actual_demand' GROUP BY 1, 2),
p AS (SELECT t.zone, t.gas_date, demand_mcm, GREATEST(0.0, 15.5 - avg_t2m) AS hdd
      FROM t JOIN d ON t.zone = d.zone AND t.gas_date = d.gas_date
      WHERE avg_t2m IS NOT NULL AND demand_mcm IS NOT NULL),
f AS (SELECT zone, REGR_SLOPE(demand_mcm, hdd) AS slope FROM p GROUP BY zone
      HAVING COUNT(*) > 5 AND MIN(hdd) < MAX(hdd)),
n AS (SELECT zone, month(gas_date) AS m, AVG(hdd) AS normal_hdd FROM p GROUP BY 1, 2),
r AS (SELECT p.zone, date_trunc('month', gas_date) AS first_day, COUNT(*) AS days, AVG(demand_mcm) AS demand_mcm,
             AVG(hdd) AS hdd FROM p GROUP BY 1, 2),
c AS (SELECT r.*, normal_hdd, demand_mcm - slope * (hdd - normal_hdd) AS corrected_mcm
      FROM r JOIN n ON r.zone = n.zone AND month(first_day) = m JOIN f ON r.zone = f.zone)
SELECT c.zone, strftime(c.first_day, '%Y-%m') AS month, c.days, c.demand_mcm, c.hdd, c.normal_hdd, c.corrected_mcm,
       b.corrected_mcm AS year_before_mcm
FROM c LEFT JOIN c b ON c.zone = b.zone AND b.first_day + INTERVAL 1 YEAR = c.first_day
"""
