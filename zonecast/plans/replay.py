"""Replay of past weeks: what the linear model would have forecast each Sunday, with what was known then.

Revised and late rows make this more than a backtest on today's tables: each Sunday's model
and inputs may only use rows loaded by that evening.  All Sundays are replayed in one pass
over each table (see ``operators.known``).  Days of the feature table become states with
the cut-offs at which they held, a zone's fits are made from its states in one task, and a
forecast day belongs to exactly one cut-off, the Sunday before it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN, gas_day, run_day, valid_day
from zonecast.operators.known import largest_known, row_versions, sunday_before, sunday_from
from zonecast.operators.latest import latest_per_key
from zonecast.operators.splits import MIN_TRAIN_ROWS, spread_by_zone
from zonecast.plans.features import DEFAULT_AS_OF, _as_date, with_model_inputs
from zonecast.plans.ridge import ALPHAS, FIT_SCHEMA, predict, solve_blocks
from zonecast.session import materialize, ship_package
from zonecast.sources.payloads import weather_hours
from zonecast.sources.tables import read_table

FORECAST_DAYS = 7


def loaded_from(loaded_at: str):
    """The first Sunday at whose end a row loaded at a time is known."""
    return sunday_from(F.to_date(loaded_at))


def daily_feature_versions(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Every state of every daily feature row: (zone, gas_date, known_from, known_until, inputs, demand_mcm).

    Linepack is the day's own, not yet carried forward, since that depends on the other
    days known at a cut-off.  Only days with readings and observed weather are returned.
    """
    def item(name: str):
        return F.max(F.when(F.col("data_item") == name, F.col("value"))).alias(name)

    grid = (readings.groupBy("zone", gas_day("applicable_at").alias("gas_date"), loaded_from("created_at").alias("known_from"))
            .agg(item("actual_demand"), item("linepack"), F.lit(1).alias("n_grid")))
    observed = (weather.filter(F.col("step_hours") == 0)
                .groupBy("zone", run_day("run_date").alias("gas_date"), loaded_from("created_at").alias("known_from"))
                .agg(F.sum("t2m_c").alias("t2m"), F.count("t2m_c").alias("n_t2m"), F.sum("wind_ms").alias("wind"),
                     F.count("wind_ms").alias("n_wind"), F.lit(1).alias("n_weather")))
    merged = {"actual_demand": F.max, "linepack": F.max, "n_grid": F.max, "t2m": F.sum, "n_t2m": F.sum, "wind": F.sum,
              "n_wind": F.sum, "n_weather": F.max}
    states = row_versions(grid.unionByName(observed, allowMissingColumns=True), ["zone", "gas_date"], merged)
    return with_model_inputs(
        states.filter("n_grid > 0 and n_weather > 0")
        .withColumns({"avg_t2m": F.try_divide("t2m", "n_t2m"), "avg_wind_ms": F.try_divide("wind", "n_wind"),
                      TARGET_COLUMN: F.col("actual_demand")})
    ).select("zone", "gas_date", "known_from", "known_until", *FEATURE_COLUMNS, TARGET_COLUMN)


def fit_known_rows(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """The ridge model of every zone and cut-off up to as_of, fitted to the rows known then; ``fit_id`` is its day number.

    A zone has one row per day and revision, so its states fit into a task; the model of
    each cut-off is solved from sums over the states that held.
    """
    ship_package(versions.sparkSession)
    last = (as_of - dt.date(1970, 1, 1)).days

    def fit(states: pd.DataFrame) -> pd.DataFrame:
        states = states.sort_values("gas_date")
        x, y = states[FEATURE_COLUMNS].to_numpy(float), states[TARGET_COLUMN].to_numpy(float)
        since, until = states["since"].to_numpy(), states["until"].to_numpy()
        pack = FEATURE_COLUMNS.index("linepack")
        cutoffs, trained = [], []
        for cutoff in range(int(since.min()), last + 1, 7):
            known = np.flatnonzero((since <= cutoff) & (cutoff < until))
            rows = x[known]
            rows[:, pack] = pd.Series(rows[:, pack]).ffill()
            complete = ~np.isnan(rows).any(axis=1) & ~np.isnan(y[known])
            n = int(complete.sum())
            if n >= MIN_TRAIN_ROWS:
                cutoffs.append(cutoff)
                trained.append((rows[complete][:n * 4 // 5], y[known][complete][:n * 4 // 5]))   # the first 80%
        return solve_blocks(states["zone"].iloc[0], cutoffs, trained, ALPHAS)

    dated = versions.select("zone", "gas_date", F.unix_date("known_from").alias("since"),
                            F.unix_date("known_until").alias("until"), *FEATURE_COLUMNS, TARGET_COLUMN)
    return spread_by_zone(dated).groupBy("zone").applyInPandas(fit, FIT_SCHEMA)


def known_run_weather(weather: DataFrame) -> DataFrame:
    """Daily zone weather of the newest forecast run known at each cut-off, for the seven days after it."""
    steps = weather.filter(F.col("step_hours") > 0).withColumns({
        "run": run_day("run_date"), "gas_date": valid_day("run_date", "step_hours")})
    known_from = sunday_from(F.to_date("created_at"), F.col("run"))
    runs = steps.groupBy("zone", "run", known_from.alias("known_from")).agg(F.count("*").alias("steps"))
    days = (steps.withColumn("cutoff", sunday_before(F.col("gas_date"))).filter(known_from <= F.col("cutoff"))
            .groupBy("zone", "cutoff", "gas_date", F.col("run").alias("own_run"))
            .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_ms").alias("avg_wind_ms")))
    newest = largest_known(days, runs.select("zone", "known_from", "run"), ["zone"], "run")
    return newest.filter(F.col("run") == F.col("own_run")).drop("run", "own_run")


def known_payload_weather(payloads: DataFrame) -> DataFrame:
    """The same from each location's newest forecast payload requested by the cut-off."""
    requests = payloads.filter(F.col("kind") == "forecast").withColumns({
        "known_from": loaded_from("requested_at"), "newest": F.struct("requested_at", "payload_id")})
    last = latest_per_key(requests.select("location", "known_from", "newest"), ["location", "known_from"], ["newest"])
    used = requests.join(last.select(F.col("newest.payload_id").alias("payload_id")), "payload_id", "left_semi")
    hours = (weather_hours(used).withColumn("cutoff", sunday_before(F.col("gas_date")))
             .select("zone", "location", "cutoff", "gas_date", "payload_id", "t2m_c", "wind_kmh"))
    return (largest_known(hours, last, ["location"], "newest").filter(F.col("newest.payload_id") == F.col("payload_id"))
            .groupBy("zone", "cutoff", "gas_date").agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_kmh").alias("avg_wind_ms")))


def known_horizons(readings: DataFrame, weather: DataFrame, payloads: DataFrame) -> DataFrame:
    """Model inputs of the seven days after every cut-off, as they were known then: (zone, cutoff, gas_date, inputs).

    Weather comes from the stored run if that has any temperature for these days, else from payloads.
    """
    stored = known_run_weather(weather).withColumn("stored", F.lit(True))
    both = stored.unionByName(known_payload_weather(payloads).withColumn("stored", F.lit(False)))
    usable = F.max(F.col("stored") & F.col("avg_t2m").isNotNull()).over(Window.partitionBy("zone", "cutoff"))
    chosen = both.withColumn("usable", usable).filter(F.col("stored") == F.col("usable")).drop("stored", "usable")
    packs = readings.filter((F.col("data_item") == "linepack") & F.col("value").isNotNull()).select(
        "zone", sunday_from(F.to_date("created_at"), gas_day("applicable_at")).alias("known_from"),
        F.struct("applicable_at", "created_at", "value").alias("pack"))
    with_pack = largest_known(chosen, packs, ["zone"], "pack").withColumn("linepack", F.coalesce("pack.value", F.lit(0.0)))
    return with_model_inputs(with_pack).select("zone", "cutoff", "gas_date", *FEATURE_COLUMNS)


def build_weekly_replay(readings: DataFrame, weather: DataFrame, payloads: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecasts of every Sunday up to as_of beside the actual demand; see ``replay_weekly_forecasts``."""
    fits = fit_known_rows(daily_feature_versions(readings, weather), as_of)
    horizons = (known_horizons(readings, weather, payloads).filter(F.col("cutoff") <= F.lit(as_of))
                .dropna(subset=FEATURE_COLUMNS).withColumn("fit_id", F.unix_date("cutoff").cast("long")))
    actual = (readings.filter(F.col("data_item") == "actual_demand")
              .groupBy("zone", gas_day("applicable_at").alias("gas_date")).agg(F.max("value").alias("actual")))
    return (predict(horizons, fits.drop("alpha"), ["zone", "fit_id"]).join(actual, ["zone", "gas_date"], "left")
            .select("zone", "cutoff", "gas_date", F.date_diff("gas_date", "cutoff").cast("int").alias("lead_days"), "hdd",
                    "avg_wind_ms", "predicted", "actual", (F.col("predicted") - F.col("actual")).alias("error")))


def replay_weekly_forecasts(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day forecasts as they would have been made each Sunday, from rows loaded by then, with their errors."""
    return build_weekly_replay(read_table(spark, root, "gas_readings"), read_table(spark, root, "weather"),
                               read_table(spark, root, "weather_payloads"), _as_date(as_of))


# ------------------------------------------------------------------- ranges

MIN_ERRORS = 10


def with_ranges(replayed: DataFrame, share: float = 0.8) -> DataFrame:
    """Add to each replayed forecast the range that held ``share`` of its zone's earlier errors at the same lead.

    Only errors of days before the forecast's cut-off are used, since later ones were not
    known yet; with fewer than ten there is no range.
    """
    weeks = Window.partitionBy("zone", "lead_days").orderBy(F.unix_date("cutoff").cast("long"))
    # the last day of a week's forecast is the next cut-off itself, so its error is known a week later
    known = [weeks.rangeBetween(Window.unboundedPreceding, -7 * n) for n in (1, 2)]

    def past(aggregate):
        return F.when(F.col("lead_days") < FORECAST_DAYS, aggregate.over(known[0])).otherwise(aggregate.over(known[1]))

    low, high = (1 - share) / 2, (1 + share) / 2
    ranged = replayed.withColumns({"n_errors": past(F.count("error")), "low": past(F.percentile("error", F.lit(low))),
                                   "high": past(F.percentile("error", F.lit(high)))})
    enough = F.col("n_errors") >= MIN_ERRORS
    return (ranged.withColumns({"lower_mcm": F.when(enough, F.col("predicted") - F.col("high")),
                                "upper_mcm": F.when(enough, F.col("predicted") - F.col("low"))})
            .withColumn("inside", (F.col("lower_mcm") <= F.col("actual")) & (F.col("actual") <= F.col("upper_mcm")))
            .withColumn("inside", F.when(F.col("actual").isNotNull() & F.col("lower_mcm").isNotNull(), F.col("inside")))
            .select("zone", "cutoff", "gas_date", "lead_days", "predicted", "lower_mcm", "upper_mcm", "n_errors", "actual",
                    "inside"))


def forecast_ranges(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly seven-day forecasts with an 80% range learned from the errors of earlier weeks."""
    return with_ranges(materialize(replay_weekly_forecasts(spark, root, as_of)))
