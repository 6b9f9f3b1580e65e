"""Demand models over all zones at once, and over the whole network as one series.

A pooled model is fitted to the rows of every zone together, with demand and linepack relative
to the zone's own level.  It serves zones whose history is too short for a model of their
own.  Ridge needs only sums of products per block of days: a plain aggregate whose result
has five rows, however many zones there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN, gas_day, run_day
from zonecast.operators.splits import MIN_TRAIN_ROWS, complete_rows
from zonecast.plans.features import (
    DEFAULT_AS_OF, _as_date, build_daily_features, build_horizon_features, with_model_inputs,
)
from zonecast.plans.ridge import ALPHAS, CV_BLOCKS, FIT_SCHEMA, fit_block_sums, moment_columns, predict, zone_fit
from zonecast.plans.training_data import indexed_complete_rows
from zonecast.session import materialize
from zonecast.sources.tables import empty_table, read_table

ONE_SERIES = "all"


def day_blocks(rows: DataFrame) -> DataFrame:
    """(gas_date, block): the distinct days of the rows in five successive runs, earlier ones larger by a day at most.

    The only window over all rows' days; there are as many as the calendar has.
    """
    days = rows.select("gas_date").distinct()
    place = F.row_number().over(Window.orderBy("gas_date")) - 1
    n = days.count()
    q, r = divmod(n, CV_BLOCKS)
    large = r * (q + 1)   # days in the larger blocks
    block = f"if(place < {large}, place div {q + 1}, {r} + (place - {large}) div {max(q, 1)})"
    return days.withColumn("place", place).select("gas_date", F.expr(block).cast("int").alias("block"))


def fit_pooled(rows: DataFrame) -> DataFrame:
    """One ridge model (FIT_SCHEMA, a single row) over all rows, with blocks of days for choosing the penalty."""
    centres = rows.select(*[F.avg(c) for c in [*FEATURE_COLUMNS, TARGET_COLUMN]]).first()
    if centres[0] is None:
        return rows.sparkSession.createDataFrame([], FIT_SCHEMA)
    sums = (rows.join(day_blocks(rows), "gas_date").groupBy("block")
            .agg(*[F.sum(term).alias(name) for name, term in moment_columns(list(centres)).items()]).toPandas())   # five rows
    fit = fit_block_sums(ONE_SERIES, sums.sort_values("block"), list(centres), ALPHAS)
    return rows.sparkSession.createDataFrame(fit, FIT_SCHEMA)


def relative_rows(features: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Complete rows up to as_of with demand and linepack relative to the zone's mean, and these means per zone."""
    rows = complete_rows(features.filter(F.col("gas_date") <= F.lit(as_of)))
    levels = rows.groupBy("zone").agg(F.count("*").alias("history_rows"), F.avg(TARGET_COLUMN).alias("mean_demand"),
                                      F.avg("linepack").alias("mean_pack"))
    levels = materialize(levels.filter("mean_demand > 0 and mean_pack > 0"))
    return materialize(relative(rows, levels).withColumn(TARGET_COLUMN, F.col(TARGET_COLUMN) / F.col("mean_demand"))), levels


def relative(rows: DataFrame, levels: DataFrame) -> DataFrame:
    return rows.join(levels, "zone").withColumn("linepack", F.col("linepack") / F.col("mean_pack"))


def build_pooled_forecasts(features: DataFrame, horizon: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecasts of every zone with any history; see ``forecast_new_zones``."""
    rows, levels = relative_rows(features, as_of)
    fit = fit_pooled(rows.filter(F.col("history_rows") >= MIN_TRAIN_ROWS)).drop("zone", "fit_id", "alpha")

    def outputs(of: DataFrame) -> DataFrame:
        return predict(of.withColumn("series", F.lit(ONE_SERIES)), fit.withColumn("series", F.lit(ONE_SERIES)), ["series"])

    scale = outputs(rows).groupBy("zone").agg(
        (F.sum(F.col(TARGET_COLUMN) * F.col("mean_demand")) / F.sum("predicted")).alias("level"))
    return (outputs(relative(horizon.dropna(subset=FEATURE_COLUMNS), levels)).join(scale, "zone")
            .select("zone", "gas_date", (F.col("level") * F.col("predicted")).alias("forecast_mcm"), "level", "history_rows"))


def forecast_new_zones(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day forecasts from one model over all zones, also for zones with too little history for their own."""
    as_of = _as_date(as_of)
    readings, weather = read_table(spark, root, "gas_readings"), read_table(spark, root, "weather")
    outages = empty_table(spark, "outage_notices")   # not a model input
    return build_pooled_forecasts(build_daily_features(readings, weather, outages),
                                  build_horizon_features(weather, read_table(spark, root, "weather_payloads"), readings,
                                                         outages, as_of), as_of)


# ------------------------------------------------------------ one series, no keys

def network_days(readings: DataFrame, days: DataFrame, item: str) -> DataFrame:
    """(gas_date, item): the sum over zones of each zone's latest daily value on or before each of ``days``.

    A zone's value counts from its day until the zone's next one, so the network's total on a
    day is the running sum of all changes.
    """
    daily = (readings.filter((F.col("data_item") == item) & F.col("value").isNotNull())
             .groupBy("zone", gas_day("applicable_at").alias("gas_date")).agg(F.max("value").alias("value")))
    before = F.coalesce(F.lag("value").over(Window.partitionBy("zone").orderBy("gas_date")), F.lit(0.0))
    changes = (daily.withColumns({"change": F.col("value") - before}).groupBy("gas_date")
               .agg(F.sum("change").alias("change")))
    total = F.sum("change").over(Window.orderBy("gas_date"))   # one row per day of the calendar
    return (days.withColumn("asked", F.lit(True)).join(changes, "gas_date", "full").withColumn(item, total)
            .filter("asked").select("gas_date", item))


def network_features(readings: DataFrame, weather: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily features of the whole network up to as_of, as the only series."""
    demand_days = (readings.filter((F.col("data_item") == "actual_demand") & F.col("value").isNotNull())
                   .select(gas_day("applicable_at").alias("gas_date")).filter(F.col("gas_date") <= F.lit(as_of)).distinct())
    observed = (weather.filter(F.col("step_hours") == 0).groupBy(run_day("run_date").alias("gas_date"))
                .agg(F.avg("t2m_c").alias("avg_t2m"), F.avg("wind_ms").alias("avg_wind_ms")))
    days = observed.join(demand_days, "gas_date", "left_semi")
    dates = materialize(days.select("gas_date"))
    return with_model_inputs(days.join(network_days(readings, dates, "actual_demand"), "gas_date")
                             .join(network_days(readings, dates, "linepack"), "gas_date")
                             .withColumnsRenamed({"actual_demand": TARGET_COLUMN}).withColumn("zone", F.lit(ONE_SERIES)))


def national_series_forecast(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day demand forecast of the whole network, planned as one series without zones."""
    as_of = _as_date(as_of)

    def one_series(table: str) -> DataFrame:
        return read_table(spark, root, table).withColumn("zone", F.lit(ONE_SERIES))

    readings = read_table(spark, root, "gas_readings")
    rows = indexed_complete_rows(network_features(readings, read_table(spark, root, "weather"), as_of))
    fit = zone_fit(materialize(rows.filter(F.col("n") >= MIN_TRAIN_ROWS)))
    today = spark.createDataFrame([(as_of,)], "gas_date date")
    pack = network_days(readings, today, "linepack").select(F.coalesce("linepack", F.lit(0.0)).alias("pack"))
    horizon = build_horizon_features(one_series("weather"), one_series("weather_payloads"), one_series("gas_readings"),
                                     empty_table(spark, "outage_notices"), as_of)
    horizon = horizon.withColumn("linepack", F.lit(pack.first()["pack"])).dropna(subset=FEATURE_COLUMNS)
    return predict(horizon, fit.drop("alpha"), ["zone"]).select(
        "gas_date", F.col("predicted").alias("forecast_mcm"), "hdd", "avg_wind_ms", "linepack")
