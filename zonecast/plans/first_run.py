"""The first run of a new installation: from landed payloads alone to stored forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans.demand_models import BUILT_IN
from zonecast.plans.features import DEFAULT_AS_OF, _as_date, build_daily_features, build_horizon_features
from zonecast.plans.forecasting import run_forecast, score_saved
from zonecast.plans.ingest import stored_readings, stored_weather, take_in_grid_payloads, take_in_weather_payloads
from zonecast.plans.training import run_training
from zonecast.session import job_folder, materialize
from zonecast.sources.tables import SCHEMAS, read_optional_table, read_table


def run_first(spark: SparkSession, root: str, folder: str, as_of: dt.date | str = DEFAULT_AS_OF,
              created_at: dt.datetime | None = None, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Build readings, weather and features from payloads, train and save all models, forecast, store and publish.

    Everything is kept under ``folder``: ``readings`` and ``weather`` (stores), ``rejects``,
    ``features``, ``models``, ``forecasts`` and ``outbox``.  Running again takes in only
    payloads that are new.  Fails if no zone has enough complete rows.  Returns the
    forecasts of this run.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    as_of = _as_date(as_of)

    def nothing(table: str) -> DataFrame:
        return spark.createDataFrame([], SCHEMAS[table])

    weather_payloads, outages = read_table(spark, root, "weather_payloads"), read_optional_table(spark, root, "outage_notices")
    take_in_grid_payloads(spark, read_table(spark, root, "grid_payloads"), nothing("gas_readings"),
                          f"{folder}/readings", f"{folder}/rejects/grid")
    take_in_weather_payloads(spark, weather_payloads, nothing("weather"), f"{folder}/weather", f"{folder}/rejects/weather")
    readings, weather = stored_readings(spark, f"{folder}/readings"), stored_weather(spark, f"{folder}/weather")
    build_daily_features(readings, weather, outages).write.mode("overwrite").parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    run_training(spark, root, f"{folder}/models", created_at, models=list(BUILT_IN), features=features)
    horizon = materialize(build_horizon_features(weather, weather_payloads, readings, outages, as_of, 7))
    forecasts = materialize(score_saved(spark, f"{folder}/models", horizon, features, as_of, created_at))
    run_forecast(spark, root, f"{folder}/forecasts", f"{folder}/outbox", created_at=created_at, publish=publish,
                 forecasts=forecasts, stored=nothing("demand_forecasts"))
    return forecasts


def first_run_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day forecasts of a first run that has only landed payloads to start from."""
    return run_first(spark, root, job_folder(spark, "first_run"))
