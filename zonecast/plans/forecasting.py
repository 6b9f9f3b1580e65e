"""Batch demand forecasts: score the horizon, merge into the forecast store, publish.

Scoring meets horizon rows with the saved models of their zones: ridge coefficients are a
plain column expression, other models are applied per zone.  Forecasts are merged by (zone, forecast_date,
model_name) into a store partitioned by month; messages for subscribers are built as
one JSON array per zone and run and written to an outbox table before any
publish is attempted, so a failed publish never loses the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.latest import latest_per_key
from zonecast.operators.partitioned import KeyedTable, start_table, stored_rows, upsert
from zonecast.operators.versioned import committed_versions, write_version
from zonecast.plans.delivery import publish_together
from zonecast.plans.demand_models import BUILT_IN, DemandModel, fit_models, resolve, score_models
from zonecast.plans.features import (
    DEFAULT_AS_OF, _as_date, build_daily_features, build_horizon_features, daily_features,
)
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.training import current_artifacts
from zonecast.session import materialize
from zonecast.sources.tables import SCHEMAS, read_optional_table, read_table

FORECAST_COLUMNS = ["zone", "forecast_date", "model_name", "forecast_demand_mcm", "hdd", "avg_wind_ms", "created_at"]
# Order of models inside a published message; other names follow alphabetically.
MESSAGE_MODEL_ORDER = ["linear", "gbm", "rf", "lstm"]


def forecast_rows(scored: DataFrame, horizon: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Predictions (zone, gas_date, model, predicted) in the layout of the forecast table."""
    inputs = horizon.select("zone", "gas_date", "hdd", "avg_wind_ms")
    return (scored.join(inputs, ["zone", "gas_date"])
            .select("zone", F.col("gas_date").alias("forecast_date"), F.col("model").alias("model_name"),
                    F.round("predicted", 2).alias("forecast_demand_mcm"), F.round("hdd", 2).alias("hdd"),
                    F.round("avg_wind_ms", 2).alias("avg_wind_ms"),
                    F.lit(created_at).cast("timestamp").alias("created_at")))


def build_forecasts(readings: DataFrame, weather: DataFrame, weather_payloads: DataFrame, outages: DataFrame,
                    versions: DataFrame, as_of: dt.date, created_at: dt.datetime) -> DataFrame:
    """Forecast rows from input DataFrames; see ``forecast_demand_batch``."""
    current = versions.select("zone", F.col("model_name").alias("model")).distinct()
    features = materialize(build_daily_features(readings, weather, outages).join(current, "zone", "left_semi"))
    fits = fit_models(qualifying_rows(features), list(BUILT_IN), with_cv=False, pairs=current)
    artifacts = materialize(fits.filter(F.col("role") == "model").select("zone", "model", "artifact"))
    horizon = materialize(build_horizon_features(weather, weather_payloads, readings, outages, as_of, 7))
    return forecast_rows(score_models(horizon, artifacts, list(BUILT_IN), features, as_of), horizon, created_at)


def forecast_demand_batch(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                          created_at: dt.datetime | None = None) -> DataFrame:
    """Seven-day forecasts of every model with a current version, per zone.

    Models are fitted from the daily features as the training run fits them
    (ridge, boosted trees, forests and the recurrent model per zone) and only pairs of zone
    and model with a saved version are scored.  Horizon rows with a missing
    input are not scored; a zone without horizon rows gets no rows.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return build_forecasts(read_table(spark, root, "gas_readings"), read_table(spark, root, "weather"),
                           read_table(spark, root, "weather_payloads"),
                           read_optional_table(spark, root, "outage_notices"),
                           read_table(spark, root, "model_versions"), _as_date(as_of), created_at)


def forecast_from_saved_models(spark: SparkSession, root: str, models_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                               created_at: dt.datetime | None = None,
                               models: Sequence[str | DemandModel] | None = None) -> DataFrame:
    """Seven-day forecasts scored with the current artefacts of a training output folder.

    The newest saved version of each zone and model is loaded from
    ``models_dir`` (see ``training.run_training``).  Zones or models
    without a saved version are not scored.  ``models`` names those to score, your own
    included; by default all built-in ones.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    as_of = _as_date(as_of)
    return score_saved(spark, models_dir, materialize(horizon_features_of(spark, root, as_of)),
                       daily_features(spark, root), as_of, created_at, models)


def score_saved(spark: SparkSession, models_dir: str, horizon: DataFrame, history: DataFrame, as_of: dt.date,
                created_at: dt.datetime, models: Sequence[str | DemandModel] | None = None) -> DataFrame:
    """Score horizon rows with the current saved models of their zones; ``history`` are their daily features."""
    artifacts = materialize(current_artifacts(spark, models_dir)
                            .join(horizon.select("zone").distinct(), "zone", "left_semi"))
    saved = {r["model"] for r in artifacts.select("model").distinct().collect()}   # one row per model name
    models = [m for m in resolve(models or list(BUILT_IN)) if m.name in saved]
    if not models:
        return spark.createDataFrame([], SCHEMAS["demand_forecasts"]).select(*FORECAST_COLUMNS)
    return forecast_rows(score_models(horizon, artifacts, models, history, as_of), horizon, created_at)


def horizon_features_of(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return build_horizon_features(read_table(spark, root, "weather"), read_table(spark, root, "weather_payloads"),
                                  read_table(spark, root, "gas_readings"),
                                  read_optional_table(spark, root, "outage_notices"), as_of, 7)


def build_outbox(forecasts: DataFrame) -> DataFrame:
    """One JSON array message per zone and run (rows sharing created_at)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MESSAGE_MODEL_ORDER]), F.col("model_name"))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(MESSAGE_MODEL_ORDER) + 1))
    item = F.struct(
        F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"), "model_name",
        "forecast_demand_mcm", "hdd", "avg_wind_ms",
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("created_at"))
    keyed = F.struct(F.col("forecast_date").alias("d"), rank.alias("r"), F.col("model_name").alias("m"),
                     item.alias("item"))
    return (forecasts.groupBy("zone", "created_at")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(keyed)).alias("_items"))
            .select("zone", "created_at", "n_rows",
                    F.to_json(F.col("_items.item"), {"ignoreNullFields": "false"}).alias("message")))


def forecast_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One JSON array message per zone and stored forecast run, as published to subscribers."""
    return build_outbox(read_table(spark, root, "demand_forecasts"))


FORECAST_KEY = ["zone", "forecast_date", "model_name"]
# The forecast store remembers which run version wrote each row; a later run replaces a row by key.
FORECASTS = KeyedTable(T.StructType([*SCHEMAS["demand_forecasts"].fields, T.StructField("_v", T.LongType())]), FORECAST_KEY,
                       ["_v"], "date_format(forecast_date, 'yyyy-MM')")


def current_forecasts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The forecast store's current rows."""
    return stored_rows(spark, store_dir, FORECASTS).drop("_v")


def run_forecast(spark: SparkSession, root: str, store_dir: str, outbox_dir: str, version: int | None = None,
                 as_of: dt.date | str = DEFAULT_AS_OF, created_at: dt.datetime | None = None,
                 publish: Callable[[DataFrame], None] | None = None, forecasts: DataFrame | None = None,
                 stored: DataFrame | None = None) -> dict:
    """Score, merge into the forecast store as ``version``, write the outbox, then publish.

    Without a version the run gets the next free one; giving a used one again replaces
    that run, which is meant for replays of the same input.

    The store starts from ``stored``, by default the demand_forecasts table; a run's
    rows replace stored rows by (zone, forecast_date, model_name) and never delete others.
    Messages are written to the outbox keyed by zone and run before ``publish`` gets those of
    all runs that were not confirmed before, see ``plans.delivery``; a publish error is
    returned, not raised, leaves the written forecast in place and is made up for by the next run.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    schema = SCHEMAS["demand_forecasts"]
    new = forecasts if forecasts is not None else forecast_demand_batch(spark, root, as_of, created_at)
    new = materialize(new.select(*schema.fieldNames()))   # read by the store, the outbox and the publisher
    stored = read_table(spark, root, "demand_forecasts") if stored is None else stored
    start_table(spark, store_dir, FORECASTS, stored.withColumn("_v", F.lit(0).cast("long")))
    if version is None:
        version = max(committed_versions(spark, outbox_dir), default=0) + 1
    upsert(spark, store_dir, FORECASTS, new.withColumn("_v", F.lit(version).cast("long")))
    write_version(build_outbox(new), outbox_dir, version)
    result = {"version": version, "published": False, "error": None}
    if publish is not None:
        result["error"] = publish_together(outbox_messages(spark, outbox_dir), f"{outbox_dir}_deliveries", publish)
        result["published"] = result["error"] is None
    return result


def outbox_messages(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """The message of every run in an outbox, as last written."""
    if not committed_versions(spark, outbox_dir):   # no run had any forecast
        return build_outbox(spark.createDataFrame([], SCHEMAS["demand_forecasts"]))
    return latest_per_key(spark.read.parquet(outbox_dir), ["zone", "created_at"], ["version"]).drop("version")
