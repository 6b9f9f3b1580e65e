"""The forecast listener: every micro-batch of wake-up messages brings the stores up to date and forecasts anew.

Each micro-batch first adds landed payloads that the readings and weather stores lack, so
later batches parse only what is new.  It then forecasts the zones that its messages name
from these stores, merges the rows into the forecast store, writes the outbox and calls the
publisher.  A zone's forecast day is the UTC day of the latest send time, and its run time the
latest receipt time, among all its messages so far.  The stream keeps these two times per zone
as its state, so a batch reads only its own messages, neither late messages nor the cut into
batches move them, and a replayed batch writes the same rows.  A failed publish leaves
the stored forecast in place.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.partitioned import KeyedTable, stored_rows, upsert
from zonecast.plans.features import build_daily_features, build_horizon_features
from zonecast.plans.forecasting import (
    FORECAST_COLUMNS, build_forecasts, current_forecasts, run_forecast, score_saved,
)
from zonecast.plans.ingest import stored_readings, stored_weather, take_in_grid_payloads, take_in_weather_payloads
from zonecast.session import job_folder, materialize
from zonecast.sources.tables import read_optional_table, read_table
from zonecast.streaming.upserts import read_stream, run_batches, table_stream_path

RECENT_RUNS = 100   # results of runs that a listener keeps for its caller
# The newest run of each zone; both times only ever move forward.
RUNS = KeyedTable(T.StructType([T.StructField("zone", T.StringType()), T.StructField("as_of", T.DateType()),
                                T.StructField("created_at", T.TimestampType())]), ["zone"], ["created_at", "as_of"], "'all'")


def read_feeds(spark: SparkSession, feeds: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One message stream from several landing folders, each row tagged with its feed's queue name."""
    streams = [read_stream(spark, path, "feed_messages", max_files_per_trigger).withColumn("queue", F.lit(queue))
               for queue, path in feeds.items()]
    return reduce(DataFrame.unionByName, streams)


def update_stores(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Take in landed payloads that the listener's stores lack; returns current readings and weather."""
    take_in_grid_payloads(spark, read_table(spark, root, "grid_payloads"), read_table(spark, root, "gas_readings"),
                          f"{folder}/readings", f"{folder}/rejects/grid")
    take_in_weather_payloads(spark, read_table(spark, root, "weather_payloads"), read_table(spark, root, "weather"),
                             f"{folder}/weather", f"{folder}/rejects/weather")
    return stored_readings(spark, f"{folder}/readings"), stored_weather(spark, f"{folder}/weather")


def zone_runs(messages: DataFrame) -> DataFrame:
    """Forecast day and run time of every zone with a message: (zone, as_of, created_at); keeps state on a stream."""
    return (messages.filter(F.col("zone").isNotNull()).groupBy("zone")
            .agg(F.to_date(F.max("sent_at")).alias("as_of"), F.max("received_at").alias("created_at")))


def newest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The newest forecast run of every zone that had a message."""
    runs = stored_rows(spark, f"{folder}/runs", RUNS)
    return (current_forecasts(spark, f"{folder}/forecasts").join(runs, ["zone", "created_at"])
            .filter(F.col("forecast_date") > F.col("as_of")).select(*FORECAST_COLUMNS))


def listener_stream(spark: SparkSession, root: str, message_path: str | dict[str, str], folder: str,
                    publish: Callable[[DataFrame], None] | None = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True, models_dir: str | None = None):
    """Start the listener on one landing folder of messages, or on several feeds given as {queue: folder}.

    With ``models_dir`` (a training run's output folder) each batch scores the
    saved current models of the touched zones; without it the models are
    refitted from the touched zones' features.  Returns the query and the results of recent runs.
    """
    messages = (read_feeds(spark, message_path, max_files_per_trigger) if isinstance(message_path, dict)
                else read_stream(spark, message_path, "feed_messages", max_files_per_trigger))
    results: deque[dict] = deque(maxlen=RECENT_RUNS)

    def forecast(zones: DataFrame, readings: DataFrame, weather: DataFrame, day: dt.date) -> DataFrame:
        def touched(df: DataFrame) -> DataFrame:
            return df.join(F.broadcast(zones.select("zone")), "zone", "left_semi")   # keeps the large tables in place

        readings, weather = touched(readings), touched(weather)
        payloads = touched(read_table(spark, root, "weather_payloads"))
        outages = touched(read_optional_table(spark, root, "outage_notices"))
        now = dt.datetime.now(dt.timezone.utc)   # replaced by each zone's run time
        if not models_dir:
            return build_forecasts(readings, weather, payloads, outages, touched(read_table(spark, root, "model_versions")),
                                   day, now)
        horizon = materialize(build_horizon_features(weather, payloads, readings, outages, day, 7))
        return score_saved(spark, models_dir, horizon, build_daily_features(readings, weather, outages), day, now)

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = materialize(batch.filter(F.col("as_of").isNotNull()))
        days = [r["as_of"] for r in runs.select("as_of").distinct().collect()]   # mostly a single day
        if not days:
            return
        upsert(spark, f"{folder}/runs", RUNS, runs)
        readings, weather = update_stores(spark, root, folder)
        parts = [forecast(runs.filter(F.col("as_of") == day), readings, weather, day) for day in days]
        forecasts = reduce(DataFrame.unionByName, parts)
        timed = forecasts.drop("created_at").join(runs.select("zone", "created_at"), "zone")
        results.append(run_forecast(spark, root, f"{folder}/forecasts", f"{folder}/outbox", batch_id + 1,
                                    publish=publish, forecasts=timed))

    return run_batches(zone_runs(messages), handle, f"{folder}/checkpoint", available_now, output="update"), results


def stream_forecast_listener(spark: SparkSession, root: str) -> DataFrame:
    """Run the listener over all stored messages and return the newest forecast run of every zone they name."""
    folder = job_folder(spark, "forecast_listener")
    query, _ = listener_stream(spark, root, table_stream_path(root, "feed_messages"), folder)
    query.awaitTermination()
    return newest_runs(spark, folder)
