"""Streaming upserts into keyed tables, restartable from their checkpoint.

Each micro-batch merges its candidate rows into a partitioned table with ``foreachBatch``
(see ``operators.partitioned``).  The winner per key is a maximum, so the result does not
depend on how rows are cut into batches or in which order they land, and a batch replayed
after a failure changes nothing.  There is no watermark: corrections that land late still
replace older rows by key.

Outage notices start from an empty table.  No stream keeps Spark state, so nothing
but the tables grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.partitioned import KeyedTable, start_table, stored_rows, upsert
from zonecast.operators.versioned import write_version
from zonecast.plans.ingest import (
    OUTAGE_ORDER, READINGS, WEATHER, new_weather_rows, stored_readings, stored_weather,
)
from zonecast.sources.payloads import grid_observations
from zonecast.session import job_folder
from zonecast.sources.payloads import grid_rejects, weather_rejects
from zonecast.sources.tables import SCHEMAS, read_table


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a landing folder, or a single ``<name>.parquet`` file.

    Like the table reader, it pins the session time zone to UTC, since the
    streams derive UTC days from load and send times.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(root: str, name: str) -> str:
    """A pattern for exactly the table's path, since a stream source takes folders or patterns but no single file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute",
                output: str = "append"):
    writer = stream.writeStream.foreachBatch(handler).outputMode(output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def upsert_stream(stream: DataFrame, seed: DataFrame, table: KeyedTable, folder: str, candidates, rejects,
                  available_now: bool = True):
    """Start a stream that merges every micro-batch into the table at ``folder``/store, which starts from ``seed``.

    Rejects of batch b are written beside it as version b + 1.
    """
    spark = stream.sparkSession
    start_table(spark, f"{folder}/store", table, seed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(rejects(batch), f"{folder}/rejects", batch_id + 1)
        upsert(spark, f"{folder}/store", table, candidates(batch))

    return run_batches(stream, handle, f"{folder}/checkpoint", available_now)


def grid_upsert_stream(spark: SparkSession, payload_path: str, seed: DataFrame, folder: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    return upsert_stream(read_stream(spark, payload_path, "grid_payloads", max_files_per_trigger), seed,
                         READINGS, folder, grid_observations, grid_rejects, available_now)


def weather_upsert_stream(spark: SparkSession, payload_path: str, seed: DataFrame, folder: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    def candidates(batch: DataFrame) -> DataFrame:
        return new_weather_rows(batch).withColumn("_new", F.lit(1))

    return upsert_stream(read_stream(spark, payload_path, "weather_payloads", max_files_per_trigger),
                         seed.withColumn("_new", F.lit(0)), WEATHER, folder, candidates, weather_rejects, available_now)


def current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings store of a grid upsert stream folder."""
    return stored_readings(spark, f"{folder}/store")


def current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather table of a weather upsert stream folder."""
    return stored_weather(spark, f"{folder}/store")


def stream_grid_payloads_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the grid upsert stream over all landed payloads and return the final readings store."""
    folder = job_folder(spark, "grid_upsert")
    grid_upsert_stream(spark, table_stream_path(root, "grid_payloads"), read_table(spark, root, "gas_readings"),
                       folder).awaitTermination()
    return current_readings(spark, folder)


def stream_weather_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the weather upsert stream over all landed payloads and return the final weather table."""
    folder = job_folder(spark, "weather_upsert")
    weather_upsert_stream(spark, table_stream_path(root, "weather_payloads"), read_table(spark, root, "weather"),
                          folder).awaitTermination()
    return current_weather(spark, folder)


# ------------------------------------------------------------------ outages

# A republished notice can move to another month, so notices are spread by id instead.
NOTICES = KeyedTable(SCHEMAS["outage_notices"], ["id"], OUTAGE_ORDER, "hex(pmod(hash(id), 16))")


def outage_current_stream(spark: SparkSession, notice_path: str, folder: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge each batch's newest version per notice id into the table of current notices."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, f"{folder}/store", NOTICES, batch)

    return run_batches(read_stream(spark, notice_path, "outage_notices", max_files_per_trigger), handle,
                f"{folder}/checkpoint", available_now)


def current_notices_of(spark: SparkSession, folder: str) -> DataFrame:
    """The current notices of an outage stream folder."""
    return stored_rows(spark, f"{folder}/store", NOTICES)


def stream_outage_current(spark: SparkSession, root: str) -> DataFrame:
    """Run the outage stream over all stored notices and return the current notice per id."""
    folder = job_folder(spark, "outage_current")
    outage_current_stream(spark, table_stream_path(root, "outage_notices"), folder).awaitTermination()
    return current_notices_of(spark, folder)


__all__ = ["stream_grid_payloads_upsert", "stream_weather_upsert", "stream_outage_current", "grid_upsert_stream",
           "weather_upsert_stream", "outage_current_stream", "current_readings", "current_weather",
           "current_notices_of"]
