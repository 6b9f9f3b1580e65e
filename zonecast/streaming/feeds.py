"""Counting wake-up messages per zone, queue and gas day as they stream in.

Each micro-batch writes one partial row per message id (deliveries, redeliveries,
first and last receipt, a valid-body flag) as a numbered version; the report merges
the partial rows of all batches.  Distinct message counts therefore survive
redeliveries, late arrivals, restarts and replays, without Spark state or a
watermark: a message that arrives days late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.versioned import write_version
from zonecast.session import job_folder
from zonecast.sources.tables import read_table
from zonecast.streaming.upserts import read_stream, run_batches, table_stream_path

MESSAGE_KEY = ["zone", "queue", "gas_day", "msg_id"]
MESSAGE_PARTIALS = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("queue", T.StringType()),
    T.StructField("gas_day", T.DateType()), T.StructField("msg_id", T.LongType()),
    T.StructField("deliveries", T.LongType()), T.StructField("redeliveries", T.LongType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("first_received", T.TimestampType()),
    T.StructField("last_received", T.TimestampType()), T.StructField("valid_body", T.IntegerType()),
])
LATE_AFTER_SECONDS = 3600


def valid_body(body: str = "body"):
    """Body is a JSON object with a non-null zone."""
    parsed = F.from_json(F.col(body), "struct<zone: string>")
    return F.ltrim(F.col(body)).startswith("{") & parsed.zone.isNotNull()


def message_partials(messages: DataFrame) -> DataFrame:
    """One partial row per message id (works on batch and streaming frames)."""
    return (messages.groupBy("zone", "queue", F.to_date("sent_at").alias("gas_day"), "msg_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("redelivered").alias("redeliveries"),
                 F.min("sent_at").alias("sent_at"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.max(F.coalesce(valid_body().cast("int"), F.lit(0))).alias("valid_body")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per message id from the partial rows of several batches."""
    return partials.groupBy(*MESSAGE_KEY).agg(
        F.sum("deliveries").alias("deliveries"), F.sum("redeliveries").alias("redeliveries"),
        F.min("sent_at").alias("sent_at"), F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"), F.max("valid_body").alias("valid_body"))


def feed_counts(partials: DataFrame) -> DataFrame:
    """Report rows per zone, queue and gas day from per-message partial rows."""
    late = (F.unix_micros("first_received") - F.unix_micros("sent_at")) > LATE_AFTER_SECONDS * 1_000_000
    return (partials.groupBy("zone", "queue", "gas_day")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.sum("redeliveries").cast("bigint").alias("redeliveries"), F.count_if(late).alias("late"),
                 F.sum("valid_body").cast("bigint").alias("valid_bodies"),
                 F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received")))


def feed_count_stream(spark: SparkSession, message_path: str, folder: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the count stream; each batch records its own partial rows, also when it is replayed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(message_partials(batch), f"{folder}/messages", batch_id)

    return run_batches(read_stream(spark, message_path, "feed_messages", max_files_per_trigger), handle,
                f"{folder}/checkpoint", available_now)


def current_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_counts(merge_partials(spark.read.schema(MESSAGE_PARTIALS).parquet(f"{folder}/messages")))


def stream_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream all feed messages and return the message counts per zone, queue and gas day."""
    folder = job_folder(spark, "feed_counts")
    feed_count_stream(spark, table_stream_path(root, "feed_messages"), folder).awaitTermination()
    return current_feed_counts(spark, folder)


def batch_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same report computed in one batch over the stored messages."""
    return feed_counts(message_partials(read_table(spark, root, "feed_messages")))


FEED_COUNTS_SQL = """
WITH m AS (
  SELECT zone, queue, CAST(timezone('UTC', sent_at) AS DATE) AS gas_day, msg_id, COUNT(*) AS deliveries,
         COUNT(*) FILTER (WHERE redelivered) AS redeliveries, MIN(sent_at) AS sent_at,
         MIN(received_at) AS first_received, MAX(received_at) AS last_received,
         MAX(CASE WHEN ltrim(body) LIKE '{%' AND json_valid(body)
                   AND json_extract_string(body, '$.zone') IS NOT NULL THEN 1 ELSE 0 END) AS valid_body
  FROM feed_messages GROUP BY 1, 2, 3, 4)
SELECT zone, queue, gas_day, COUNT(*) AS messages, CAST(SUM(deliveries) AS BIGINT) AS deliveries,
       CAST(SUM(redeliveries) AS BIGINT) AS redeliveries,
       COUNT(*) FILTER (WHERE epoch_us(first_received) - epoch_us(sent_at) > 3600000000) AS late,
       CAST(SUM(valid_body) AS BIGINT) AS valid_bodies, MIN(first_received) AS first_received,
       MAX(last_received) AS last_received
FROM m GROUP BY 1, 2, 3
"""
