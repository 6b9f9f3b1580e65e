"""Delivery of forecast messages with a ledger, so that failed sends are repeated and confirmed ones are not.

A message belongs to a zone and a run (its ``created_at``).  Every attempt is noted in the
ledger, a table in numbered parts with one part per pass; a message with a successful
attempt is confirmed and never handed over again, whatever later runs store.  A pass
that is stopped after a send but before its note is written sends that message again:
subscribers get each message at least once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.versioned import committed_versions, write_version
from zonecast.session import materialize, ship_package

RUN = ["zone", "created_at"]
LEDGER = T.StructType([T.StructField("zone", T.StringType()), T.StructField("created_at", T.TimestampType()),
                       T.StructField("n_rows", T.LongType()), T.StructField("attempt", T.IntegerType()),
                       T.StructField("error", T.StringType())])


def attempts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every attempt so far; ``error`` is null where the message was confirmed."""
    if not committed_versions(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger_dir)


def deliveries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per message that was ever handed over: (zone, created_at, n_rows, attempts, confirmed)."""
    return attempts(spark, ledger_dir).groupBy(*RUN).agg(
        F.max("n_rows").alias("n_rows"), F.max("attempt").alias("attempts"), F.bool_or(F.col("error").isNull()).alias("confirmed"))


def unconfirmed(messages: DataFrame, ledger_dir: str) -> DataFrame:
    """The messages without a successful attempt, with the number of the next one in ``attempt``."""
    spark = messages.sparkSession
    seen = deliveries(spark, ledger_dir).select(*RUN, "attempts", "confirmed")
    return (messages.join(seen, RUN, "left").filter(~F.coalesce("confirmed", F.lit(False)))
            .withColumn("attempt", F.coalesce("attempts", F.lit(0)) + 1).drop("attempts", "confirmed"))


def note_attempts(tried: DataFrame, ledger_dir: str) -> None:
    """Add a pass to the ledger."""
    done = committed_versions(tried.sparkSession, ledger_dir)
    write_version(tried.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER.fields]), ledger_dir, max(done, default=0) + 1)


def deliver(messages: DataFrame, ledger_dir: str, publish: Callable[[str, dt.datetime, str, int], None]) -> int:
    """One pass: hand every unconfirmed message to ``publish``; returns how many stay unconfirmed.

    ``messages`` has (zone, created_at, n_rows, message).  ``publish(zone, created_at, message,
    attempt)`` runs inside tasks, so sending is spread over the cluster; it raises an error if the
    subscriber did not take the message.  One failure holds up no other message.
    """
    ship_package(messages.sparkSession)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = []
            for row in batch.itertuples():
                try:
                    publish(row.zone, row.created_at.to_pydatetime(), row.message, row.attempt)
                    errors.append(None)
                except Exception as exc:   # noted in the ledger; the next pass tries again
                    errors.append(repr(exc))
            yield batch.drop(columns="message").assign(error=pd.Series(errors, dtype=object, index=batch.index))

    waiting = unconfirmed(messages.select(*RUN, "n_rows", "message"), ledger_dir)
    note_attempts(waiting.mapInPandas(send, LEDGER), ledger_dir)
    return unconfirmed(messages, ledger_dir).count()


def publish_together(messages: DataFrame, ledger_dir: str, publish: Callable[[DataFrame], None]) -> str | None:
    """Hand all unconfirmed messages to ``publish`` as one table; returns its error, if it failed.

    Nothing is handed over if every message is confirmed.
    """
    waiting = materialize(unconfirmed(messages, ledger_dir))
    if waiting.isEmpty():
        return None
    error = None
    try:
        publish(waiting.drop("attempt"))
    except Exception as exc:   # a failed publish must not undo the stored forecast
        error = repr(exc)
    note_attempts(waiting.withColumn("error", F.lit(error)), ledger_dir)
    return error
