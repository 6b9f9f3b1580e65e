"""Deliveries: failed sends are repeated, confirmed messages are not, whatever happens in between."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from conftest import data_dir
from zonecast.plans import forecasting
from zonecast.plans.delivery import deliver, deliveries
from zonecast.sources.tables import read_table


def test_refused_messages_are_sent_again_and_confirmed_ones_are_not(spark):
    folder, post = tempfile.mkdtemp(prefix="ledger-"), tempfile.mkdtemp(prefix="post-")

    def publish(zone, created_at, message, attempt):   # a made-up subscriber that takes some messages only at the second try
        with open(os.path.join(post, uuid.uuid4().hex), "w") as f:
            json.dump([zone, created_at.isoformat(), attempt], f)
        if attempt == 1 and '"lstm"' in message:
            raise ConnectionError("refused")

    stored = read_table(spark, data_dir(), "demand_forecasts")
    messages = forecasting.build_outbox(stored)
    refused = stored.filter("model_name = 'lstm'").select("zone", "created_at").distinct().count()
    total = messages.count()
    assert 0 < refused < total
    assert deliver(messages, f"{folder}/ledger", publish) == refused
    assert deliver(messages, f"{folder}/ledger", publish) == 0
    sent = len(os.listdir(post))
    assert sent == total + refused
    replaced = forecasting.build_outbox(stored.filter("model_name <> 'rf'"))   # a later run took over some rows
    assert deliver(replaced, f"{folder}/ledger", publish) == 0
    assert len(os.listdir(post)) == sent
    done = deliveries(spark, f"{folder}/ledger")
    assert done.count() == total and done.filter("confirmed").count() == total
    assert done.filter("attempts = 2").count() == refused


def test_a_failed_publish_is_made_up_for_by_the_next_run(spark):
    folder, sent = tempfile.mkdtemp(prefix="runs-"), []
    stored = read_table(spark, data_dir("sf0.001"), "demand_forecasts")
    rows = stored.dropDuplicates(["zone", "forecast_date", "model_name"])

    def run(version, hour, publish):
        created = dt.datetime(2024, 7, 1, hour, tzinfo=dt.timezone.utc)
        return forecasting.run_forecast(spark, "", f"{folder}/store", f"{folder}/outbox", version, stored=stored.limit(0),
                                        forecasts=rows.withColumn("created_at", F.lit(created).cast("timestamp")), publish=publish)

    def broken(_messages):
        raise ConnectionError("made-up broker failure for the test")

    def working(messages):
        sent.extend((r["zone"], r["created_at"]) for r in messages.collect())

    zones = rows.select("zone").distinct().count()
    assert not run(1, 6, broken)["published"] and sent == []
    assert run(2, 7, working)["published"]
    assert len(sent) == len(set(sent)) == 2 * zones      # those of the failed run as well
    assert run(2, 7, working)["published"] and len(sent) == 2 * zones   # a repeated run sends nothing twice
