"""Choosing the current row per key in large tables, and starting stores from them."""

import os
import tempfile

from pyspark.sql import functions as F

from zonecast.operators.latest import _repeated_slots, latest_in_table, latest_per_key
from zonecast.operators.partitioned import merge_latest, start_table, upsert
from zonecast.plans.accuracy import dedupe_weather
from zonecast.plans.ingest import WEATHER, stored_weather


def test_single_rows_of_a_table_are_not_ranked(spark):
    rows = spark.range(1000).select((F.col("id") % 990).alias("k"), (F.col("id") >= 990).cast("int").alias("v"))
    ranked = F.when(F.col("k") >= 10, F.raise_error(F.lit("a single row was ranked")).cast("int")).otherwise(F.col("v"))
    assert latest_in_table(rows, ["k"], [ranked]).groupBy("v").count().orderBy("v").collect() == [(0, 980), (1, 10)]


def test_only_repeated_keys_are_ranked(spark):
    stored = spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    incoming = spark.range(10).select(F.col("id").alias("k"), F.lit(2).alias("v"))
    ranked = F.when(F.col("k") >= 10, F.raise_error(F.lit("a single row was ranked")).cast("int")).otherwise(F.col("v"))
    merged = merge_latest(stored, incoming, ["k"], [ranked])
    assert merged.groupBy("v").count().orderBy("v").collect() == [(1, 990), (2, 10)]


def test_winners_are_those_of_the_plain_ranking(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 3001).alias("a"), F.when(F.col("id") % 5 > 0, F.lit("x")).alias("b"),
        F.when(F.col("id") % 11 > 0, F.hash("id")).alias("v"))
    both = [sorted(map(str, f(rows, ["a", "b"], ["v"]).collect())) for f in (latest_in_table, latest_per_key)]
    assert both[0] == both[1] and 1 < len(both[0]) < 5000


def test_series_are_counted_without_a_row_per_step(spark):
    # series 0 to 39 of 57 steps; of each fifth one a step comes twice, of series 7 one three times, of series 8 one four times
    rows = spark.range(40 * 57).select((F.col("id") / 57).cast("int").alias("run"), (F.col("id") % 57 * 3).cast("int").alias("step"),
                                       F.lit(0).alias("v"))
    again = rows.filter("step = 168 AND run % 5 = 0").union(rows.filter("step = 9 AND run IN (7, 8)"))
    more = rows.filter("step = 9 AND run IN (7, 8)").union(rows.filter("step = 9 AND run = 8"))
    stored = rows.union(again.withColumn("v", F.lit(1))).union(more.withColumn("v", F.lit(2)))
    twice = F.col("run").isin(7, 8) | ((F.col("run") % 5 == 0) & (F.col("step") == 168))
    ranked = F.when(~twice, F.raise_error(F.lit("a single row was ranked")).cast("int")).otherwise(F.col("v"))
    found = latest_in_table(stored, ["run", "step"], [ranked], step="step")
    assert found.exceptAll(latest_per_key(stored, ["run", "step"], ["v"])).isEmpty() and found.count() == 40 * 57
    assert {tuple(r) for r in _repeated_slots(stored, ["run"], "step").filter("run % 5 = 0").collect()} == {
        (run, 168 % 64) for run in range(0, 40, 5)}


def test_steps_that_share_a_slot_are_told_apart(spark):
    rows = spark.range(3000).select((F.col("id") % 7).alias("run"), F.when(F.col("id") % 11 > 0, F.col("id") % 200 - 20)
                                    .cast("int").alias("step"), F.hash("id").alias("v"))
    both = [sorted(map(str, r.collect())) for r in (latest_in_table(rows, ["run", "step"], ["v"], step="step"),
                                                   latest_per_key(rows, ["run", "step"], ["v"]))]
    assert both[0] == both[1] and 1 < len(both[0]) < 3000


def _weather(spark, run_date, steps, t2m, loaded):
    return spark.range(steps).select(
        F.lit(run_date).alias("run_date"), F.lit("s").alias("location"), F.lit("z").alias("zone"),
        (F.col("id") * 3).cast("int").alias("step_hours"), F.lit(t2m).alias("t2m_c"), F.lit(1.0).alias("wind_ms"),
        F.lit(0.0).alias("tp_mm"), F.lit(None).cast("double").alias("msl_hpa"), F.lit(loaded).cast("timestamp").alias("created_at"))


def test_an_observed_day_does_not_rewrite_forecast_steps(spark):
    folder = tempfile.mkdtemp(prefix="observed-")
    seed = _weather(spark, "20240301", 57, 5.0, "2024-03-01").union(_weather(spark, "20240301", 2, 6.0, "2024-03-02"))
    start_table(spark, folder, WEATHER, seed.withColumn("_new", F.lit(0)))
    assert not os.path.exists(f"{folder}/spare")   # a new table is written once
    observed = _weather(spark, "20240301", 1, 7.0, "2024-03-03")
    assert upsert(spark, folder, WEATHER, observed.withColumn("_new", F.lit(1))) == ["202403-observed"]
    rows = stored_weather(spark, folder)
    assert rows.exceptAll(dedupe_weather(seed.union(observed))).isEmpty() and rows.count() == 57
