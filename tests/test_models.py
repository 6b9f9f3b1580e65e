"""Tree models: quality against the mean predictor, save and load, importances; the training run."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from zonecast.functions.calendar import FEATURE_COLUMNS
from zonecast.plans import demand_models, features, forecasting, training


@pytest.fixture(scope="module")
def xy():
    rng = np.random.default_rng(42)
    x = rng.random((200, 6))
    y = 300 * x[:, 0] + rng.random(200) * 20
    return x, y


def test_training_run_records_evaluations_versions_and_retention(spark, scratch_dir):
    out = f"{scratch_dir}/training"
    t1 = dt.datetime(2024, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
    ev = training.run_training(spark, data_dir(), out, trained_at=t1).toPandas()
    assert set(ev.model) == {"linear", "gbm", "rf"}
    assert (ev.train_rows + ev.test_rows > 0).all() and ev.cv_rmse_mcm.notna().all()
    # rerunning the same run replaces its rows instead of appending them twice
    training.run_training(spark, data_dir(), out, trained_at=t1)
    assert spark.read.parquet(f"{out}/model_evaluations").count() == len(ev)
    versions = spark.read.parquet(f"{out}/model_versions")
    assert versions.select("zone", "model_name").distinct().count() == len(ev)
    uris = [r["artifact_uri"] for r in versions.collect()]
    assert len(set(uris)) == len(ev) and spark.read.parquet(*uris).count() == len(ev)   # each names a readable folder
    arts = training.current_artifacts(spark, out)
    lin = demand_models.load_linear(arts.filter("model = 'linear'"))
    assert lin.count() == ev[ev.model == "linear"].shape[0]
    saved = forecasting.forecast_from_saved_models(spark, data_dir(), out).toPandas()
    assert set(saved.model_name) == {"linear", "gbm", "rf"} and saved.forecast_demand_mcm.notna().all()
    assert saved.groupby(["zone", "forecast_date", "model_name"]).size().max() == 1


def test_forecast_batch_scores_current_models_and_merges(spark, scratch_dir):
    created = dt.datetime(2024, 6, 30, 6, 0, tzinfo=dt.timezone.utc)
    fc = forecasting.forecast_demand_batch(spark, data_dir(), created_at=created)
    pdf = fc.toPandas()
    assert pdf.groupby(["zone", "forecast_date", "model_name"]).size().max() == 1
    assert (pdf.forecast_date > dt.date(2024, 6, 30)).all() and (pdf.forecast_date <= dt.date(2024, 7, 7)).all()
    assert pdf.forecast_demand_mcm.notna().all()
    versions = spark.read.parquet(f"{data_dir()}/model_versions.parquet").select("zone", "model_name").distinct()
    keys = {tuple(r) for r in versions.collect()}
    assert {(z, m) for z, m in zip(pdf.zone, pdf.model_name)} <= keys
    days = demand_models.scorable(features.horizon_features(spark, data_dir())).select("zone", "gas_date")
    assert len(pdf) == days.join(versions, "zone").count()      # every scorable day, every current model
    assert (pdf.model_name == "lstm").any()
    sent = []
    res = forecasting.run_forecast(spark, data_dir(), f"{scratch_dir}/fc_store", f"{scratch_dir}/fc_outbox", 1,
                                   created_at=created, publish=lambda df: sent.append(df.count()), forecasts=fc)
    assert res["published"] and sent == [pdf.zone.nunique()]

    second = created + dt.timedelta(hours=1)
    later = fc.withColumn("created_at", F.lit(second).cast("timestamp"))

    def failing(_df):
        raise ConnectionError("made-up broker failure for the test")
    res2 = forecasting.run_forecast(spark, data_dir(), f"{scratch_dir}/fc_store", f"{scratch_dir}/fc_outbox", 2,
                                    created_at=created, publish=failing, forecasts=later)
    assert not res2["published"] and "ConnectionError" in res2["error"]
    store = forecasting.current_forecasts(spark, f"{scratch_dir}/fc_store")
    base = spark.read.parquet(f"{data_dir()}/demand_forecasts.parquet")
    assert store.count() >= base.count()            # never deletes stored forecasts
    assert store.join(base.select("zone", "forecast_date", "model_name"),
                      ["zone", "forecast_date", "model_name"], "left_anti").count() == store.count() - base.count()
    merged = store.filter(F.col("created_at") == F.lit(second).cast("timestamp")).count()
    assert merged == len(pdf)


def test_listener_keeps_stores_and_forecasts_touched_zones(spark, scratch_dir):
    import os
    import tempfile
    from zonecast.operators.versioned import committed_versions
    from zonecast.plans.ingest import backfill_grid_observations, backfill_weather_observed, stored_readings, stored_weather
    from zonecast.streaming import listener
    models = f"{scratch_dir}/listener-models"
    training.run_training(spark, data_dir(), models, models=["linear"])
    root, folder = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="listener-")
    for name in os.listdir(data_dir()):
        if name != "grid_payloads.parquet":
            os.symlink(os.path.join(data_dir(), name), os.path.join(root, name))
    payloads = spark.read.parquet(f"{data_dir()}/grid_payloads.parquet")
    messages = spark.read.parquet(f"{data_dir()}/feed_messages.parquet")
    feeds = {q: tempfile.mkdtemp(prefix="feed-") for q in ("feeds.metering", "feeds.weather")}
    sent = None
    for half, (queue, zone) in enumerate(zip(feeds, ("NZ-0001", "NZ-0004"))):   # one feed and half the payloads at a time
        payloads.filter(F.col("payload_id") % 2 == half).write.mode("append").parquet(f"{root}/grid_payloads.parquet")
        part = messages.filter(F.col("zone") == zone)
        part.write.mode("append").parquet(feeds[queue])
        sent = part if sent is None else sent.unionByName(part)
        query, results = listener.listener_stream(spark, root, feeds, folder, models_dir=models)
        query.awaitTermination()
        assert len(results) == 1 and results[0]["error"] is None
    assert committed_versions(spark, f"{folder}/readings/applied") == [1, 2]
    assert committed_versions(spark, f"{folder}/weather/applied") == [1]     # nothing new the second time
    for stored, batch in ((stored_readings(spark, f"{folder}/readings"), backfill_grid_observations(spark, data_dir())),
                          (stored_weather(spark, f"{folder}/weather"), backfill_weather_observed(spark, data_dir()))):
        assert_same_rows(rows_of(stored.toPandas()), rows_of(batch.toPandas()))
    newest = listener.newest_runs(spark, folder)
    times = {tuple(r) for r in sent.groupBy("zone").agg(F.max("received_at")).collect()}
    assert {tuple(r) for r in newest.select("zone", "created_at").distinct().collect()} == times
    days = demand_models.scorable(features.horizon_features(spark, data_dir())).filter(F.col("zone").isin("NZ-0001", "NZ-0004"))
    assert newest.count() == days.count() > 0


def test_every_model_is_scored_after_saving(spark):
    """Saved text of each model, one from outside included, gives the predictions of the model itself."""
    from zonecast.plans.calendar_model import CALENDAR_MEAN
    rng = np.random.default_rng(8)
    start, n = dt.date(2024, 1, 1), 90
    x = rng.random((n, 3))
    table = [("Z", start + dt.timedelta(days=i), i, n, *map(float, x[i]), i % 7, int(i % 7 > 4), 1 + i // 31,
              float(100 * x[i, 0] + 5)) for i in range(n)]
    rows = spark.createDataFrame(table, "zone string, gas_date date, row_index int, n int, hdd double, avg_wind_ms double, "
                                        "linepack double, day_of_week int, is_weekend int, month int, demand_mcm double")
    models = ["linear", "gbm", "rf", "lstm", CALENDAR_MEAN]
    fits = demand_models.fit_models(rows, models, with_cv=False).toPandas()
    saved = spark.createDataFrame(fits[fits.role == "model"][["zone", "model", "artifact"]])
    cut = start + dt.timedelta(days=79)   # the last ten rows serve as horizon, for which the fits have predictions
    scored = demand_models.score_models(rows.filter(F.col("gas_date") > cut), saved, models, rows, cut).toPandas()
    both = scored.merge(fits, on=["model", "gas_date"])
    assert len(scored) == len(both) == 10 * len(models)
    assert np.allclose(both.predicted_x, both.predicted_y, atol=1e-3)
    own = fits[(fits.model == "calendar_mean") & (fits.role == "test")].iloc[0]
    train = [r for r in table[:72] if (r[9], r[8]) == next((t[9], t[8]) for t in table if t[1] == own.gas_date)]
    assert own.predicted == pytest.approx(np.mean([r[10] for r in train]))
