"""Expired model versions move to the archive once and leave the listing."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import data_dir
from zonecast.plans import ingest, training
from zonecast.sources.tables import read_table


def test_expired_versions_are_archived_once(spark):
    archive = tempfile.mkdtemp(prefix="archive-") + "/versions"
    versions = read_table(spark, data_dir(), "model_versions")
    status = ingest.model_version_retention(spark, data_dir(), archive_dir=archive)
    expired = status.filter("action = 'expire'").count()
    assert 0 < expired < status.count()
    ingest.archive_versions(status, archive)
    assert spark.read.parquet(archive).count() == expired
    listed = ingest.listed_versions(versions, archive)
    assert listed.count() == status.filter("action = 'keep'").count()
    assert ingest.version_retention(listed).filter("action = 'expire'").count() == 0


def test_training_runs_archive_old_artefacts(spark):
    out = tempfile.mkdtemp(prefix="runs-")
    for day in range(1, 4):
        training.run_training(spark, data_dir(), out, dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc), keep=2,
                              models=["linear"])
    artifacts, archive = spark.read.parquet(f"{out}/model_artifacts"), spark.read.parquet(f"{out}/model_archive")
    zones = artifacts.select("zone").distinct().count()
    assert artifacts.count() == 3 * zones       # nothing was deleted
    assert archive.count() == zones and archive.filter("artifact is null").count() == 0
    assert {r[0] for r in archive.select("saved_at").distinct().collect()} == {dt.datetime(2024, 7, 1)}
