"""The training run: fit every registered model per zone, evaluate, backtest, record.

One run computes, per qualifying zone, the chronological split, each model's
test and train errors, five expanding-fold CV errors, input importances and the
serialised model.  Model fits are materialised once as a written table in the
run's output folder, so evaluations, versions and importances are all read from
the same fits and a lost executor never retrains a zone another step used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.plans.demand_models import DemandModel, fit_models, tree_model
from zonecast.plans.features import daily_features
from zonecast.plans.ingest import archive_versions, listed_versions, version_retention
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.trees import TREE_MODELS, importance_rows

# The recurrent model ('lstm') trains far longer than these; it joins a run when asked for.
MODELS = ["linear", "gbm", "rf"]
EVALUATION_COLUMNS = ["model", "zone", "rmse_mcm", "mae_mcm", "mape_pct", "train_rmse_mcm", "cv_rmse_mcm",
                      "cv_rmse_std", "trained_at", "train_rows", "test_rows"]


# An aggregate of the columns actual and predicted.
Measure = Callable[[Column, Column], Column]


class NoQualifyingZone(RuntimeError):
    """No zone has enough complete feature rows to train on."""


def require_qualifying(rows: DataFrame) -> None:
    if rows.select("zone").limit(1).count() == 0:
        raise NoQualifyingZone("no zone has 60 complete feature rows; nothing to train")


def measure(pred: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    """The caller's own error measures per zone and model, and the number of train and test rows.

    Each measure gets three columns: under its name on test rows, ``train_`` on train rows
    and ``cv_`` as the mean over the folds.  Nothing is rounded; a measure changes no other column.
    """
    parts = (pred.filter(F.col("role") != "model").groupBy("zone", "model", "fit_id", "role")
             .agg(F.count("*").alias("k"), *[f(F.col("actual"), F.col("predicted")).alias(name) for name, f in measures.items()]))

    def of(role: str, column: str):
        return F.avg(F.when(F.col("role") == role, F.col(column)))   # one row for test and train, one per fold

    return parts.groupBy("zone", "model").agg(
        *[of(role, name).alias(f"{part}{name}") for part, role in (("", "test"), ("train_", "train"), ("cv_", "validate"))
          for name in measures],
        of("train", "k").cast("int").alias("train_rows"), of("test", "k").cast("int").alias("test_rows"))


def evaluate(pred: DataFrame, trained_at: dt.datetime) -> DataFrame:
    """Evaluation rows per zone and model from one table of predictions.

    First per (zone, model, fit, role): counts and error sums; then per (zone,
    model): test RMSE, MAE and MAPE, train RMSE, and the mean and population
    deviation of the fold RMSEs.  The predictions are read once.
    """
    e = F.col("predicted") - F.col("actual")
    d = F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.col("actual"))
    lvl = (pred.filter(F.col("role") != "model").groupBy("zone", "model", "fit_id", "role")
           .agg(F.count(F.lit(1)).alias("k"), F.sum(e * e).alias("sse"), F.sum(F.abs(e)).alias("sae"),
                F.sum(F.abs(e) / d).alias("sape")))
    test, train = (F.col("fit_id") == 0) & (F.col("role") == "test"), (F.col("fit_id") == 0) & (F.col("role") == "train")
    fold = F.col("role") == "validate"
    fold_rmse = F.when(fold, F.sqrt(F.col("sse") / F.col("k")))
    out = lvl.groupBy("zone", "model").agg(
        F.round(F.sqrt(F.sum(F.when(test, F.col("sse"))) / F.sum(F.when(test, F.col("k")))), 2).alias("rmse_mcm"),
        F.round(F.sum(F.when(test, F.col("sae"))) / F.sum(F.when(test, F.col("k"))), 2).alias("mae_mcm"),
        F.round(100 * F.sum(F.when(test, F.col("sape"))) / F.sum(F.when(test, F.col("k"))), 1).alias("mape_pct"),
        F.round(F.sqrt(F.sum(F.when(train, F.col("sse"))) / F.sum(F.when(train, F.col("k")))), 2)
        .alias("train_rmse_mcm"),
        F.round(F.avg(fold_rmse), 4).alias("cv_rmse_mcm"),
        F.round(F.stddev_pop(fold_rmse), 4).alias("cv_rmse_std"),
        F.sum(F.when(train, F.col("k"))).cast("int").alias("train_rows"),
        F.sum(F.when(test, F.col("k"))).cast("int").alias("test_rows"))
    return out.withColumn("trained_at", F.lit(trained_at).cast("timestamp")).select(*EVALUATION_COLUMNS)


def train_demand_models(spark: SparkSession, root: str, trained_at: dt.datetime | None = None,
                        models: Sequence[str | DemandModel] | None = None) -> DataFrame:
    """Per zone and model: test RMSE, MAE and MAPE, train RMSE, CV mean and deviation, split sizes.

    Fails when no zone has 60 complete rows.
    """
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    rows = qualifying_rows(daily_features(spark, root))
    require_qualifying(rows)
    return evaluate(fit_models(rows, models or MODELS), trained_at)


def tuned_settings(rows: DataFrame, method: str, n_trials: int = 30) -> DataFrame:
    """Winning settings per zone and tree model: (zone, model, params), from 'random' or 'pruned' search."""
    from zonecast.plans.tuning import pruned_search, random_search, ranked
    search = random_search if method == "random" else pruned_search
    parts = [ranked(search(rows, m, n_trials), m).filter(F.col("is_best")).select("zone", "model", "params")
             for m in TREE_MODELS]
    return parts[0].unionByName(parts[1])


def run_training(spark: SparkSession, root: str, out_dir: str, trained_at: dt.datetime | None = None,
                 keep: int = 3, tune: str | None = None, n_trials: int = 30,
                 models: Sequence[str | DemandModel] | None = None, features: DataFrame | None = None,
                 measures: dict[str, Measure] | None = None) -> DataFrame:
    """Train, evaluate and record one run of ``models`` (built-in names or your own) under ``out_dir``.

    Appends evaluations and model versions, stores each model's artefact in a folder
    of its own, which ``artifact_uri`` names, writes the version retention table (newest
    ``keep`` kept, rank 1 current), copies expired artefacts to ``model_archive``, where they leave the
    listing of versions, and writes the input-importance table.  With ``tune`` ('random' or
    'pruned') the tree models of each zone are first tuned on its training rows
    and fitted with the winning settings; 'space' tunes every model that declares a search space.
    ``features`` are daily features to train on in place of those under ``root``.
    ``measures`` add columns of your own error measures.  Returns the evaluations.
    """
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    stamp = trained_at.strftime("%Y%m%dT%H%M%S")
    rows = qualifying_rows(daily_features(spark, root) if features is None else features)
    require_qualifying(rows)
    staged = f"{out_dir}/_runs/run={stamp}"
    models = list(models or MODELS)
    if tune == "space":
        from zonecast.plans.search import tuned_models
        models = tuned_models(models, rows)
    elif tune:
        tuned_settings(rows, tune, n_trials).write.mode("overwrite").parquet(f"{staged}/tuned")
        tuned = spark.read.parquet(f"{staged}/tuned")
        models = [tree_model(m, tuned) if m in TREE_MODELS else m for m in models]
    fit_models(rows, models).write.mode("overwrite").parquet(f"{staged}/fits")
    fits = spark.read.parquet(f"{staged}/fits")
    evaluations = evaluate(fits, trained_at)
    if measures:
        own = measure(fits, measures).drop("train_rows", "test_rows")
        evaluations = evaluations.join(own, ["zone", "model"])
    _write_run(evaluations, f"{out_dir}/model_evaluations", stamp)

    # zone names may hold characters that paths cannot
    folder = F.concat(F.regexp_replace("zone", "[^A-Za-z0-9_.-]", "_"), F.lit("-"), F.lower(F.hex(F.xxhash64("zone"))))
    place = F.concat(F.lit(f"{out_dir}/model_artifacts/run={stamp}/kind="), "model", F.lit("/folder="), "folder")
    stored = (fits.filter(F.col("role") == "model").withColumn("folder", folder)
              .select(F.col("model").alias("model_name"), "zone", F.lit(trained_at).cast("timestamp").alias("saved_at"),
                      place.alias("artifact_uri"), F.length("artifact").cast("long").alias("size_bytes"), "artifact",
                      F.col("model").alias("kind"), "folder"))
    _write_run(stored, f"{out_dir}/model_artifacts", stamp, "kind", "folder")
    _write_run(stored.drop("artifact", "kind", "folder"), f"{out_dir}/model_versions", stamp)
    archive = f"{out_dir}/model_archive"
    versions = listed_versions(spark.read.parquet(f"{out_dir}/model_versions").drop("run"), archive)
    version_retention(versions, keep).write.mode("overwrite").parquet(f"{staged}/version_status")
    artifacts = spark.read.parquet(f"{out_dir}/model_artifacts").select("artifact_uri", "artifact")
    archive_versions(spark.read.parquet(f"{staged}/version_status").join(artifacts, "artifact_uri"), archive)
    importance_rows(fits).write.mode("overwrite").parquet(f"{staged}/feature_importance")
    return spark.read.option("mergeSchema", True).parquet(f"{out_dir}/model_evaluations").filter(F.col("run") == stamp).drop("run")


def _write_run(df: DataFrame, table_dir: str, stamp: str, *partitions: str) -> None:
    """Append one run's rows as partition ``run=<stamp>``; rerunning the same run replaces them."""
    (df.withColumn("run", F.lit(stamp)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run", *partitions).parquet(table_dir))


def current_artifacts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (newest) artefact of each zone and model from a training output folder."""
    arts = spark.read.parquet(f"{out_dir}/model_artifacts")
    latest = arts.groupBy("zone", "model_name").agg(F.max("saved_at").alias("saved_at"))
    return (arts.join(latest, ["zone", "model_name", "saved_at"], "left_semi")
            .select("zone", F.col("model_name").alias("model"), "artifact"))
