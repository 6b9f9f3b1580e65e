"""Tuning any demand model over the search space that it declares.

Trials are rows (zone, trial, settings), and each cross-validation fold is one Spark round
over all trials still running.  With pruning, an aggregate between rounds drops the trials
whose mean error so far is above their zone's median.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.operators.splits import chronological_split, index_rows
from zonecast.plans.demand_models import DemandModel, resolve
from zonecast.session import materialize

FOLDS = 5
PRUNE_FROM = 3   # folds after which trials can be dropped


def search(model: DemandModel, rows: DataFrame, prune: bool = False) -> DataFrame:
    """Every finished trial of a model: (zone, trial, settings, cv_rmse_mcm, is_best).

    ``rows`` are indexed complete rows; only each zone's train rows are used.  The best trial has
    the lowest mean RMSE over the folds; means that agree to nine significant digits tie, and
    the setting named first in the space wins.
    """
    train = materialize(index_rows(chronological_split(rows).filter(F.col("role") == "train").drop("role", "row_index", "n")))
    space = F.array(*[F.struct(F.lit(i).alias("trial"), F.lit(json.dumps(s)).alias("settings")) for i, s in enumerate(model.space)])
    trials = live = train.select("zone").distinct().select("zone", F.inline(space))
    errors: list[DataFrame] = []
    for fold in range(1, FOLDS + 1):
        errors.append(materialize(model.fold_errors(train, live, fold)))
        if prune and PRUNE_FROM <= fold < FOLDS:
            means = _means(errors, fold)
            median = F.percentile("cv_rmse_mcm", 0.5).over(Window.partitionBy("zone"))
            kept = means.withColumn("median", median).filter(F.col("cv_rmse_mcm") <= F.col("median"))
            live = materialize(trials.join(kept, ["zone", "trial"], "left_semi"))
    nine_digits = F.format_string("%.8e", "cv_rmse_mcm").cast("double")
    place = F.row_number().over(Window.partitionBy("zone").orderBy(nine_digits, "trial"))
    return (_means(errors, FOLDS).join(trials, ["zone", "trial"]).withColumn("is_best", place == 1)
            .select("zone", "trial", "settings", "cv_rmse_mcm", "is_best"))


def _means(errors: list[DataFrame], folds: int) -> DataFrame:
    """Mean error of the trials that went through all folds so far."""
    return (reduce(DataFrame.unionByName, errors).groupBy("zone", "trial")
            .agg(F.avg("rmse").alias("cv_rmse_mcm"), F.count("*").alias("folds")).filter(F.col("folds") == folds).drop("folds"))


def tuned_models(models: Sequence[str | DemandModel], rows: DataFrame, prune: bool = False) -> list[DemandModel]:
    """The models with each zone's best settings; those without a search space stay as they are."""
    return [m.with_settings(materialize(search(m, rows, prune).filter("is_best"))) if m.space else m for m in resolve(models)]
