"""Models judged by what a wrong forecast costs: too little gas is dearer than too much."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.plans.calendar_model import CALENDAR_MEAN
from zonecast.plans.demand_models import DemandModel, fit_models
from zonecast.plans.features import daily_features
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.training import Measure, measure, require_qualifying

SHORT_COST, LONG_COST = 0.9, 0.1   # cost of a missing and of a surplus unit


def imbalance(actual: Column, predicted: Column) -> Column:
    """Mean cost of the difference between actual and predicted demand."""
    missing = actual - predicted
    return F.avg(F.when(missing > 0, SHORT_COST * missing).otherwise(-LONG_COST * missing))


def worst(actual: Column, predicted: Column) -> Column:
    return F.max(F.abs(actual - predicted))


MEASURES: dict[str, Measure] = {"imbalance_mcm": imbalance, "worst_mcm": worst}


def train_with_own_metrics(spark: SparkSession, root: str, models: Sequence[str | DemandModel] = ("linear", CALENDAR_MEAN),
                           measures: dict[str, Measure] | None = None) -> DataFrame:
    """Models per zone ranked by the first measure, each measure on test rows, train rows and as mean over the CV folds."""
    measures = measures or MEASURES
    rows = qualifying_rows(daily_features(spark, root))
    require_qualifying(rows)
    found = measure(fit_models(rows, models), measures)
    rank = F.row_number().over(Window.partitionBy("zone").orderBy(next(iter(measures)), "model")).cast("int")
    return found.select("zone", "model", rank.alias("rank"), *[f"{part}{m}" for part in ("", "train_", "cv_") for m in measures])
