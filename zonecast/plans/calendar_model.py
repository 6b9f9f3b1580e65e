"""A calendar-mean demand model: a baseline, and an example of a model handed in from outside.

Training, saving and forecasting get it as an argument and treat it like the built-in models.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import TARGET_COLUMN
from zonecast.plans.demand_models import score_models, zone_model
from zonecast.plans.features import DEFAULT_AS_OF, daily_features, horizon_features
from zonecast.plans.training import current_artifacts, run_training
from zonecast.session import job_folder, materialize


def _pairs(rows: pd.DataFrame) -> list[str]:
    return [f"{int(month)}/{int(weekend)}" for month, weekend in zip(rows["month"], rows["is_weekend"])]


def fit_means(train: pd.DataFrame) -> str:
    """Mean demand per month and weekend flag, and over all rows."""
    means = train[TARGET_COLUMN].groupby(np.array(_pairs(train))).mean()
    return json.dumps({"pairs": means.to_dict(), "all": float(train[TARGET_COLUMN].mean())})


def predict_means(text: str, rows: pd.DataFrame) -> list[float]:
    """The mean of each row's pair, or of all train rows for a pair without any."""
    fit = json.loads(text)
    return [fit["pairs"].get(pair, fit["all"]) for pair in _pairs(rows)]


CALENDAR_MEAN = zone_model("calendar_mean", fit_means, predict_means)


def train_custom_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and save the calendar-mean model, then forecast with the saved one: a row per zone."""
    out = job_folder(spark, "custom_model")
    evaluations = run_training(spark, root, out, models=[CALENDAR_MEAN])
    horizon = materialize(horizon_features(spark, root))
    scored = score_models(horizon, current_artifacts(spark, out), [CALENDAR_MEAN], daily_features(spark, root), DEFAULT_AS_OF)
    in_order = F.sort_array(F.collect_list(F.struct("gas_date", "predicted")))["predicted"]
    return (evaluations.join(scored.groupBy("zone").agg(in_order.alias("forecast")), "zone", "left")
            .select(*evaluations.columns, F.coalesce("forecast", F.array().cast("array<double>")).alias("forecast")))
