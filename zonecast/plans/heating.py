"""The outdoor temperature below which each zone starts heating, from a degree-day model with a search space."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import HDD_BASE_C, TARGET_COLUMN
from zonecast.plans.demand_models import zone_model
from zonecast.plans.features import daily_features
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.search import search
from zonecast.plans.training import measure
from zonecast.session import materialize


def fit_degree_days(train: pd.DataFrame, base_c: float = HDD_BASE_C) -> str:
    """Least squares of demand on the degree days below ``base_c``; without any difference between days the slope is 0."""
    days, demand = np.maximum(0.0, base_c - train["avg_t2m"].to_numpy(float)), train[TARGET_COLUMN].to_numpy(float)
    spread = days - days.mean()
    slope = float(spread @ demand / (spread @ spread)) if np.ptp(days) > 0 else 0.0
    return json.dumps({"base_c": base_c, "slope": slope, "intercept": float(demand.mean() - slope * days.mean())})


def predict_degree_days(text: str, rows: pd.DataFrame) -> np.ndarray:
    fit = json.loads(text)
    return fit["intercept"] + fit["slope"] * np.maximum(0.0, fit["base_c"] - rows["avg_t2m"].to_numpy(float))


DEGREE_DAY = zone_model("degree_day", fit_degree_days, predict_degree_days, [{"base_c": 12 + i / 2} for i in range(13)])


def tune_heating_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the heating threshold with the lowest cross-validation error, its line, and test errors with and without tuning."""
    rows = qualifying_rows(daily_features(spark, root))
    best = materialize(search(DEGREE_DAY, rows).filter("is_best"))
    rmse = {"rmse_mcm": lambda actual, predicted: F.sqrt(F.avg((predicted - actual) ** 2))}
    tuned = materialize(DEGREE_DAY.with_settings(best).fit(rows, False))
    fitted = tuned.filter(F.col("role") == "model").select(
        "zone", F.inline(F.array(F.from_json("artifact", "base_c double, slope double, intercept double"))))
    default = measure(DEGREE_DAY.fit(rows, False), rmse).select("zone", F.col("rmse_mcm").alias("default_rmse_mcm"))
    return (fitted.join(best.select("zone", "cv_rmse_mcm"), "zone").join(measure(tuned, rmse).select("zone", "rmse_mcm", "train_rows", "test_rows"), "zone").join(default, "zone")
            .select("zone", "base_c", "cv_rmse_mcm", "slope", "intercept", "rmse_mcm", "default_rmse_mcm", "train_rows",
                    "test_rows"))
