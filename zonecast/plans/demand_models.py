"""One interface for all demand models: fit per zone, save as text, load again, score a horizon.

Training, saving and forecasting handle every model through :class:`DemandModel` and know
none by name.  A model of your own needs two plain functions, see :func:`zone_model`.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN
from zonecast.models.trees import Ensemble
from zonecast.operators.splits import cv_fold_rows, spread_by_zone
from zonecast.plans.ridge import fit_ridge, predict, prefix_moments
from zonecast.plans.sequence_model import fit_sequence_models, predict_sequences
from zonecast.plans.training_data import build_scoring_context
from zonecast.plans.trees import FIT_OUTPUT_SCHEMA, fit_output, fit_specs, fit_tree_models
from zonecast.session import ship_package

FIT_COLUMNS = ["zone", "model", "fit_id", "role", "gas_date", "actual", "predicted", "artifact", "importance"]


class DemandModel(NamedTuple):
    """A model that can be trained, saved, loaded and used for forecasts.

    ``fit(rows, with_cv)`` gets indexed complete rows and returns FIT_COLUMNS.  Fit 0 trains
    on a zone's first 80% of rows and predicts all of them (roles 'train' and 'test'); with
    ``with_cv`` fits 1 to 5 are refits on the expanding folds (role 'validate').  One more
    row per zone, of role 'model', holds fit 0 as text in ``artifact`` and the importance of
    each input, if the model knows it.

    ``score(horizon, artifacts, history, as_of)`` returns (zone, gas_date, predicted) for
    horizon rows without null inputs.  ``artifacts`` has (zone, artifact), ``history`` the
    zones' daily features, for models that look back.

    A model that can be tuned lists the settings to try in ``space``.  Its
    ``fold_errors(rows, trials, fold)`` fits each row of ``trials`` (zone, trial, settings as JSON)
    to the rows before an expanding fold and returns (zone, trial, rmse) on that fold, and
    ``with_settings(chosen)`` is the same model with the settings of ``chosen`` (zone, settings).
    """

    name: str
    fit: Callable[[DataFrame, bool], DataFrame]
    score: Callable[[DataFrame, DataFrame, DataFrame, dt.date], DataFrame]
    space: Sequence[dict] = ()
    fold_errors: Callable[[DataFrame, DataFrame, int], DataFrame] | None = None
    with_settings: Callable[[DataFrame], DemandModel] | None = None


# --------------------------------------------------------------- linear model

def linear_predictions(rows: DataFrame, split: float = 0.8, n_splits: int = 5,
                       with_cv: bool = True) -> tuple[DataFrame, DataFrame]:
    """Ridge predictions shaped like the tree output, and the fit table.

    Fit 0 trains on the first floor(split * n) rows and predicts every row
    (roles train and test); fits 1..5 are the expanding CV folds and predict their
    validation rows.  All six fits of a zone come from one moment table.
    """
    specs = fit_specs(rows, ["linear"], split, with_cv, n_splits).drop("model")
    fits = fit_ridge(prefix_moments(rows), specs.select("zone", "fit_id", "m"))
    joined = predict(rows.join(specs, "zone"), fits.drop("alpha"), ["zone", "fit_id"])
    role = (F.when(F.col("fit_id") == 0, F.when(F.col("row_index") < F.col("m"), "train").otherwise("test"))
            .when((F.col("row_index") >= F.col("m")) & (F.col("row_index") < F.col("v_end")), "validate"))
    pred = (joined.withColumn("role", role).filter(F.col("role").isNotNull())
            .select("zone", F.lit("linear").alias("model"), F.col("fit_id").cast("int").alias("fit_id"), "role",
                    "gas_date", F.col(TARGET_COLUMN).alias("actual"), "predicted"))
    return pred, fits.filter(F.col("fit_id") == 0)


_LINEAR_FIELDS = ["alpha", "intercept", *[f"{part}{j}" for part in ("coef", "mean", "scale")
                                          for j in range(len(FEATURE_COLUMNS))]]


def fit_linear(rows: DataFrame, with_cv: bool) -> DataFrame:
    pred, fits = linear_predictions(rows, with_cv=with_cv)
    saved = fits.select("zone", F.lit("linear").alias("model"), F.lit(0).alias("fit_id"), F.lit("model").alias("role"),
                        F.to_json(F.struct(*_LINEAR_FIELDS)).alias("artifact"))
    return (pred.unionByName(saved, allowMissingColumns=True)
            .withColumn("importance", F.lit(None).cast("array<double>")))


def load_linear(artifacts: DataFrame) -> DataFrame:
    """Saved linear models as a fit table for ``ridge.predict``."""
    schema = ", ".join(f"{c} double" for c in _LINEAR_FIELDS)
    return artifacts.select("zone", F.from_json("artifact", schema).alias("a")).select("zone", "a.*")


def score_linear(horizon: DataFrame, artifacts: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    return predict(horizon, load_linear(artifacts).drop("alpha"), ["zone"]).select("zone", "gas_date", "predicted")


# ---------------------------------------------------- models that run in Python

def score_by_zone(rows: DataFrame, artifacts: DataFrame, predict_rows: Callable[[str, pd.DataFrame], Sequence[float]],
                  ) -> DataFrame:
    """Predictions of each zone's rows by its saved model, which is sent once per zone."""
    ship_package(rows.sparkSession)

    def run(saved: pd.DataFrame, zone_rows: pd.DataFrame) -> pd.DataFrame:
        if saved.empty or zone_rows.empty:
            return pd.DataFrame({"zone": [], "gas_date": [], "predicted": []})
        return zone_rows[["zone", "gas_date"]].assign(predicted=predict_rows(saved["artifact"].iloc[0], zone_rows))

    saved = artifacts.select(F.col("zone").alias("_zone"), "artifact")
    return (saved.groupBy("_zone").cogroup(rows.groupBy("zone"))
            .applyInPandas(run, "zone string, gas_date date, predicted double"))


def score_sequences(horizon: DataFrame, artifacts: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """The recurrent model sees each horizon row's 14 earlier rows, the zone's latest observed ones included."""
    return score_by_zone(build_scoring_context(history, horizon, as_of), artifacts, predict_sequences)


def tree_model(name: str, tuned: DataFrame | None = None) -> DemandModel:
    """Boosted trees ('gbm') or a random forest ('rf'); ``tuned`` (zone, model, params) overrides the settings."""
    def score(horizon: DataFrame, artifacts: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
        return score_by_zone(horizon, artifacts, lambda text, rows: Ensemble.from_json(text).predict(
            rows[FEATURE_COLUMNS].to_numpy(dtype=float)))

    return DemandModel(name, lambda rows, with_cv: fit_tree_models(rows, [name], with_cv=with_cv, tuned=tuned), score)


def zone_model(name: str, fit: Callable[..., str], predict_rows: Callable[[str, pd.DataFrame], Sequence[float]],
               space: Sequence[dict] = (), chosen: DataFrame | None = None) -> DemandModel:
    """A model from two functions that see one zone's rows in date order.

    ``fit(train_rows)`` returns the fitted model as text, ``predict_rows(text, rows)`` one
    value per row.  Rows have the columns of the daily features; train rows also have ``demand_mcm``.
    With a search ``space``, a list of settings, ``fit`` takes any of these as keyword arguments.
    """
    def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gas_date", ignore_index=True)
        zone, fit_id, m = rows["zone"].iloc[0], int(rows["fit_id"].iloc[0]), int(rows["m"].iloc[0])
        text = fit(rows[:m], **json.loads(rows["settings"].iloc[0] or "{}"))
        asked = rows if fit_id == 0 else rows[m:]
        role = ["validate" if fit_id else "train" if i < m else "test" for i in asked.index]
        return fit_output(zone, name, fit_id, role, asked["gas_date"], asked[TARGET_COLUMN], predict_rows(text, asked),
                          text if fit_id == 0 else None)

    def fit_all(rows: DataFrame, with_cv: bool) -> DataFrame:
        ship_package(rows.sparkSession)
        keyed = rows.join(fit_specs(rows, [name], 0.8, with_cv), "zone").filter(F.col("row_index") < F.col("v_end"))
        keyed = (keyed.withColumn("settings", F.lit(None).cast("string")) if chosen is None
                 else keyed.join(chosen.select("zone", "settings"), "zone", "left"))
        return (spread_by_zone(keyed, ["zone", "fit_id"]).groupBy("zone", "fit_id")
                .applyInPandas(fit_group, FIT_OUTPUT_SCHEMA))

    def try_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gas_date", ignore_index=True)
        m = int(rows["m"].iloc[0])
        error = np.asarray(predict_rows(fit(rows[:m], **json.loads(rows["settings"].iloc[0])), rows[m:])) - rows[TARGET_COLUMN][m:]
        return pd.DataFrame({"zone": rows["zone"][:1], "trial": rows["trial"][:1], "rmse": float(np.sqrt(np.mean(error ** 2)))})

    def fold_errors(rows: DataFrame, trials: DataFrame, fold: int) -> DataFrame:
        ship_package(rows.sparkSession)
        one_fold = cv_fold_rows(rows).filter(F.col("fold") == fold)
        before = F.count_if(F.col("role") == "train").over(Window.partitionBy("zone"))
        keyed = one_fold.withColumn("m", before).join(trials, "zone")
        return (spread_by_zone(keyed, ["zone", "trial"]).groupBy("zone", "trial")
                .applyInPandas(try_group, "zone string, trial int, rmse double"))

    return DemandModel(name, fit_all, lambda horizon, artifacts, history, as_of: score_by_zone(
        horizon, artifacts, predict_rows), space, fold_errors if space else None,
        (lambda best: zone_model(name, fit, predict_rows, space, best)) if space else None)


BUILT_IN = {m.name: m for m in (DemandModel("linear", fit_linear, score_linear), tree_model("gbm"), tree_model("rf"),
                                DemandModel("lstm", fit_sequence_models, score_sequences))}


# ------------------------------------------------------------- all models alike

def resolve(models: Sequence[str | DemandModel]) -> list[DemandModel]:
    """Models given by a built-in name or as they are."""
    return [BUILT_IN[m] if isinstance(m, str) else m for m in models]


def fit_models(rows: DataFrame, models: Sequence[str | DemandModel], with_cv: bool = True,
               pairs: DataFrame | None = None) -> DataFrame:
    """Fits of all models in one table (FIT_COLUMNS), for all zones or only for ``pairs`` of (zone, model)."""
    parts = []
    for m in resolve(models):
        own = rows if pairs is None else rows.join(pairs.filter(F.col("model") == m.name).select("zone"), "zone", "left_semi")
        parts.append(m.fit(own, with_cv).select(*FIT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def scorable(horizon: DataFrame) -> DataFrame:
    """Horizon rows without a null model input."""
    return horizon.dropna(subset=FEATURE_COLUMNS)


def score_models(horizon: DataFrame, artifacts: DataFrame, models: Sequence[str | DemandModel], history: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """(zone, gas_date, model, predicted) for every scorable horizon row and saved model of its zone.

    ``artifacts`` (zone, model, artifact) is read once per model, so it should be stored.
    """
    rows = scorable(horizon)
    parts = [m.score(rows, artifacts.filter(F.col("model") == m.name).select("zone", "artifact"), history, as_of)
             .select("zone", "gas_date", F.lit(m.name).alias("model"), "predicted") for m in resolve(models)]
    return reduce(DataFrame.unionByName, parts)
