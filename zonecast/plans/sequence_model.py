"""The recurrent demand model per zone: train on 14-step sequences, score the horizon.

Spark builds everything around the fit: the training sequences (a window of the
14 previous complete rows), the scaling statistics (per-zone aggregates over
the training rows) and the scoring sequences that prepend the zone's latest
observed rows to the horizon.  One ``applyInPandas`` group per zone holds that
zone's sequences and trains the LSTM kernel on them; zones run in parallel.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN
from zonecast.models.recurrent import LSTM_DEFAULTS, LSTMRegressor, fit_lstm
from zonecast.operators.splits import complete_rows, spread_by_zone
from zonecast.plans.features import DEFAULT_AS_OF, _as_date, daily_features, horizon_features
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.training_data import SEQUENCE_STEPS, build_scoring_context, build_sequences
from zonecast.plans.trees import FIT_OUTPUT_SCHEMA, fit_output, fit_specs
from zonecast.session import materialize, ship_package

MIN_GAIN = 1e-5   # fall in training loss that counts as an improvement
OUTPUT_SCHEMA = "zone string, gas_date date, predicted double, epochs int, train_loss double"


def _fit_and_score(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
    zone = pdf["zone"].iloc[0]
    mu = np.asarray(pdf["_mu"].iloc[0], dtype=float)
    sd = np.asarray(pdf["_sd"].iloc[0], dtype=float)
    y_mu, y_sd = float(pdf["_ymu"].iloc[0]), float(pdf["_ysd"].iloc[0])
    train = pdf[pdf["kind"] == "train"].sort_values("gas_date")
    score = pdf[pdf["kind"] == "score"].sort_values("gas_date")
    if train.empty or score.empty:
        return pd.DataFrame({"zone": [], "gas_date": [], "predicted": [], "epochs": [], "train_loss": []})

    def tensor(frame):
        return (np.stack([np.stack(s) for s in frame["sequence"]]).astype(float) - mu) / sd

    net, history = fit_lstm(tensor(train), (train["target"].to_numpy(float) - y_mu) / y_sd, **params)
    pred = net.predict(tensor(score)) * y_sd + y_mu
    return pd.DataFrame({"zone": zone, "gas_date": score["gas_date"].to_numpy(), "predicted": pred.astype(float),
                         "epochs": len(history), "train_loss": float(history[-1])})


def build_lstm_forecasts(features: DataFrame, horizon: DataFrame, as_of: dt.date,
                         params: dict | None = None) -> DataFrame:
    """Train per zone on sequences of complete rows up to as_of; forecast the horizon rows."""
    params = {**LSTM_DEFAULTS, **(params or {})}
    hist = complete_rows(features).filter(F.col("gas_date") <= F.lit(as_of))
    stats = hist.groupBy("zone").agg(
        F.array(*[F.avg(c) for c in FEATURE_COLUMNS]).alias("_mu"),
        F.array(*[F.when(F.stddev_pop(c) > 0, F.stddev_pop(c)).otherwise(F.lit(1.0)) for c in FEATURE_COLUMNS])
        .alias("_sd"),
        F.avg(TARGET_COLUMN).alias("_ymu"),
        F.when(F.stddev_pop(TARGET_COLUMN) > 0, F.stddev_pop(TARGET_COLUMN)).otherwise(F.lit(1.0)).alias("_ysd"))
    train = build_sequences(hist).select("zone", "gas_date", "sequence", "target", F.lit("train").alias("kind"))
    score = (build_scoring_context(features, horizon, as_of, SEQUENCE_STEPS)
             .select("zone", "gas_date", "sequence", F.lit(None).cast("double").alias("target"),
                     F.lit("score").alias("kind")))
    groups = train.unionByName(score).join(stats, "zone")
    ship_package(features.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_and_score(pdf, params)

    return spread_by_zone(groups).groupBy("zone").applyInPandas(run, OUTPUT_SCHEMA)


def lstm_model(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
               params: dict | None = None) -> DataFrame:
    """Seven-day horizon forecasts of the recurrent model per zone, with its epochs and final training loss."""
    as_of = _as_date(as_of)
    return build_lstm_forecasts(materialize(daily_features(spark, root)),
                                materialize(horizon_features(spark, root, as_of, 7)), as_of, params)


EPOCH_SCHEMA = "zone string, epoch int, train_loss double, best_loss double, wait int"


def sequence_groups(rows: DataFrame, split: float, with_cv: bool) -> DataFrame:
    """Sequences of indexed complete rows for each (zone, fit), with the scaling statistics of the fit's train rows."""
    specs = fit_specs(rows, ["lstm"], split, with_cv).drop("model")
    seqs = build_sequences(rows).join(rows.select("zone", "gas_date", "row_index"), ["zone", "gas_date"])

    def spread(c: str):
        return F.when(F.stddev_pop(c) > 0, F.stddev_pop(c)).otherwise(F.lit(1.0))

    stats = (rows.join(specs, "zone").filter(F.col("row_index") < F.col("m")).groupBy("zone", "fit_id")
             .agg(F.array(*[F.avg(c) for c in FEATURE_COLUMNS]).alias("_mu"),
                  F.array(*[spread(c) for c in FEATURE_COLUMNS]).alias("_sd"),
                  F.avg(TARGET_COLUMN).alias("_ymu"), spread(TARGET_COLUMN).alias("_ysd")))
    return (seqs.join(specs, "zone").filter((F.col("fit_id") == 0) | (F.col("row_index") < F.col("v_end")))
            .join(stats, ["zone", "fit_id"]))


def _train(pdf: pd.DataFrame, params: dict):
    """Fit one (zone, fit) group on its sequences of rows before m: network, losses, scaled inputs, scaling."""
    scaling = {"mu": [float(v) for v in pdf["_mu"].iloc[0]], "sd": [float(v) for v in pdf["_sd"].iloc[0]],
               "y_mu": float(pdf["_ymu"].iloc[0]), "y_sd": float(pdf["_ysd"].iloc[0])}
    x = _scaled(pdf, scaling)
    train = (pdf["row_index"] < pdf["m"]).to_numpy()
    y = (pdf["target"].to_numpy(float) - scaling["y_mu"]) / scaling["y_sd"]
    net, losses = fit_lstm(x[train], y[train], **params)
    return net, losses, x, scaling


def _scaled(pdf: pd.DataFrame, scaling: dict) -> np.ndarray:
    return (np.stack([np.stack(s) for s in pdf["sequence"]]).astype(float) - scaling["mu"]) / scaling["sd"]


def _fit_eval_group(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
    """One (zone, fit) group: train on sequences of rows before m, predict the fit's rows."""
    pdf = pdf.sort_values("gas_date", ignore_index=True)
    zone, fit_id, m, v_end = pdf["zone"].iloc[0], int(pdf["fit_id"].iloc[0]), int(pdf["m"].iloc[0]), int(pdf["v_end"].iloc[0])
    net, _, x, scaling = _train(pdf, params)
    idx = pdf["row_index"].to_numpy()
    keep = np.ones(len(idx), bool) if fit_id == 0 else (idx >= m) & (idx < v_end)
    pred = net.predict(x[keep]) * scaling["y_sd"] + scaling["y_mu"]
    roles = np.where(idx[keep] < m, "train", "test") if fit_id == 0 else np.full(keep.sum(), "validate")
    saved = json.dumps({"scaling": scaling, "net": net.to_json()}) if fit_id == 0 else None
    return fit_output(zone, "lstm", fit_id, roles, pdf["gas_date"].to_numpy()[keep], pdf["target"].to_numpy(float)[keep],
                      pred.astype(float), saved)


def fit_sequence_models(rows: DataFrame, with_cv: bool = True, split: float = 0.8,
                        params: dict | None = None) -> DataFrame:
    """Fits of the recurrent model, shaped like the tree fits, the saved network included.

    Rows are indexed complete rows.  Fit 0 trains on sequences whose target row
    is among the first floor(split * n) rows and predicts every sequence; fits
    1..5 are the expanding folds.  Scaling statistics come from each fit's train
    rows.  Rows without 14 earlier rows have no sequence and no prediction.
    """
    params = {**LSTM_DEFAULTS, **(params or {})}
    ship_package(rows.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_eval_group(pdf, params)

    return (spread_by_zone(sequence_groups(rows, split, with_cv), ["zone", "fit_id"]).groupBy("zone", "fit_id")
            .applyInPandas(run, FIT_OUTPUT_SCHEMA))


def predict_sequences(artifact: str, rows: pd.DataFrame) -> np.ndarray:
    """Demand after each row's sequence, from a saved network."""
    fit = json.loads(artifact)
    value = LSTMRegressor.from_json(fit["net"]).predict(_scaled(rows, fit["scaling"]))
    return value.astype(float) * fit["scaling"]["y_sd"] + fit["scaling"]["y_mu"]


def training_losses(rows: DataFrame, split: float = 0.8, params: dict | None = None) -> DataFrame:
    """Loss before each optimiser step of every zone's recurrent model, with the best so far and epochs since it."""
    params = {**LSTM_DEFAULTS, **(params or {})}
    ship_package(rows.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("gas_date", ignore_index=True)
        best, since, out = np.inf, 0, []
        for epoch, loss in enumerate(_train(pdf, params)[1], start=1):
            best, since = (loss, 0) if loss < best - MIN_GAIN else (best, since + 1)
            out.append((pdf["zone"].iloc[0], epoch, loss, best, since))
        return pd.DataFrame(out, columns=["zone", "epoch", "train_loss", "best_loss", "wait"])

    groups = sequence_groups(rows, split, with_cv=False).filter(F.col("row_index") < F.col("m"))
    return spread_by_zone(groups).groupBy("zone").applyInPandas(run, EPOCH_SCHEMA)


def lstm_training_loss(spark: SparkSession, root: str) -> DataFrame:
    """Training loss of each zone's recurrent model by epoch, to check convergence and early stopping."""
    return training_losses(qualifying_rows(daily_features(spark, root)))
