"""Ridge demand models per zone, fitted from moment sums.

A ridge fit with intercept on standardised inputs needs only the counts, sums,
cross-products and squares of its rows.  Spark computes running (prefix) sums of
those moments per zone in one window pass; the moments of any contiguous block
of a zone's rows are then the difference of two prefix rows.  Every fit -- the
final model, each cross-validation block, each fold of a backtest, each weekly
refit -- becomes a handful of 6 x 6 solves on a few dozen numbers, done per zone
in one ``applyInPandas`` call.  Rows never leave Spark: predictions and errors
are joins and aggregates again.

Inputs are centred by the zone's mean before the sums, so differences of prefix
sums do not lose precision to large offsets.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import FEATURE_COLUMNS, TARGET_COLUMN
from zonecast.operators.splits import MIN_TRAIN_ROWS, spread_by_zone, train_size
from zonecast.plans.features import daily_features
from zonecast.plans.training_data import indexed_complete_rows
from zonecast.session import materialize, ship_package

# Penalties tried by the blocked cross-validation, smallest first (ties go to the smaller).
ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
CV_BLOCKS = 5
INTERCEPT = "(intercept)"

_P = len(FEATURE_COLUMNS)
_PAIRS = [(j, k) for j, k in itertools.combinations_with_replacement(range(_P), 2)]
_MOMENTS = (["m_n"] + [f"m_x{j}" for j in range(_P)] + ["m_y"] + [f"m_xx{j}{k}" for j, k in _PAIRS]
            + [f"m_xy{j}" for j in range(_P)] + ["m_yy"])

FIT_SCHEMA = ("zone string, fit_id long, alpha double, intercept double, "
              + ", ".join(f"coef{j} double" for j in range(_P)) + ", "
              + ", ".join(f"mean{j} double" for j in range(_P)) + ", "
              + ", ".join(f"scale{j} double" for j in range(_P)))
FIT_NAMES = [field.split()[0] for field in FIT_SCHEMA.split(", ")]


# --------------------------------------------------------------- Spark side

def _moment_terms(x: list[Column], y: Column) -> list[Column]:
    return [F.lit(1.0), *x, y, *[x[j] * x[k] for j, k in _PAIRS], *[x[j] * y for j in range(_P)], y * y]


def moment_columns(centres: list[float]) -> dict[str, Column]:
    """A row's share in each moment sum, with inputs and target centred by the given means."""
    x = [F.col(c).cast("double") - F.lit(m) for c, m in zip([*FEATURE_COLUMNS, TARGET_COLUMN], centres)]
    return dict(zip(_MOMENTS, _moment_terms(x[:-1], x[-1])))


def prefix_moments(rows: DataFrame) -> DataFrame:
    """Running moment sums per zone over indexed complete rows.

    The row with ``row_index`` i carries the sums over rows 0..i, i.e. the prefix
    ending at boundary ``bound`` = i + 1.  Zone means used for centring ride along.
    """
    zone = Window.partitionBy("zone")
    run = Window.partitionBy("zone").orderBy("row_index").rowsBetween(Window.unboundedPreceding, 0)
    df = rows
    for j, c in enumerate(FEATURE_COLUMNS):
        df = df.withColumn(f"_zm{j}", F.avg(F.col(c).cast("double")).over(zone))
        df = df.withColumn(f"_c{j}", F.col(c).cast("double") - F.col(f"_zm{j}"))
    df = df.withColumn("_zmy", F.avg(TARGET_COLUMN).over(zone)).withColumn("_cy", F.col(TARGET_COLUMN) - F.col("_zmy"))
    terms = _moment_terms([F.col(f"_c{j}") for j in range(_P)], F.col("_cy"))
    return df.select("zone", (F.col("row_index") + 1).alias("bound"),
                     *[F.col(f"_zm{j}") for j in range(_P)], "_zmy",
                     *[F.sum(t).over(run).alias(name) for t, name in zip(terms, _MOMENTS)])


def fit_ridge(prefix: DataFrame, specs: DataFrame, alphas: list[float] = ALPHAS) -> DataFrame:
    """Fit one ridge model per spec row (zone, fit_id, m): train on the zone's first m rows.

    The penalty is chosen among ``alphas`` by mean R^2 over CV_BLOCKS contiguous
    blocks of those m rows (earlier blocks one row larger when m does not divide).
    Returns coefficients on the standardised scale with the means and scales
    needed to apply them to raw inputs.
    """
    q, r = F.floor(F.col("m") / CV_BLOCKS), F.col("m") % CV_BLOCKS
    j = F.col("block")
    bounds = (specs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(CV_BLOCKS))))
              .withColumn("bound", (j * q + F.least(j, r)).cast("int")))
    means = prefix.groupBy("zone").agg(*[F.first(f"_zm{i}").alias(f"_zm{i}") for i in range(_P)],
                                       F.first("_zmy").alias("_zmy"))
    moments = prefix.select("zone", "bound", *_MOMENTS)
    joined = (bounds.join(moments, ["zone", "bound"], "left").join(means, "zone", "inner")
              .select("zone", F.col("fit_id").cast("long").alias("fit_id"), "block",
                      *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in _MOMENTS],
                      *[f"_zm{i}" for i in range(_P)], "_zmy"))
    alphas = list(alphas)
    ship_package(prefix.sparkSession)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return _solve_zone(pdf, alphas)

    return spread_by_zone(joined).groupBy("zone").applyInPandas(solve, FIT_SCHEMA)


def predict(rows: DataFrame, fits: DataFrame, on: list[str]) -> DataFrame:
    """Add ``predicted`` to rows by joining their fit on ``on`` columns."""
    pred: Column = F.col("intercept")
    for j, c in enumerate(FEATURE_COLUMNS):
        pred = pred + F.col(f"coef{j}") * (F.col(c) - F.col(f"mean{j}")) / F.col(f"scale{j}")
    return rows.join(fits, on, "inner").withColumn("predicted", pred)


def coefficient_rows(fits: DataFrame) -> DataFrame:
    """Long form (zone, fit_id, feature, coefficient, alpha), intercept included."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"coef{j}").alias("coefficient"))
             for j, c in enumerate(FEATURE_COLUMNS)]
    pairs.append(F.struct(F.lit(INTERCEPT).alias("feature"), F.col("intercept").alias("coefficient")))
    return fits.select("zone", "fit_id", "alpha", F.inline(F.array(*pairs)))


# ------------------------------------------------------------ numeric kernel

def _unpack(m: np.ndarray):
    n = m[..., 0]
    sx = m[..., 1:1 + _P]
    sy = m[..., 1 + _P]
    base = 2 + _P
    sxx = np.zeros(m.shape[:-1] + (_P, _P))
    for idx, (j, k) in enumerate(_PAIRS):
        sxx[..., j, k] = m[..., base + idx]
        sxx[..., k, j] = m[..., base + idx]
    base += len(_PAIRS)
    sxy = m[..., base:base + _P]
    syy = m[..., base + _P]
    return n, sx, sy, sxx, sxy, syy


def _ridge(n, sx, sy, sxx, sxy, scale, alpha):
    """Ridge with intercept on standardised inputs from moments of centred values.

    Returns (gamma, a): predictions are a + u . gamma for centred inputs u.
    """
    mu = sx / n[..., None]
    ybar = sy / n
    cuu = sxx - n[..., None, None] * mu[..., :, None] * mu[..., None, :]
    cuy = sxy - n[..., None] * mu * ybar[..., None]
    inv = 1.0 / scale
    g = cuu * inv[..., :, None] * inv[..., None, :] + alpha[..., None, None] * np.eye(_P)
    h = cuy * inv
    beta = np.linalg.solve(g, h[..., None])[..., 0]
    gamma = beta * inv
    a = ybar - np.sum(mu * gamma, axis=-1)
    return beta, gamma, a


def _solve_zone(pdf: pd.DataFrame, alphas: list[float]) -> pd.DataFrame:
    pdf = pdf.sort_values(["fit_id", "block"])
    fit_ids = pdf["fit_id"].to_numpy()[::CV_BLOCKS + 1]
    s = len(fit_ids)
    pm = pdf[_MOMENTS].to_numpy(dtype=float).reshape(s, CV_BLOCKS + 1, len(_MOMENTS))
    blocks = pm[:, 1:, :] - pm[:, :-1, :]                      # (S, 5, M)
    total = pm[:, -1, :] - pm[:, 0, :]                          # (S, M)
    n, sx, sy, sxx, sxy, _ = _unpack(total)
    mu = sx / n[:, None]
    var = np.einsum("sjj->sj", sxx) / n[:, None] - mu * mu
    tiny = 1e-12 * np.maximum(1.0, np.einsum("sjj->sj", sxx) / n[:, None])
    scale = np.where(var > tiny, np.sqrt(np.maximum(var, 0.0)), 1.0)

    al = np.asarray(alphas, dtype=float)
    train = total[:, None, :] - blocks                          # (S, 5, M): the other four blocks
    tn, tsx, tsy, tsxx, tsxy, _ = _unpack(train[:, :, None, :].repeat(len(al), axis=2))
    sc = np.broadcast_to(scale[:, None, None, :], tsx.shape)
    _, gamma, a = _ridge(tn, tsx, tsy, tsxx, tsxy, sc, np.broadcast_to(al, tn.shape))
    vn, vsx, vsy, vsxx, vsxy, vsyy = _unpack(blocks[:, :, None, :])
    sse = (vsyy - 2 * a * vsy - 2 * np.sum(gamma * vsxy, -1) + vn * a * a + 2 * a * np.sum(gamma * vsx, -1)
           + np.einsum("sfaj,sfjk,sfak->sfa", gamma, np.broadcast_to(vsxx, vsxx.shape[:2] + (1, _P, _P))[:, :, 0],
                       gamma))
    sst = vsyy - vsy * vsy / np.where(vn > 0, vn, 1.0)
    sse = np.maximum(sse, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = np.where(sst > 0, 1.0 - sse / np.where(sst > 0, sst, 1.0), np.where(sse <= 1e-12, 1.0, 0.0))
    best = np.argmax(r2.mean(axis=1), axis=1)                   # first maximum: smaller alpha on ties
    alpha = al[best]
    beta, _, _ = _ridge(n, sx, sy, sxx, sxy, scale, alpha)
    zm = pdf[[f"_zm{i}" for i in range(_P)]].to_numpy(dtype=float)[0]
    zmy = float(pdf["_zmy"].iloc[0])
    out = {"zone": pdf["zone"].iloc[0], "fit_id": fit_ids, "alpha": alpha, "intercept": zmy + sy / n}
    for j in range(_P):
        out[f"coef{j}"] = beta[:, j]
        out[f"mean{j}"] = zm[j] + mu[:, j]
        out[f"scale{j}"] = scale[:, j]
    return pd.DataFrame(out)


def solve_blocks(zone: str, fit_ids: list[int], trained: list[tuple[np.ndarray, np.ndarray]],
                 alphas: list[float]) -> pd.DataFrame:
    """Fits of one zone (FIT_SCHEMA) from the inputs and targets that each is trained on, for use inside a task."""
    if not trained:
        return pd.DataFrame(columns=FIT_NAMES)
    centre, centre_y = trained[-1][0].mean(axis=0), trained[-1][1].mean()
    parts = []
    for fit_id, (x, y) in zip(fit_ids, trained):
        u, v = x - centre, (y - centre_y)[:, None]
        j, k = zip(*_PAIRS)
        terms = np.hstack([np.ones_like(v), u, v, u[:, j] * u[:, k], u * v, v * v])
        sums = np.vstack([np.zeros(terms.shape[1]), np.cumsum(terms, axis=0)])
        q, r = divmod(len(y), CV_BLOCKS)
        part = pd.DataFrame(sums[[b * q + min(b, r) for b in range(CV_BLOCKS + 1)]], columns=_MOMENTS)
        parts.append(part.assign(fit_id=fit_id, block=range(CV_BLOCKS + 1)))
    moments = pd.concat(parts).assign(zone=zone, _zmy=centre_y, **{f"_zm{i}": centre[i] for i in range(_P)})
    return _solve_zone(moments, alphas)


def fit_block_sums(zone: str, sums: pd.DataFrame, centres: list[float], alphas: list[float]) -> pd.DataFrame:
    """The fit (FIT_SCHEMA) of rows given only as moment sums (see ``moment_columns``) of their CV_BLOCKS blocks, in order."""
    upto = np.vstack([np.zeros(len(_MOMENTS)), np.cumsum(sums[_MOMENTS].to_numpy(float), axis=0)])
    prefix = pd.DataFrame(upto, columns=_MOMENTS).assign(
        zone=zone, fit_id=0, block=range(CV_BLOCKS + 1), _zmy=centres[-1], **{f"_zm{i}": centres[i] for i in range(_P)})
    return _solve_zone(prefix, alphas)[FIT_NAMES]


# -------------------------------------------------------------------- jobs

def qualifying_rows(features: DataFrame, keep: bool = True) -> DataFrame:
    """Indexed complete rows of zones with at least MIN_TRAIN_ROWS of them.

    With ``keep`` the rows (one per zone and day) are checkpointed, since every
    model job reads them in several branches.
    """
    rows = indexed_complete_rows(features).filter(F.col("n") >= MIN_TRAIN_ROWS)
    return materialize(rows) if keep else rows


def zone_fit(rows: DataFrame, split: float = 0.8) -> DataFrame:
    """The per-zone ridge model on the first floor(split * n) rows (fit_id 0)."""
    specs = rows.groupBy("zone").agg(F.max("n").alias("n")).select(
        "zone", F.lit(0).alias("fit_id"), train_size(F.col("n"), split).alias("m"))
    return fit_ridge(prefix_moments(rows), specs)


def ridge_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of each zone's ridge model on the standardised scale, with the chosen alpha."""
    fits = zone_fit(qualifying_rows(daily_features(spark, root)))
    return coefficient_rows(fits).select("zone", "feature", "coefficient", "alpha")


def top_ridge_features(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The k inputs with the largest absolute standardised coefficient per zone."""
    coefs = ridge_per_zone(spark, root).filter(F.col("feature") != INTERCEPT)
    w = Window.partitionBy("zone").orderBy(F.desc(F.abs("coefficient")), F.asc("feature"))
    return (coefs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("zone", "rank", "feature", F.col("coefficient").alias("importance")))


def fold_fits(rows: DataFrame, n_splits: int = 5) -> tuple[DataFrame, DataFrame]:
    """Ridge fits of each expanding fold (fit_id = fold) and the fold specs."""
    s = n_splits
    t = F.floor(F.col("n") / (s + 1))
    specs = (rows.groupBy("zone").agg(F.max("n").alias("n"))
             .withColumn("fit_id", F.explode(F.sequence(F.lit(1), F.lit(s))))
             .withColumn("m", (F.col("n") - (s + 1 - F.col("fit_id")) * t).cast("int"))
             .withColumn("v_end", (F.col("n") - (s - F.col("fit_id")) * t).cast("int")))
    return fit_ridge(prefix_moments(rows), specs.select("zone", "fit_id", "m")), specs


def fold_errors(rows: DataFrame, fits: DataFrame, specs: DataFrame) -> DataFrame:
    """Validation RMSE of each fold's fit on its validation rows."""
    val = (rows.join(specs.select("zone", "fit_id", "m", "v_end"), "zone")
           .filter((F.col("row_index") >= F.col("m")) & (F.col("row_index") < F.col("v_end"))))
    pred = predict(val, fits.drop("alpha"), ["zone", "fit_id"])
    e = F.col("predicted") - F.col(TARGET_COLUMN)
    return pred.groupBy("zone", "fit_id").agg(F.sqrt(F.avg(e * e)).alias("rmse"))


def summarise_folds(errors: DataFrame) -> DataFrame:
    return (errors.groupBy("zone")
            .agg(F.round(F.avg("rmse"), 4).alias("cv_rmse_mcm"), F.round(F.stddev_pop("rmse"), 4).alias("cv_rmse_std"),
                 F.sort_array(F.collect_list(F.struct("fit_id", "rmse"))).alias("_f"))
            .select("zone", "cv_rmse_mcm", "cv_rmse_std", F.col("_f.rmse").alias("fold_rmse")))


def cv_rmse_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold expanding-window backtest of the ridge model per zone."""
    rows = qualifying_rows(daily_features(spark, root))
    fits, specs = fold_fits(rows)
    return summarise_folds(fold_errors(rows, fits, specs))


def weekly_backtest(rows: DataFrame) -> DataFrame:
    """Refit on all rows up to every Sunday cut-off and predict the next seven days.

    Each row is predicted from exactly one cut-off, the Sunday before it, so the
    rows join their fit on (zone, cutoff) with no range join.  The train size of a
    cut-off is the smallest row index among the rows it predicts.
    """
    cut = F.date_sub(F.col("gas_date"), F.weekday("gas_date") + 1)
    tagged = rows.withColumn("cutoff", cut).withColumn("fit_id", F.unix_date("cutoff").cast("long"))
    specs = (tagged.groupBy("zone", "fit_id").agg(F.min("row_index").alias("m"))
             .filter(F.col("m") >= MIN_TRAIN_ROWS))
    fits = fit_ridge(prefix_moments(rows), specs)
    pred = predict(tagged, fits.drop("alpha"), ["zone", "fit_id"])
    return pred.select("zone", "cutoff", "gas_date",
                       F.date_diff("gas_date", "cutoff").cast("int").alias("lead_days"),
                       F.col(TARGET_COLUMN).alias("actual"), "predicted",
                       (F.col("predicted") - F.col(TARGET_COLUMN)).alias("error"))


def weekly_backtest_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge refitted every Sunday per zone on all rows so far, predicting the next seven days."""
    return weekly_backtest(materialize(indexed_complete_rows(daily_features(spark, root))))
