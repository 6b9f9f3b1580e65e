"""Ridge fits from moment sums against a direct NumPy fit on the rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from zonecast.functions.calendar import FEATURE_COLUMNS
from zonecast.plans import ridge
from zonecast.plans.features import daily_features

ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]


def _fit(x, y, alpha):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ beta, beta


def _r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    return 1 - ((y - p) ** 2).sum() / sst


def brute_ridge(x_raw, y):
    """Standardise with these rows, choose alpha by 5 contiguous blocks, refit on all rows."""
    mu, sd = x_raw.mean(0), x_raw.std(0)
    sd[sd == 0] = 1.0
    z = (x_raw - mu) / sd
    m = len(y)
    sizes = [m // 5 + (1 if i < m % 5 else 0) for i in range(5)]
    edges = np.cumsum([0] + sizes)
    scores = []
    for a in ALPHAS:
        r2s = []
        for b in range(5):
            hold = np.zeros(m, bool)
            hold[edges[b]:edges[b + 1]] = True
            b0, beta = _fit(z[~hold], y[~hold], a)
            r2s.append(_r2(y[hold], b0 + z[hold] @ beta))
        scores.append(np.mean(r2s))
    alpha = ALPHAS[int(np.argmax(scores))]
    b0, beta = _fit(z, y, alpha)
    return alpha, b0, beta, mu, sd


@pytest.fixture(scope="module")
def complete(spark):
    f = daily_features(spark, data_dir()).toPandas()
    f = f.dropna(subset=[*FEATURE_COLUMNS, "demand_mcm"]).sort_values(["zone", "gas_date"])
    return {z: g.reset_index(drop=True) for z, g in f.groupby("zone") if len(g) >= 60}


def test_ridge_per_zone_matches_direct_fit(spark, complete):
    got = ridge.ridge_per_zone(spark, data_dir()).toPandas()
    assert set(got["zone"]) == set(complete)
    for zone, g in complete.items():
        n = len(g)
        tr = g.iloc[: int(np.floor(n * 0.8))]
        alpha, b0, beta, _, _ = brute_ridge(tr[FEATURE_COLUMNS].to_numpy(float), tr["demand_mcm"].to_numpy(float))
        rows = got[got["zone"] == zone].set_index("feature")
        assert rows["alpha"].iloc[0] == alpha
        assert rows.loc["(intercept)", "coefficient"] == pytest.approx(b0, rel=1e-8)
        for j, c in enumerate(FEATURE_COLUMNS):
            assert rows.loc[c, "coefficient"] == pytest.approx(beta[j], rel=1e-6, abs=1e-8)


def test_top_features_rank_by_absolute_coefficient(spark):
    top = ridge.top_ridge_features(spark, data_dir()).toPandas()
    coefs = ridge.ridge_per_zone(spark, data_dir()).toPandas()
    for zone, g in top.groupby("zone"):
        c = coefs[(coefs["zone"] == zone) & (coefs["feature"] != "(intercept)")].copy()
        c["a"] = -c["coefficient"].abs()
        expect = c.sort_values(["a", "feature"])["feature"].tolist()[:4]
        assert g.sort_values("rank")["feature"].tolist() == expect


def test_cv_rmse_matches_direct_folds(spark, complete):
    got = ridge.cv_rmse_ridge(spark, data_dir()).toPandas().set_index("zone")
    for zone, g in complete.items():
        n, t = len(g), len(g) // 6
        rmses = []
        for k in range(1, 6):
            tr = g.iloc[: n - (6 - k) * t]
            va = g.iloc[n - (6 - k) * t: n - (5 - k) * t]
            _, b0, beta, mu, sd = brute_ridge(tr[FEATURE_COLUMNS].to_numpy(float), tr["demand_mcm"].to_numpy(float))
            p = b0 + ((va[FEATURE_COLUMNS].to_numpy(float) - mu) / sd) @ beta
            rmses.append(float(np.sqrt(np.mean((p - va["demand_mcm"].to_numpy()) ** 2))))
        assert got.loc[zone, "fold_rmse"] == pytest.approx(rmses, rel=1e-6)
        assert got.loc[zone, "cv_rmse_mcm"] == pytest.approx(round(np.mean(rmses), 4), abs=1e-4)
        assert got.loc[zone, "cv_rmse_std"] == pytest.approx(round(np.std(rmses), 4), abs=1e-4)


def test_weekly_backtest_matches_direct_refits(spark, complete):
    got = ridge.weekly_backtest_ridge(spark, data_dir()).toPandas()
    zone = sorted(complete)[0]
    g = complete[zone]
    mine = got[got["zone"] == zone]
    dates = pd.to_datetime(g["gas_date"]).dt.date
    for cutoff in sorted(set(mine["cutoff"]))[:: max(1, len(set(mine["cutoff"])) // 4)]:
        assert cutoff.weekday() == 6
        tr = g[dates <= cutoff]
        assert len(tr) >= 60
        te = g[(dates > cutoff) & (dates <= cutoff + dt.timedelta(days=7))]
        _, b0, beta, mu, sd = brute_ridge(tr[FEATURE_COLUMNS].to_numpy(float), tr["demand_mcm"].to_numpy(float))
        p = b0 + ((te[FEATURE_COLUMNS].to_numpy(float) - mu) / sd) @ beta
        sub = mine[mine["cutoff"] == cutoff].sort_values("gas_date")
        assert sub["predicted"].to_numpy() == pytest.approx(p, rel=1e-6)
        assert (sub["lead_days"] == [(d - cutoff).days for d in sub["gas_date"]]).all()
    # every Sunday with at least 60 rows on or before it, and a row after it, is a cut-off
    sundays = {d - dt.timedelta(days=(d.weekday() + 1)) for d in dates}
    expected = {c for c in sundays if (dates <= c).sum() >= 60}
    assert set(mine["cutoff"]) == expected
