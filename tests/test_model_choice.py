"""Search spaces and error measures that callers bring along."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from zonecast.plans import heating, imbalance, training
from zonecast.plans.calendar_model import CALENDAR_MEAN
from zonecast.plans.demand_models import fit_models
from zonecast.plans.features import daily_features
from zonecast.plans.ridge import qualifying_rows
from zonecast.plans.search import search, tuned_models


@pytest.fixture(scope="module")
def rows(spark):
    return qualifying_rows(daily_features(spark, data_dir()))


def line(t: pd.Series, y: pd.Series, base: float):
    x = np.maximum(0, base - t)
    slope, intercept = np.polyfit(x, y, 1) if x.max() > x.min() else (0.0, y.mean())
    return slope, intercept


def rmse(t, y, base, slope, intercept):
    return np.sqrt(np.mean((intercept + slope * np.maximum(0, base - t) - y) ** 2))


def test_heating_threshold_equals_a_plain_search(spark, rows):
    got = heating.tune_heating_threshold(spark, data_dir()).toPandas().set_index("zone")
    frames = rows.toPandas().sort_values("gas_date")
    assert set(got.index) == set(frames["zone"])
    for zone, own in frames.groupby("zone"):
        t, y = own["avg_t2m"].reset_index(drop=True), own["demand_mcm"].reset_index(drop=True)
        n = len(own) * 4 // 5
        size = n // 6
        means = {}
        for base in np.arange(12, 18.5, 0.5):
            folds = [(n - k * size, n - (k - 1) * size) for k in range(5, 0, -1)]
            means[base] = np.mean([rmse(t[a:b], y[a:b], base, *line(t[:a], y[:a], base)) for a, b in folds])
        best = min(means, key=lambda base: (float(f"{means[base]:.8e}"), base))
        found = got.loc[zone]
        assert found["base_c"] == best and found["cv_rmse_mcm"] == pytest.approx(means[best], rel=1e-9)
        assert (found["train_rows"], found["test_rows"]) == (n, len(own) - n)
        assert found["rmse_mcm"] == pytest.approx(rmse(t[n:], y[n:], best, *line(t[:n], y[:n], best)), rel=1e-8)
        assert found["default_rmse_mcm"] == pytest.approx(rmse(t[n:], y[n:], 15.5, *line(t[:n], y[:n], 15.5)), rel=1e-8)


def test_test_rows_never_influence_the_choice(rows):
    changed = rows.withColumn("demand_mcm", F.when(F.col("row_index") >= F.floor(F.col("n") * 0.8), 1e6).otherwise(F.col("demand_mcm")))
    a, b = (search(heating.DEGREE_DAY, r).orderBy("zone", "trial").toPandas() for r in (rows, changed))
    assert a["cv_rmse_mcm"].tolist() == pytest.approx(b["cv_rmse_mcm"].tolist()) and a["is_best"].equals(b["is_best"])


def test_pruned_trials_are_the_worse_ones(rows):
    full, pruned = (search(heating.DEGREE_DAY, rows, prune=p).toPandas() for p in (False, True))
    assert 0 < len(pruned) < len(full) == full["zone"].nunique() * 13
    kept = pruned.merge(full, on=["zone", "trial"])
    assert np.allclose(kept["cv_rmse_mcm_x"], kept["cv_rmse_mcm_y"])
    assert (pruned.groupby("zone")["is_best"].sum() == 1).all()


def test_models_without_a_search_space_are_not_tuned(rows):
    same, tuned = tuned_models([CALENDAR_MEAN, heating.DEGREE_DAY], rows)
    assert same is CALENDAR_MEAN and tuned is not heating.DEGREE_DAY and tuned.name == "degree_day"


def test_measures_of_a_small_example(spark):
    pairs = spark.createDataFrame([("Z", "m", 0, "test", 10.0, 8.0), ("Z", "m", 0, "test", 10.0, 14.0)],
                                  "zone string, model string, fit_id int, role string, actual double, predicted double")
    found = training.measure(pairs, imbalance.MEASURES).first()
    assert found["imbalance_mcm"] == pytest.approx(1.1) and found["worst_mcm"] == 4.0
    assert found["train_imbalance_mcm"] is None and found["test_rows"] == 2


def test_own_measures_equal_pandas_and_stand_beside_each_other(spark, rows):
    def bias(actual, predicted):
        return F.avg(predicted - actual)

    got = imbalance.train_with_own_metrics(spark, data_dir()).toPandas().set_index(["zone", "model"]).sort_index()
    more = imbalance.train_with_own_metrics(spark, data_dir(), measures={**imbalance.MEASURES, "bias": bias}).toPandas()
    more = more.set_index(["zone", "model"]).sort_index()
    assert {"bias", "train_bias", "cv_bias"} == set(more.columns) - set(got.columns)
    assert np.allclose(got.astype(float), more[got.columns].astype(float))
    fits = fit_models(rows, ["linear", CALENDAR_MEAN]).filter("role <> 'model'").toPandas()
    missing = fits["actual"] - fits["predicted"]
    fits["cost"] = np.where(missing > 0, 0.9 * missing, -0.1 * missing)
    folds = fits.groupby(["zone", "model", "role", "fit_id"])["cost"].mean().groupby(["zone", "model", "role"]).mean().unstack()
    for column, role in (("imbalance_mcm", "test"), ("train_imbalance_mcm", "train"), ("cv_imbalance_mcm", "validate")):
        assert np.allclose(got[column], folds.loc[got.index, role])
    assert (got.sort_values(["zone", "imbalance_mcm"]).groupby("zone")["rank"].apply(list).map(lambda r: r == [1, 2])).all()
