"""Tuning draws and pruning, and the recurrent model kernel."""

from __future__ import annotations

import numpy as np
import pytest

from zonecast.models import recurrent
from zonecast.models.recurrent import LSTMRegressor, fit_lstm


@pytest.fixture()
def zone_days():
    """Inputs and demand of 120 days, made up for the tests."""
    rng = np.random.default_rng(5)
    x = rng.random((120, 6))
    return x, 300 * x[:, 0] + 40 * rng.random(120)


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = LSTMRegressor.init(3, 5, 2, rng, dtype=np.float64)
    x, y = rng.standard_normal((4, 6, 3)), rng.standard_normal(4)
    _, grads, _ = net.loss_and_grads(x, y, 0.0, rng)
    for li, w in enumerate(net.weights):
        idx = tuple(rng.integers(0, s) for s in w.shape)
        w[idx] += 1e-6
        up = np.mean((net.forward(x)[0] - y) ** 2)
        w[idx] -= 2e-6
        down = np.mean((net.forward(x)[0] - y) ** 2)
        w[idx] += 1e-6
        assert grads[li][idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-8)


def test_lstm_gradients_of_parts_add_up(monkeypatch):
    net = LSTMRegressor.init(3, 5, 2, np.random.default_rng(0), dtype=np.float64)
    x, y = np.random.default_rng(1).standard_normal((10, 6, 3)), np.arange(10.0)
    whole = net.loss_and_grads(x, y, 0.2, np.random.default_rng(2))
    monkeypatch.setattr(recurrent, "SEQUENCES_AT_ONCE", 4)
    parts = net.loss_and_grads(x, y, 0.2, np.random.default_rng(2))   # the same dropout
    assert parts[0] == pytest.approx(whole[0])
    for a, b in zip([*whole[1], *whole[2]], [*parts[1], *parts[2]]):
        np.testing.assert_allclose(a, b, atol=1e-12)


def test_lstm_epochs_use_the_same_memory(monkeypatch):
    monkeypatch.setattr(recurrent, "SEQUENCES_AT_ONCE", 4)
    net = LSTMRegressor.init(3, 5, 2, np.random.default_rng(0), dtype=np.float64)
    x, y = np.random.default_rng(1).standard_normal((10, 6, 3)), np.arange(10.0)
    first = net.loss_and_grads(x, y, 0.2, np.random.default_rng(2))
    held = {use: id(array) for use, array in net.room.items()}
    net.loss_and_grads(x[::-1] * 3, y, 0.2, np.random.default_rng(3))
    again = net.loss_and_grads(x, y, 0.2, np.random.default_rng(2))   # nothing is left over from other sequences
    assert held and held == {use: id(array) for use, array in net.room.items()}
    assert again[0] == first[0]
    for a, b in zip([*first[1], *first[2]], [*again[1], *again[2]]):
        np.testing.assert_array_equal(a, b)


def test_lstm_steps_write_their_products_to_the_same_memory(monkeypatch):
    net = LSTMRegressor.init(3, 5, 2, np.random.default_rng(0))
    product, places = np.matmul, set()

    def noted(a, b, out):
        places.add(out.ctypes.data)
        return product(a, b, out=out)

    monkeypatch.setattr(np, "matmul", noted)
    net.forward(np.random.default_rng(1).standard_normal((10, 6, 3)))
    assert len(places) == 1


def test_lstm_learns_a_sequence_signal_and_round_trips():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 14, 6)).astype(np.float32)
    y = x[:, -3:, 0].mean(axis=1)
    net, hist = fit_lstm(x[:240], y[:240], hidden=16, layers=1, epochs=60, lr=1e-2)
    pred = net.predict(x[240:])
    assert np.sqrt(np.mean((pred - y[240:]) ** 2)) < np.std(y[240:])
    assert hist[-1] < hist[0]
    assert np.allclose(LSTMRegressor.from_json(net.to_json()).predict(x[240:]), pred, atol=1e-5)


def test_lstm_predictions_cover_train_test_and_folds(spark):
    import datetime as dt
    from zonecast.plans.sequence_model import fit_sequence_models
    rng = np.random.default_rng(4)
    n = 90
    x = rng.random((n, 6))
    rows = spark.createDataFrame(
        [("Z", dt.date(2020, 1, 1) + dt.timedelta(days=i), i, n, *map(float, x[i]), float(100 * x[i, 0]))
         for i in range(n)],
        "zone string, gas_date date, row_index int, n int, hdd double, avg_wind_ms double, linepack double, "
        "day_of_week double, is_weekend double, month double, demand_mcm double")
    pred = fit_sequence_models(rows, params={"epochs": 3, "hidden": 8}).filter("role <> 'model'").toPandas()
    final = pred[pred.fit_id == 0]
    assert len(final) == n - 14 and set(final.role) == {"train", "test"}
    assert (final[final.role == "test"].gas_date.min() > final[final.role == "train"].gas_date.max())
    folds = pred[pred.fit_id > 0]
    assert sorted(folds.groupby("fit_id").size().tolist()) == [15] * 5
    assert pred.predicted.notna().all()
