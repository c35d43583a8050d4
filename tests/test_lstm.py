"""The NumPy LSTM kernel: a hand-computed value, finite differences, mask determinism."""

from __future__ import annotations

import tracemalloc

import numpy as np

from cohortlens.model import lstm
from cohortlens.model.scoring import without_each_input


def test_single_unit_value():
    p = {
        "lstm.weight_ih_l0": np.full((4, 1), 0.5),
        "lstm.weight_hh_l0": np.full((4, 1), 0.5),
        "lstm.bias_ih_l0": np.zeros(4),
        "lstm.bias_hh_l0": np.zeros(4),
        "fc.weight": np.ones((1, 1)),
        "fc.bias": np.zeros(1),
    }
    y, _ = lstm.forward(p, np.ones((1, 1, 1)))
    assert abs(y[0] - 0.174270) < 1e-6


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    params = lstm.init_params(3, 4, 2, seed=7)
    x = rng.normal(size=(5, 3, 3))
    y = rng.normal(size=5)
    keys = np.arange(5, dtype=np.int64)
    keep = [lstm.dropout_keep(keys, 0, 1, 0, 3, 4, 0.2)]
    _, grads = lstm.sse_and_grad(params, x, y, keep, 0.2)
    for name, value in params.items():
        flat = value.ravel()
        for j in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[j]
            flat[j] = old + 1e-6
            up, _ = lstm.sse_and_grad(params, x, y, keep, 0.2)
            flat[j] = old - 1e-6
            down, _ = lstm.sse_and_grad(params, x, y, keep, 0.2)
            flat[j] = old
            numeric = (up - down) / 2e-6
            assert abs(numeric - grads[name].ravel()[j]) < 1e-5 * max(1.0, abs(numeric)), name


def test_dropout_masks_depend_only_on_keys():
    keys = np.array([11, 22, 33], dtype=np.int64)
    full = lstm.dropout_keep(keys, 0, 5, 0, 3, 64, 0.2)
    part = lstm.dropout_keep(keys[1:], 0, 5, 0, 3, 64, 0.2)
    assert (full[1:] == part).all()
    assert 0.7 < full.mean() < 0.9
    other_epoch = lstm.dropout_keep(keys, 0, 6, 0, 3, 64, 0.2)
    assert (other_epoch != full).any()


def test_predictions_of_a_large_batch_take_little_memory():
    params = lstm.init_params(13, 64, 2, 0)
    x = np.random.default_rng(2).normal(size=(3000, 1, 13))
    expected = lstm.forward(params, x)[0]
    tracemalloc.start()
    found = lstm.predict(params, x)
    altered = without_each_input(params, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found, expected, rtol=1e-12, atol=1e-14)
    assert np.allclose([v[0] for v in altered], expected, rtol=1e-12, atol=1e-14)
    assert peak < 40e6
