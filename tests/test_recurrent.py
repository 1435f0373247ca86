"""The recurrent network: forward pass against a scalar loop, gradients, and the scoring UDF."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np

from gridcast.functions import recurrent
from gridcast.operators import models


def scalar_forward(p, window):
    """The same network written one unit at a time with math functions, as an independent check."""
    hid = p["lstm.weight_hh_l0"].shape[1]

    def sig(x):
        return 1.0 / (1.0 + math.exp(-x))

    def cell(inp, h, c, layer):
        w_ih, w_hh = p[f"lstm.weight_ih_l{layer}"], p[f"lstm.weight_hh_l{layer}"]
        b = p[f"lstm.bias_ih_l{layer}"] + p[f"lstm.bias_hh_l{layer}"]
        g = [b[k] + sum(w_ih[k, j] * inp[j] for j in range(len(inp))) + sum(w_hh[k, j] * h[j] for j in range(hid))
             for k in range(4 * hid)]
        c2 = [sig(g[hid + u]) * c[u] + sig(g[u]) * math.tanh(g[2 * hid + u]) for u in range(hid)]
        h2 = [sig(g[3 * hid + u]) * math.tanh(c2[u]) for u in range(hid)]
        return h2, c2

    h0 = c0 = h1 = c1 = [0.0] * hid
    for x in window:
        h0, c0 = cell([x], h0, c0, 0)
        h1, c1 = cell(h0, h1, c1, 1)
    return sum(p["fc.weight"][0, u] * h1[u] for u in range(hid)) + p["fc.bias"][0]


def test_forward_matches_scalar_loop():
    p = recurrent.init_params(4, seed=3)
    z = np.random.default_rng(0).random((5, 24))
    fast = recurrent.forward(p, z)
    for i in range(5):
        assert math.isclose(fast[i], scalar_forward(p, z[i]), rel_tol=1e-10, abs_tol=1e-12)


def test_gradients_match_finite_differences():
    p = recurrent.init_params(3, seed=5)
    rng = np.random.default_rng(1)
    z = rng.random((4, 6))
    y = rng.random(4)

    def loss(params):
        e = recurrent.forward(params, z) - y
        return float(np.mean(e * e))

    pred, cache = recurrent.forward(p, z, keep=True)
    grads = recurrent.backward(p, cache, 2.0 * (pred - y) / len(y))
    eps = 1e-6
    for name in recurrent.TENSOR_NAMES:
        idx = tuple(rng.integers(0, s) for s in p[name].shape)
        q = {k: v.copy() for k, v in p.items()}
        q[name][idx] += eps
        up = loss(q)
        q[name][idx] -= 2 * eps
        down = loss(q)
        assert math.isclose(grads[name][idx], (up - down) / (2 * eps), rel_tol=1e-4, abs_tol=1e-8), name


def test_default_shape_has_31051_parameters():
    assert sum(int(np.prod(s)) for s in recurrent.tensor_shapes(50).values()) == 31051


def test_scoring_udf_unscales(spark):
    p = recurrent.init_params(4, seed=9)
    rows = [("s", [float(i) for i in range(24)], 0.0, 23.0, "v")]
    df = spark.createDataFrame(rows, "series_id string, features array<double>, lo double, hi double, model_version string")
    got = models.score_windows(spark, df, {"v": p}).first()["yhat"]
    z = np.arange(24, dtype=float)[None, :] / 23.0
    assert math.isclose(got, recurrent.forward(p, z)[0] * 23.0, rel_tol=1e-12)
    summary = models.weights_summary(spark.createDataFrame(models.weight_rows("v", p), models.WEIGHTS_SCHEMA)).first()
    assert summary["consistent"] and summary["hidden_size"] == 4 and summary["n_params"] == sum(a.size for a in p.values())


def test_inference_path_equals_forward():
    p = recurrent.init_params(7, seed=11)
    z = np.random.default_rng(2).normal(size=(50, 24))
    assert np.allclose(recurrent.predict(p, z), recurrent.forward(p, z), rtol=1e-12, atol=1e-14)


def test_training_stays_in_single_precision():
    p = {k: v.astype(np.float32) for k, v in recurrent.init_params(5, seed=8).items()}
    rng = np.random.default_rng(3)
    z, y = rng.random((70, 24)), rng.random(70)
    double = recurrent.forward({k: v.astype(np.float64) for k, v in p.items()}, z)
    single = recurrent.forward(p, z)
    assert single.dtype == np.float32 and np.allclose(single, double, rtol=1e-4, atol=1e-6)
    trained, opt, loss = recurrent.train_minibatches({k: v.copy() for k, v in p.items()}, z, y, 1e-3, 5)
    assert {a.dtype for d in (trained, opt.m, opt.v) for a in d.values()} == {np.dtype(np.float32)}
    assert np.mean((recurrent.predict(trained, z) - y) ** 2) < np.mean((single - y) ** 2) and np.isfinite(loss)


def test_gradients_do_not_depend_on_reused_memory():
    p = recurrent.init_params(4, seed=2)
    rng = np.random.default_rng(4)
    room = recurrent.Room()
    for _ in range(2):
        z, g, masks = rng.random((6, 24)), rng.random(6), recurrent.dropout_masks(rng, 6, 4, 0.2)
        fresh = recurrent.backward(p, recurrent.forward(p, z, keep=True, masks=masks)[1], g, masks)
        again = recurrent.backward(p, recurrent.forward(p, z, keep=True, masks=masks, room=room)[1], g, masks)
        assert all(np.array_equal(fresh[k], again[k]) for k in recurrent.TENSOR_NAMES)


def test_scoring_holds_the_gates_of_one_block_only():
    p = recurrent.init_params(20, seed=6)
    z = np.random.default_rng(5).random((20_000, 24))
    tracemalloc.start()
    recurrent.predict(p, z)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * len(z) * 20 * 8
