"""The two-layer recurrent cell in NumPy: forward pass, backpropagation, Adam.

This is the per-batch helper that Spark tasks call on Arrow batches of
windows; Spark does the partitioning. Tensors follow the common layout of a
stacked LSTM with a linear head on the last step:

``lstm.weight_ih_l{k} [4H, in]``, ``lstm.weight_hh_l{k} [4H, H]``,
``lstm.bias_ih_l{k} [4H]``, ``lstm.bias_hh_l{k} [4H]`` for layers 0 and 1,
``fc.weight [1, H]`` and ``fc.bias [1]``. Gates are stacked in the order
input, forget, cell, output. State starts at zero for every window.
"""

from __future__ import annotations

import numpy as np

# The ten tensor names of a two-layer network with a linear head, in storage order.
TENSOR_NAMES = (
    "lstm.weight_ih_l0",
    "lstm.weight_hh_l0",
    "lstm.bias_ih_l0",
    "lstm.bias_hh_l0",
    "lstm.weight_ih_l1",
    "lstm.weight_hh_l1",
    "lstm.bias_ih_l1",
    "lstm.bias_hh_l1",
    "fc.weight",
    "fc.bias",
)


def tensor_shapes(hidden: int, inputs: int = 1) -> dict[str, tuple[int, ...]]:
    g = 4 * hidden
    return {
        "lstm.weight_ih_l0": (g, inputs),
        "lstm.weight_hh_l0": (g, hidden),
        "lstm.bias_ih_l0": (g,),
        "lstm.bias_hh_l0": (g,),
        "lstm.weight_ih_l1": (g, hidden),
        "lstm.weight_hh_l1": (g, hidden),
        "lstm.bias_ih_l1": (g,),
        "lstm.bias_hh_l1": (g,),
        "fc.weight": (1, hidden),
        "fc.bias": (1,),
    }


def hidden_size(params: dict[str, np.ndarray]) -> int:
    return int(params["lstm.weight_hh_l0"].shape[1])


def init_params(hidden: int, seed: int = 42, inputs: int = 1) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) initialisation of every tensor."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(hidden)
    return {
        name: rng.uniform(-bound, bound, size=shape)
        for name, shape in tensor_shapes(hidden, inputs).items()
    }


def _stacked(params: dict[str, np.ndarray], layer: int) -> np.ndarray:
    """Recurrent weights, input weights and summed biases of a layer side by side, gates ordered output, input, forget, cell."""
    bias = params[f"lstm.bias_ih_l{layer}"] + params[f"lstm.bias_hh_l{layer}"]
    both = np.hstack([params[f"lstm.weight_hh_l{layer}"], params[f"lstm.weight_ih_l{layer}"], bias[:, None]])
    return np.roll(both, len(both) // 4, axis=0)


def _halved(stacked: np.ndarray) -> np.ndarray:
    """The sigmoid gates' rows times 1/2: as ``sigmoid(x) = (tanh(x / 2) + 1) / 2``, one tanh then serves all gates."""
    scaled = stacked.copy()
    scaled[: len(scaled) // 4 * 3] *= 0.5
    return scaled


class Room:
    """Arrays that are taken again for each mini-batch: fresh memory of this size costs as much time as the sums."""

    def __init__(self):
        self.held: dict[tuple, np.ndarray] = {}

    def take(self, name: str, shape: tuple[int, ...], dtype) -> np.ndarray:
        key = (name, shape, np.dtype(dtype))
        if key not in self.held:
            self.held[key] = np.empty(shape, dtype)
        return self.held[key]

    def moved(self, name: str, a: np.ndarray) -> np.ndarray:
        """``a`` (``[L, n, B]``) as a matrix of ``n`` rows."""
        out = self.take(name, (a.shape[1], a.shape[0], a.shape[2]), a.dtype)
        out[...] = a.transpose(1, 0, 2)
        return out.reshape(a.shape[1], -1)


def _run_layer(stacked: np.ndarray, x: np.ndarray, room: Room, name: str):
    """Run a layer over ``x`` (``[L, in, B]``), keeping what :func:`_layer_gradients` needs.

    Windows lie along the last axis, so that every gate is one stretch of memory.
    """
    steps, n_in, batch = x.shape
    hid = len(stacked) // 4
    weights = _halved(stacked)
    fed = room.take(f"{name} fed", (steps + 1, hid + n_in + 1, batch), x.dtype)  # previous output, input and 1 for each step
    fed[0, :hid] = 0.0
    fed[:-1, hid:-1] = x
    fed[:, -1] = 1.0
    gates = room.take(f"{name} gates", (steps, 4, hid, batch), x.dtype)
    cells = room.take(f"{name} cells", (steps + 1, hid, batch), x.dtype)
    cells[0] = 0.0
    bent = room.take(f"{name} bent", (steps, hid, batch), x.dtype)
    for t in range(steps):
        g, c = gates[t], cells[t + 1]
        np.matmul(weights, fed[t], out=g.reshape(4 * hid, batch))
        np.tanh(g, out=g)
        g[:3] += 1.0
        g[:3] *= 0.5
        np.multiply(g[2], cells[t], out=c)
        c += g[1] * g[3]
        np.tanh(c, out=bent[t])
        np.multiply(g[0], bent[t], out=fed[t + 1, :hid])
    return fed, gates, cells, bent


def _layer_gradients(stacked: np.ndarray, run, grad_out: np.ndarray, room: Room):
    """Gradients for the stacked weights and for the gates, given those for the outputs (``[L, H, B]``) of :func:`_run_layer`."""
    fed, gates, cells, bent = run
    steps, _, hid, batch = gates.shape
    o, i, f, u = (gates[:, k] for k in range(4))
    grads = room.take("grads", gates.shape, gates.dtype)
    slope = np.subtract(1.0, gates[:, :3], out=room.take("slope", (steps, 3, hid, batch), gates.dtype))
    slope *= gates[:, :3]
    np.multiply(bent, slope[:, 0], out=grads[:, 0])
    np.multiply(u, slope[:, 1], out=grads[:, 1])
    np.multiply(cells[:-1], slope[:, 2], out=grads[:, 2])
    np.multiply(u, u, out=grads[:, 3])
    np.subtract(1.0, grads[:, 3], out=grads[:, 3])
    grads[:, 3] *= i
    to_cell = np.multiply(bent, bent, out=room.take("to cell", bent.shape, gates.dtype))
    np.subtract(1.0, to_cell, out=to_cell)
    to_cell *= o
    back = stacked[:, :hid].T.copy()
    dc = np.zeros((hid, batch), gates.dtype)
    dh = grad_out[-1]
    for t in range(steps - 1, -1, -1):
        dc += dh * to_cell[t]
        grads[t, 0] *= dh
        grads[t, 1:] *= dc
        if t:
            dc *= f[t]
            dh = back @ grads[t].reshape(4 * hid, batch)
            dh += grad_out[t - 1]
    grads = grads.reshape(steps, 4 * hid, batch)
    return room.moved("by gate", grads) @ room.moved("by input", fed[:-1]).T, grads


def forward(params: dict[str, np.ndarray], z: np.ndarray, keep: bool = False, masks=None, room: Room | None = None):
    """Scaled forecast for each window of ``z`` (shape ``[B, L]``), oldest step first, in the precision of the weights.

    With ``keep`` all that backpropagation needs is returned too; it holds until ``room`` is used again.
    ``masks`` holds dropout masks ``(between_layers [H, B], before_head [H, B])``.
    This pass holds every step in memory; :func:`predict` is for many windows.
    """
    hid = hidden_size(params)
    weights = _stacked(params, 0), _stacked(params, 1)
    x = np.asarray(z, dtype=weights[0].dtype).T[:, None, :]
    room = room or Room()
    first = _run_layer(weights[0], x, room, "lower")
    between = first[0][1:, :hid]
    if masks is not None:
        between = np.multiply(between, masks[0], out=room.take("between", between.shape, between.dtype))
    second = _run_layer(weights[1], between, room, "upper")
    top = second[0][-1, :hid]
    top = top if masks is None else top * masks[1]
    out = (params["fc.weight"] @ top)[0] + params["fc.bias"]
    return (out, (weights, first, second, top, room)) if keep else out


def backward(params, cache, grad_out: np.ndarray, masks=None) -> dict[str, np.ndarray]:
    """Gradients of ``sum(grad_out * forward(z))`` with respect to every tensor."""
    weights, first, second, top, room = cache
    hid = hidden_size(params)
    grad_out = grad_out.astype(top.dtype, copy=False)
    grads = {"fc.weight": (top @ grad_out)[None, :], "fc.bias": grad_out.sum(keepdims=True)}
    outputs = room.take("outputs", second[3].shape, top.dtype)
    outputs[:-1] = 0.0
    outputs[-1] = params["fc.weight"].T * grad_out
    if masks is not None:
        outputs[-1] *= masks[1]
    upper, gates = _layer_gradients(weights[1], second, outputs, room)
    between = np.matmul(weights[1][:, hid:-1].T.copy(), gates, out=outputs)
    if masks is not None:
        between *= masks[0]
    lower, _ = _layer_gradients(weights[0], first, between, room)
    for layer, g in enumerate((lower, upper)):
        g = np.roll(g, -hid, axis=0)
        grads[f"lstm.weight_hh_l{layer}"], grads[f"lstm.weight_ih_l{layer}"] = g[:, :hid], g[:, hid:-1]
        grads[f"lstm.bias_ih_l{layer}"] = grads[f"lstm.bias_hh_l{layer}"] = g[:, -1]
    return grads


def dropout_masks(rng, batch: int, hid: int, rate: float):
    if rate <= 0:
        return None
    keep = 1.0 - rate
    return (
        (rng.random((hid, batch), dtype=np.float32) < keep) * np.float32(1.0 / keep),
        (rng.random((hid, batch), dtype=np.float32) < keep) * np.float32(1.0 / keep),
    )


class Adam:
    """Adam with the usual defaults (beta 0.9 / 0.999, eps 1e-8)."""

    def __init__(self, params, lr: float = 1e-4, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.t = 0

    def step(self, params, grads) -> None:
        self.t += 1
        c1 = 1 - self.b1**self.t
        c2 = 1 - self.b2**self.t
        for k in params:
            g = grads[k]
            m, v = self.m[k], self.v[k]
            m += (1 - self.b1) * (g - m)
            v += (1 - self.b2) * (g * g - v)
            size = np.sqrt(v * (1 / c2))
            size += self.eps
            params[k] -= (self.lr / c1) * m / size


def train_minibatches(params, z, y, lr, epochs, batch=32, dropout=0.2, seed=42, opt=None):
    """Shuffled mini-batch training on one partition, in the precision of the weights; returns (params, optimizer, mean loss)."""
    z, y = (np.asarray(a, dtype=params["fc.bias"].dtype) for a in (z, y))
    rng = np.random.default_rng(seed)
    opt = opt or Adam(params, lr)
    opt.lr = lr
    hid = hidden_size(params)
    losses, room = [], Room()
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for s in range(0, len(y), batch):
            idx = order[s : s + batch]
            masks = dropout_masks(rng, len(idx), hid, dropout)
            pred, cache = forward(params, z[idx], keep=True, masks=masks, room=room)
            err = pred - y[idx]
            losses.append(float(np.mean(err * err)))
            grads = backward(params, cache, 2.0 * err / len(idx), masks=masks)
            opt.step(params, grads)
    return params, opt, (float(np.mean(losses)) if losses else float("nan"))


#: Windows that advance together: their gates stay in the processor's cache.
BLOCK = 256


def top_outputs(params: dict[str, np.ndarray], z: np.ndarray) -> np.ndarray:
    """Last output of the second layer (the head's input, ``[B, H]``) for windows ``z``, in the precision of the weights."""
    hid = hidden_size(params)
    lower, upper = _halved(_stacked(params, 0)), _halved(_stacked(params, 1))
    # One column per window: newest input, first layer's output, 1, second layer's output. Each layer reads neighbouring rows.
    lower = np.hstack([lower[:, hid : hid + 1], lower[:, :hid], lower[:, -1:]])
    upper = np.hstack([upper[:, hid:], upper[:, :hid]])
    # Outputs are kept twice as large, (tanh + 1) * tanh(c), and their weights halved.
    lower[:, 1 : hid + 1] *= 0.5
    upper[:, :hid] *= 0.5
    upper[:, hid + 1 :] *= 0.5
    z = np.asarray(z, dtype=lower.dtype)
    out = np.empty((len(z), hid), lower.dtype)
    for start in range(0, len(z), BLOCK):
        x = z[start : start + BLOCK].T
        steps, batch = x.shape
        fed = np.zeros((2 * hid + 2, batch), lower.dtype)
        fed[hid + 1] = 1.0
        cells = np.zeros((2, hid, batch), lower.dtype)
        g = np.empty((4, hid, batch), lower.dtype)
        layers = (
            (lower, fed[: hid + 2], cells[0], fed[1 : hid + 1]),
            (upper, fed[1:], cells[1], fed[hid + 2 :]),
        )
        for t in range(steps):
            fed[0] = x[t]
            for weights, inputs, c, h in layers:
                np.matmul(weights, inputs, out=g.reshape(4 * hid, batch))
                np.tanh(g, out=g)
                g[:3] += 1.0
                c *= g[2]
                g[1] *= g[3]
                c += g[1]
                c *= 0.5
                np.tanh(c, out=h)
                h *= g[0]
        out[start : start + BLOCK] = fed[hid + 2 :].T
    out *= 0.5
    return out


def predict(params: dict[str, np.ndarray], z: np.ndarray) -> np.ndarray:
    """Inference-only forward pass: the same result as :func:`forward`, in blocks of bounded size."""
    return (top_outputs(params, z) @ params["fc.weight"].T + params["fc.bias"])[:, 0]
