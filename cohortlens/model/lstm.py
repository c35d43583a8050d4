"""NumPy kernel of a stacked LSTM with a linear head: forward, backward, Adam.

The kernel runs inside Spark tasks on one Arrow batch of sequences at a time; the
training loop sums per-partition gradients (``model.training``). Gate layout and
parameter names follow the common convention: gate blocks of ``hidden`` rows in the
order input, forget, cell, output; ``lstm.weight_ih_l{k}``, ``lstm.weight_hh_l{k}``,
``lstm.bias_ih_l{k}``, ``lstm.bias_hh_l{k}``, ``fc.weight``, ``fc.bias``.

Dropout between layers uses masks derived from (seed, epoch, sequence key, step, unit)
by a counter-based hash, so the masks do not depend on how sequences are partitioned.

Hochreiter and Schmidhuber (1997); forget gate of Gers, Schmidhuber and Cummins (2000);
Adam of Kingma and Ba (2015).
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def param_shapes(n_inputs: int, hidden: int, layers: int) -> list[tuple[str, tuple[int, ...]]]:
    """Names and shapes of all parameters, in storage order."""
    out = []
    for k in range(layers):
        d = n_inputs if k == 0 else hidden
        out += [
            (f"lstm.weight_ih_l{k}", (4 * hidden, d)),
            (f"lstm.weight_hh_l{k}", (4 * hidden, hidden)),
            (f"lstm.bias_ih_l{k}", (4 * hidden,)),
            (f"lstm.bias_hh_l{k}", (4 * hidden,)),
        ]
    out += [("fc.weight", (1, hidden)), ("fc.bias", (1,))]
    return out


def init_params(n_inputs: int, hidden: int, layers: int, seed: int) -> Params:
    """Uniform(-1/sqrt(hidden), 1/sqrt(hidden)) for every parameter, from ``seed``."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(hidden)
    return {n: rng.uniform(-bound, bound, size=s) for n, s in param_shapes(n_inputs, hidden, layers)}


def n_layers(params: Params) -> int:
    return sum(1 for n in params if n.startswith("lstm.weight_ih_l"))


def flatten(params: Params, order: list[str]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in order])


def unflatten(vec: np.ndarray, shapes: list[tuple[str, tuple[int, ...]]]) -> Params:
    out, i = {}, 0
    for n, s in shapes:
        size = int(np.prod(s))
        out[n] = vec[i : i + size].reshape(s)
        i += size
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, computed in place: ``exp`` is several times faster than ``tanh``."""
    np.negative(x, out=x)
    with np.errstate(over="ignore"):  # exp may reach infinity, whose inverse is the right 0
        np.exp(x, out=x)
    x += 1.0
    return np.divide(1.0, x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    y = _sigmoid(2.0 * x)
    y *= 2.0
    y -= 1.0
    return y


_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of 64-bit counters."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * _M1
        x = x ^ (x >> np.uint64(27))
        x = x * _M2
        x = x ^ (x >> np.uint64(31))
    return x


def dropout_keep(
    keys: np.ndarray, seed: int, epoch: int, layer: int, steps: int, hidden: int, p: float
) -> np.ndarray:
    """Keep-mask [N, T, H] for dropout after ``layer``: True where a unit is kept."""
    with np.errstate(over="ignore"):
        base = keys.astype(np.int64).view(np.uint64)[:, None, None]
        salt = _mix(np.uint64(seed) * _GOLDEN + np.uint64(epoch) * _M1 + np.uint64(layer) * _M2)
        t = np.arange(steps, dtype=np.uint64)[None, :, None]
        u = np.arange(hidden, dtype=np.uint64)[None, None, :]
        h = _mix(_mix(base ^ salt) + t * _GOLDEN + u * _M2 + np.uint64(1))
    uniform = (h >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53))
    return uniform >= p


def forward(params: Params, x: np.ndarray, keep: list | None = None, p: float = 0.0):
    """Run the stack on ``x`` [N, T, D] from zero state.

    ``keep`` holds one keep-mask per layer boundary (``layers - 1`` of them) for training
    with dropout ``p``; None means no dropout. Returns predictions [N] and a cache.
    All is computed in the precision that ``params`` and ``x`` share.
    """
    layers = n_layers(params)
    n, steps, _ = x.shape
    inp = np.ascontiguousarray(x.transpose(1, 0, 2))  # by step, as all that follows
    cache = []
    for k in range(layers):
        w_ih, w_hh = params[f"lstm.weight_ih_l{k}"], params[f"lstm.weight_hh_l{k}"]
        b = params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"]
        hidden = w_hh.shape[1]
        h = c = np.zeros((n, hidden), x.dtype)
        hs, cs, gates = [h], [c], []
        for t in range(steps):
            z = inp[t] @ w_ih.T
            z += b
            if t:  # the first state is zero
                z += h @ w_hh.T
            # tanh(v) = 2 * sigmoid(2 * v) - 1, so all four gates share one pass.
            candidate = z[:, 2 * hidden : 3 * hidden]
            candidate *= 2.0
            _sigmoid(z)
            candidate *= 2.0
            candidate -= 1.0
            i, f, o = z[:, :hidden], z[:, hidden : 2 * hidden], z[:, 3 * hidden :]
            c = f * c + i * candidate
            tc = _tanh(c)
            h = o * tc
            hs.append(h)
            cs.append(c)
            gates.append((i, f, candidate, o, tc))
        cache.append((inp, hs, cs, gates))
        if k < layers - 1:
            inp = np.stack(hs[1:])
            if keep is not None and p > 0:
                inp *= keep[k].transpose(1, 0, 2)
                inp *= 1.0 / (1.0 - p)
    h_last = cache[-1][1][-1]
    y = h_last @ params["fc.weight"][0] + params["fc.bias"][0]
    return y, cache


def backward(params: Params, cache, dy: np.ndarray, keep: list | None = None, p: float = 0.0) -> Params:
    """Gradients of sum(dy * y) with respect to every parameter (backpropagation through time)."""
    layers = n_layers(params)
    grads = {k: np.zeros_like(v) for k, v in params.items()}
    h_last = cache[-1][1][-1]
    grads["fc.weight"][0] = dy @ h_last
    grads["fc.bias"][0] = dy.sum()
    n = dy.shape[0]
    steps = len(cache[-1][3])
    # Gradient reaching each layer's output at each step.
    d_out = np.zeros((steps, n, params["fc.weight"].shape[1]), dy.dtype)
    d_out[-1] = dy[:, None] * params["fc.weight"][0][None, :]
    for k in reversed(range(layers)):
        inp, hs, cs, gates = cache[k]
        w_ih, w_hh = params[f"lstm.weight_ih_l{k}"], params[f"lstm.weight_hh_l{k}"]
        hidden = w_hh.shape[1]
        dh_next = dc_next = 0.0
        dz_all = np.empty((steps, n, 4 * hidden), dy.dtype)
        for t in reversed(range(steps)):
            i, f, g, o, tc = gates[t]
            dh = d_out[t] + dh_next
            dc = dh * o * (1.0 - tc * tc) + dc_next
            dz = dz_all[t]
            dz[:, :hidden] = dc * g * i * (1.0 - i)
            dz[:, hidden : 2 * hidden] = dc * cs[t] * f * (1.0 - f)
            dz[:, 2 * hidden : 3 * hidden] = dc * i * (1.0 - g * g)
            dz[:, 3 * hidden :] = dh * tc * o * (1.0 - o)
            if t:  # the first state is zero and fixed
                dc_next = dc * f
                dh_next = dz @ w_hh
                grads[f"lstm.weight_hh_l{k}"] += dz.T @ hs[t]
        flat_dz = dz_all.reshape(-1, 4 * hidden)
        grads[f"lstm.weight_ih_l{k}"] += flat_dz.T @ inp.reshape(-1, inp.shape[2])
        db = flat_dz.sum(axis=0)
        grads[f"lstm.bias_ih_l{k}"] += db
        grads[f"lstm.bias_hh_l{k}"] += db
        if k > 0:
            d_out = dz_all @ w_ih
            if keep is not None and p > 0:
                d_out *= keep[k - 1].transpose(1, 0, 2)
                d_out *= 1.0 / (1.0 - p)
    return grads


#: Sequences that pass through the model at once: their states fit a processor's cache, and memory stays bounded.
CHUNK = 512


def predict(params: Params, x: np.ndarray) -> np.ndarray:
    """Predictions [N] for ``x`` [N, T, D], without dropout, ``CHUNK`` sequences at a time."""
    return np.concatenate([np.zeros(0), *(forward(params, x[at : at + CHUNK])[0] for at in range(0, len(x), CHUNK))])


def sse_and_grad(params: Params, x: np.ndarray, y_true: np.ndarray, keep=None, p: float = 0.0):
    """Sum of squared errors over the batch and its gradient (not yet divided by N)."""
    y, cache = forward(params, x, keep, p)
    err = y - y_true
    grads = backward(params, cache, 2.0 * err, keep, p)
    return float(err @ err), grads


class Adam:
    """Adam with bias correction (Kingma and Ba, 2015) over a flat parameter vector."""

    def __init__(self, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = None
        self.v = None
        self.t = 0

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(theta)
            self.v = np.zeros_like(theta)
        self.t += 1
        self.m = self.b1 * self.m + (1 - self.b1) * grad
        self.v = self.b2 * self.v + (1 - self.b2) * grad * grad
        m_hat = self.m / (1 - self.b1**self.t)
        v_hat = self.v / (1 - self.b2**self.t)
        return theta - self.lr * m_hat / (np.sqrt(v_hat) + self.eps)
