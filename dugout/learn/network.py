"""A dense ReLU network regressor in NumPy: forward, backward and Adam.

Training runs in float32 (as common deep-learning frameworks do by default); stored
weights and inference use float64.

The parameter vector follows the model table layout: for each layer the kernel
(inputs x outputs, row-major) and then the biases. Hidden layers use ReLU and dropout
during training; the output layer is linear.
"""

from __future__ import annotations

import math

import numpy as np


def shapes(n_in: int, layers) -> list[tuple[int, int]]:
    dims = [n_in, *layers]
    return list(zip(dims[:-1], dims[1:]))


def n_weights(n_in: int, layers) -> int:
    return sum(i * o + o for i, o in shapes(n_in, layers))


def unpack(flat: np.ndarray, n_in: int, layers) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the kernels and biases inside ``flat``."""
    out, pos = [], 0
    for i, o in shapes(n_in, layers):
        w = flat[pos:pos + i * o].reshape(i, o)
        pos += i * o
        b = flat[pos:pos + o]
        pos += o
        out.append((w, b))
    return out


def init(n_in: int, layers, seed: int) -> np.ndarray:
    """Glorot-uniform kernels and zero biases, from a seeded generator."""
    rng = np.random.default_rng(seed)
    parts = []
    for i, o in shapes(n_in, layers):
        limit = np.sqrt(6.0 / (i + o))
        parts.append(rng.uniform(-limit, limit, size=i * o))
        parts.append(np.zeros(o))
    return np.concatenate(parts)


def forward(flat: np.ndarray, x: np.ndarray, n_in: int, layers) -> np.ndarray:
    """Predictions for the rows of ``x`` (no dropout)."""
    h = x
    params = unpack(flat, n_in, layers)
    for k, (w, b) in enumerate(params):
        h = h @ w + b
        if k < len(params) - 1:
            np.maximum(h, 0.0, out=h)
    return h[:, 0]


def gradient(flat, x, y, n_in, layers, dropout: float, rng, out: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Sum of squared errors of one batch and the gradient of its mean (in ``out``, if given)."""
    params = unpack(flat, n_in, layers)
    acts, masks = [x], []
    h = x
    last = len(params) - 1
    for k, (w, b) in enumerate(params):
        h = h @ w + b
        if k < last:
            h = np.maximum(h, 0.0)
            if dropout > 0:
                keep = (rng.random(h.shape, dtype=np.float32) >= dropout).astype(h.dtype)
                keep *= h.dtype.type(1.0 / (1.0 - dropout))
                h = h * keep
                masks.append(keep)
            else:
                masks.append(None)
        acts.append(h)
    err = acts[-1][:, 0] - y
    sse = float(err @ err)
    grad = np.empty_like(flat) if out is None else out
    g_parts = unpack(grad, n_in, layers)
    delta = (err * err.dtype.type(2.0 / len(y)))[:, None]
    for k in range(last, -1, -1):
        w, _ = params[k]
        gw, gb = g_parts[k]
        np.matmul(acts[k].T, delta, out=gw)
        np.sum(delta, axis=0, out=gb)
        if k > 0:
            delta = delta @ w.T
            if masks[k - 1] is not None:
                delta = delta * masks[k - 1]
            delta = delta * (acts[k] > 0)
    return sse, grad


# Parameters that Adam updates at a time.
BLOCK = 32_768
# The moments of a weight without gradient (behind a unit that never fires) shrink towards
# zero for ever, and processors handle the smallest floats many times more slowly. So moments
# below NOTHING, which no longer move a weight, become zero every so many steps; a moment
# does not pass from there to the smallest floats in between.
NOTHING, SWEEP_STEPS = 1e-30, 128


class Adam:
    """Adam optimiser state over a flat parameter vector."""

    def __init__(self, size: int, lr: float = 1e-4, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7,
                 m=None, v=None, t: int = 0, dtype=np.float64):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = np.zeros(size, dtype=dtype) if m is None else m.astype(dtype)
        self.v = np.zeros(size, dtype=dtype) if v is None else v.astype(dtype)
        self.t = t

    def step(self, flat: np.ndarray, grad: np.ndarray) -> None:
        """One update, in place: ``m_hat / (sqrt(v_hat) + eps)`` written as
        ``m * lr_t / (sqrt(v) + eps * sqrt(1 - b2^t))`` to avoid temporaries. The vectors
        are updated block by block: whole ones would pass through memory a dozen times,
        which slows down all tasks of a machine."""
        self.t += 1
        # Plain floats: NumPy's own would widen the blocks to float64.
        c2 = math.sqrt(1 - self.b2 ** self.t)
        lr_t = self.lr * c2 / (1 - self.b1 ** self.t)
        spare = np.empty(min(BLOCK, len(flat)), dtype=grad.dtype)
        for at in range(0, len(flat), BLOCK):
            g, m, v = grad[at:at + BLOCK], self.m[at:at + BLOCK], self.v[at:at + BLOCK]
            tmp = spare[:len(g)]
            m *= self.b1
            np.multiply(g, 1 - self.b1, out=tmp)
            m += tmp
            v *= self.b2
            np.multiply(g, g, out=tmp)
            tmp *= 1 - self.b2
            v += tmp
            np.sqrt(v, out=tmp)
            tmp += self.eps * c2
            np.divide(m, tmp, out=tmp)
            tmp *= lr_t
            flat[at:at + BLOCK] -= tmp
            if self.t % SWEEP_STEPS == 0:
                m[np.abs(m) < NOTHING] = 0
                v[v < NOTHING] = 0


TRAIN_DTYPE = np.float32


def train_epoch(flat, opt: Adam, x, y, n_in, layers, batch: int, dropout: float, rng) -> tuple[float, int, int]:
    """One pass over shuffled rows in full batches (the last partial batch is dropped),
    updating ``flat`` in place. Returns the summed squared error seen in training, its
    row count and the steps."""
    x, y = x.astype(flat.dtype, copy=False), y.astype(flat.dtype, copy=False)
    order = rng.permutation(len(y))
    steps = len(y) // batch
    sse, rows, grad = 0.0, 0, np.empty_like(flat)
    for s in range(steps):
        idx = order[s * batch:(s + 1) * batch]
        e, _ = gradient(flat, x[idx], y[idx], n_in, layers, dropout, rng, out=grad)
        opt.step(flat, grad)
        sse += e
        rows += len(idx)
    return sse, rows, steps
