"""Arithmetic of the fare network, vectorised over a batch of rows.

Architecture (input width 23 = 12 + 1 + 4 embedding values + 6 continuous):

1. embeddings of hour (24 x 12), am_pm (2 x 1) and weekday (7 x 4),
   concatenated, then dropout;
2. batch normalisation of the six scaled continuous values, appended;
3. per hidden layer: Linear, ReLU, BatchNorm, Dropout;
4. a final Linear layer with one output.

A code without a row in its embedding table contributes zeros.  Parameters
live in a flat dict of float64 arrays keyed by their tensor names.
"""

from __future__ import annotations

import math

import numpy as np

EMB_SHAPES = ((24, 12), (2, 1), (7, 4))
N_CONT = 6
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
INPUT_WIDTH = sum(w for _, w in EMB_SHAPES) + N_CONT
PART_ROWS = 8192


def layer_count(params: dict) -> int:
    k = 0
    while f"layers.{k}.weight" in params:
        k += 1
    return k


def init_params(widths, rng: np.random.Generator, label_mean: float = 0.0) -> dict:
    """Fresh parameters: N(0, 1) embeddings, uniform(+-1/sqrt(fan_in)) hidden
    layers, unit BatchNorm scales.  The output layer starts at zero weights
    and a bias equal to the training mean label, so an untrained network is
    exactly the mean predictor and the first steps refine it rather than
    climb from zero (large batches give few steps on small data)."""
    p: dict[str, np.ndarray] = {}
    for i, (n, w) in enumerate(EMB_SHAPES):
        p[f"emb.{i}"] = rng.standard_normal((n, w))
    p["bn_cont.weight"] = np.ones(N_CONT)
    p["bn_cont.bias"] = np.zeros(N_CONT)
    p["bn_cont.running_mean"] = np.zeros(N_CONT)
    p["bn_cont.running_var"] = np.ones(N_CONT)
    fan_in = INPUT_WIDTH
    for k, h in enumerate(widths):
        bound = 1.0 / math.sqrt(fan_in)
        p[f"layers.{k}.weight"] = rng.uniform(-bound, bound, (h, fan_in))
        p[f"layers.{k}.bias"] = rng.uniform(-bound, bound, h)
        p[f"layers.{k}.bn.weight"] = np.ones(h)
        p[f"layers.{k}.bn.bias"] = np.zeros(h)
        p[f"layers.{k}.bn.running_mean"] = np.zeros(h)
        p[f"layers.{k}.bn.running_var"] = np.ones(h)
        fan_in = h
    p["out.weight"] = np.zeros((1, fan_in))
    p["out.bias"] = np.array([float(label_mean)])
    return p


def is_running_stat(name: str) -> bool:
    return name.endswith("running_mean") or name.endswith("running_var")


def is_decayed(name: str) -> bool:
    """Weight decay applies to embeddings and linear weights, not to biases or BatchNorm."""
    if name.startswith("emb."):
        return True
    return name.endswith(".weight") and ".bn." not in name and not name.startswith("bn_cont")


def _rows_of(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Each code's row in ``table``; codes without a row get the number of a row after the last."""
    return np.where((codes >= 0) & (codes < len(table)), codes, len(table))


def _lookup(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.zeros((1, table.shape[1]))]).take(_rows_of(table, codes), axis=0)


def embed(params: dict, cats: np.ndarray) -> np.ndarray:
    return np.concatenate([_lookup(params[f"emb.{i}"], cats[:, i]) for i in range(len(EMB_SHAPES))], axis=1)


def predict(params: dict, cats: np.ndarray, conts: np.ndarray) -> np.ndarray:
    """Evaluation-mode forward pass (running BatchNorm statistics, no dropout).

    ``conts`` are already standardised with the scaler.
    """
    c = (conts - params["bn_cont.running_mean"]) / np.sqrt(params["bn_cont.running_var"] + BN_EPS)
    c = c * params["bn_cont.weight"] + params["bn_cont.bias"]
    v = np.concatenate([embed(params, cats), c], axis=1)
    for k in range(layer_count(params)):
        a = np.maximum(v @ params[f"layers.{k}.weight"].T + params[f"layers.{k}.bias"], 0.0)
        v = (a - params[f"layers.{k}.bn.running_mean"]) / np.sqrt(params[f"layers.{k}.bn.running_var"] + BN_EPS)
        v = v * params[f"layers.{k}.bn.weight"] + params[f"layers.{k}.bn.bias"]
    return (v @ params["out.weight"].T)[:, 0] + params["out.bias"][0]


def scale_conts(conts: np.ndarray, mean, stddev, floor: float = 1e-5) -> np.ndarray:
    return (conts - np.asarray(mean)) / np.maximum(np.asarray(stddev), floor)


def smooth_l1_grad(err: np.ndarray) -> np.ndarray:
    return np.where(np.abs(err) < 1.0, err, np.sign(err))


def smooth_l1_value(err: np.ndarray) -> np.ndarray:
    a = np.abs(err)
    return np.where(a < 1.0, 0.5 * err * err, a - 0.5)


def _bn_train(x: np.ndarray):
    mu = x.mean(axis=0)
    xhat = x - mu
    var = np.einsum("ij,ij->j", xhat, xhat) / len(x)
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat *= inv
    return xhat, mu, var, inv


def _update_running(params: dict, prefix: str, mu: np.ndarray, var: np.ndarray, b: int) -> None:
    unbiased = var * b / max(b - 1, 1)
    params[f"{prefix}.running_mean"] = (1 - BN_MOMENTUM) * params[f"{prefix}.running_mean"] + BN_MOMENTUM * mu
    params[f"{prefix}.running_var"] = (1 - BN_MOMENTUM) * params[f"{prefix}.running_var"] + BN_MOMENTUM * unbiased


def dropout_masks(params: dict, b: int, dp: float, rng: np.random.Generator) -> list[np.ndarray] | None:
    """Which of a batch's embedding values and of each hidden layer's outputs to keep; None to keep all."""
    if dp <= 0:
        return None
    widths = [INPUT_WIDTH - N_CONT] + [len(params[f"layers.{k}.bias"]) for k in range(layer_count(params))]
    return [rng.random((b, w)) < 1.0 - dp for w in widths]


def loss_and_grads(params: dict, cats, conts, y, dp: float, rng: np.random.Generator):
    """Training-mode forward and backward pass on one batch.

    Returns (mean Smooth L1 loss, gradient dict).  Updates the BatchNorm
    running statistics in ``params`` as a side effect, as training does.
    """
    return masked_loss_and_grads(params, cats, conts, y, dp, dropout_masks(params, len(y), dp, rng))


def masked_loss_and_grads(params: dict, cats, conts, y, dp: float, masks: list[np.ndarray] | None, run=map):
    """:func:`loss_and_grads` with the dropout already drawn.

    The batch is worked through in parts of ``PART_ROWS`` rows.  ``run`` maps a
    function over them: the ``map`` of a thread pool gives the same result sooner.
    """
    b = y.shape[0]
    parts = [slice(lo, min(lo + PART_ROWS, b)) for lo in range(0, b, PART_ROWS)]

    def sums(function):
        """Run ``function`` on every part and add up, one by one, the arrays it returns."""
        return [sum(x) for x in zip(*run(function, parts))]

    def drop(x: np.ndarray, layer: int, part: slice) -> None:
        if masks is not None:
            x *= masks[layer][part]
            x *= 1.0 / (1.0 - dp)

    def centre(x: np.ndarray, prefix: str) -> np.ndarray:
        """Subtract the columns' means in place, update the running statistics and return 1 / deviation."""
        mu = sums(lambda part: (x[part].sum(axis=0),))[0] / b

        def squares(part):
            x[part] -= mu
            return (np.einsum("ij,ij->j", x[part], x[part]),)

        var = sums(squares)[0] / b
        _update_running(params, prefix, mu, var, b)
        return 1.0 / np.sqrt(var + BN_EPS)

    n_emb = INPUT_WIDTH - N_CONT
    chat = np.array(conts, dtype=np.float64)
    inv_c = centre(chat, "bn_cont")
    h = np.empty((b, INPUT_WIDTH))

    def inputs(part):
        h[part, :n_emb] = embed(params, cats[part])
        drop(h[part, :n_emb], 0, part)
        chat[part] *= inv_c
        h[part, n_emb:] = chat[part] * params["bn_cont.weight"] + params["bn_cont.bias"]
        return ()

    sums(inputs)

    def forward(h: np.ndarray, k: int):
        layer = f"layers.{k}"
        ahat, out = np.empty((2, b, len(params[f"{layer}.bias"])))
        active = np.empty(ahat.shape, dtype=bool)

        def linear(part):
            a = np.matmul(h[part], params[f"{layer}.weight"].T, out=ahat[part])
            a += params[f"{layer}.bias"]
            np.greater(a, 0.0, out=active[part])
            np.maximum(a, 0.0, out=a)
            return ()

        def scaled(part):
            ahat[part] *= inv
            np.multiply(ahat[part], params[f"{layer}.bn.weight"], out=out[part])
            out[part] += params[f"{layer}.bn.bias"]
            drop(out[part], k + 1, part)
            return ()

        sums(linear)
        inv = centre(ahat, f"{layer}.bn")
        sums(scaled)
        return out, (h, active, ahat, inv)

    cache = []
    for k in range(layer_count(params)):
        h, kept = forward(h, k)
        cache.append(kept)
    pred = (h @ params["out.weight"].T)[:, 0] + params["out.bias"][0]
    err = pred - y
    loss = float(smooth_l1_value(err).mean())

    g: dict[str, np.ndarray] = {}
    dpred = smooth_l1_grad(err) / b
    g["out.weight"] = (dpred @ h)[None, :]
    g["out.bias"] = np.array([dpred.sum()])
    dh = dpred[:, None] * params["out.weight"]

    def backward(dh: np.ndarray, k: int) -> np.ndarray:
        layer = f"layers.{k}"
        h_in, active, ahat, inv = cache[k]
        before = np.empty(h_in.shape)

        def norm_grads(part):
            drop(dh[part], k + 1, part)
            return np.einsum("ij,ij->j", dh[part], ahat[part]), dh[part].sum(axis=0)

        # The way back through the normalisation needs two sums over the batch: these very gradients.
        scale, shift = g[f"{layer}.bn.weight"], g[f"{layer}.bn.bias"] = sums(norm_grads)

        def linear_grads(part):
            d = dh[part]
            d -= ahat[part] * (scale / b)
            d -= shift / b
            d *= inv * params[f"{layer}.bn.weight"]
            d *= active[part]
            np.matmul(d, params[f"{layer}.weight"], out=before[part])
            return d.T @ h_in[part], d.sum(axis=0)

        g[f"{layer}.weight"], g[f"{layer}.bias"] = sums(linear_grads)
        return before

    for k in reversed(range(layer_count(params))):
        dh = backward(dh, k)

    def input_grads(part):
        dc, de = dh[part, n_emb:], dh[part, :n_emb]
        drop(de, 0, part)
        tables, start = [], 0
        for i in range(len(EMB_SHAPES)):
            n, w = params[f"emb.{i}"].shape
            rows = _rows_of(params[f"emb.{i}"], cats[part, i])
            tables.append(np.stack([np.bincount(rows, de[:, j], n + 1)[:n] for j in range(start, start + w)], axis=1))
            start += w
        return np.einsum("ij,ij->j", dc, chat[part]), dc.sum(axis=0), *tables

    names = ["bn_cont.weight", "bn_cont.bias", *(f"emb.{i}" for i in range(len(EMB_SHAPES)))]
    g.update(zip(names, sums(input_grads)))
    return loss, g


class OneCycle:
    """One-cycle schedule: cosine warm-up of the rate from lr_max/25 to lr_max
    over the first 25% of steps, then cosine decay to lr_max/1e5; momentum
    moves 0.95 -> 0.85 -> 0.95 in the opposite sense."""

    def __init__(self, lr_max: float, total_steps: int, pct_start: float = 0.25, div: float = 25.0, div_final: float = 1e5):
        self.lr_max, self.total = lr_max, max(total_steps, 1)
        self.pct_start, self.div, self.div_final = pct_start, div, div_final

    @staticmethod
    def _cos(start: float, end: float, pct: float) -> float:
        return end + (start - end) / 2.0 * (1.0 + math.cos(math.pi * pct))

    def at(self, step: int) -> tuple[float, float]:
        pos = min(step / self.total, 1.0)
        if pos < self.pct_start:
            pct = pos / self.pct_start
            return self._cos(self.lr_max / self.div, self.lr_max, pct), self._cos(0.95, 0.85, pct)
        pct = (pos - self.pct_start) / (1.0 - self.pct_start)
        return self._cos(self.lr_max, self.lr_max / self.div_final, pct), self._cos(0.85, 0.95, pct)


def adam_step(params: dict, grads: dict, moments: dict, step: int, lr: float, mom: float, wd: float,
              sqr_mom: float = 0.99, eps: float = 1e-5) -> None:
    """Adam with decoupled weight decay; ``step`` counts from 1.  Updates in place."""
    for name, grad in grads.items():
        if name not in moments:
            moments[name] = (np.zeros_like(grad), np.zeros_like(grad))
        avg, sqr = moments[name]
        avg = mom * avg + (1 - mom) * grad
        sqr = sqr_mom * sqr + (1 - sqr_mom) * grad * grad
        moments[name] = (avg, sqr)
        if wd and is_decayed(name):
            params[name] = params[name] * (1 - lr * wd)
        debias1 = 1 - mom**step
        debias2 = 1 - sqr_mom**step
        params[name] = params[name] - lr * (avg / debias1) / (np.sqrt(sqr / debias2) + eps)


def trainable_names(params: dict) -> list[str]:
    return [n for n in params if not is_running_stat(n)]


def count_trainable(widths) -> int:
    """Trainable values of the network with the given hidden widths."""
    total = sum(n * w for n, w in EMB_SHAPES) + 2 * N_CONT
    fan_in = INPUT_WIDTH
    for h in widths:
        total += fan_in * h + h + 2 * h
        fan_in = h
    return total + fan_in + 1


def batch_norm_inputs(params: dict, cats: np.ndarray, conts: np.ndarray) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Per-batch mean and unbiased variance of every BatchNorm input, in training mode without dropout.

    Returns (tensor prefix, mean, variance) for ``bn_cont`` and each hidden
    layer, in order; averaging these over all batches of the training data
    gives population statistics for the running mean and variance.
    """
    b = conts.shape[0]
    scale = b / max(b - 1, 1)
    out = []
    chat, mu, var, _ = _bn_train(conts)
    out.append(("bn_cont", mu, var * scale))
    h = np.concatenate([embed(params, cats), chat * params["bn_cont.weight"] + params["bn_cont.bias"]], axis=1)
    for k in range(layer_count(params)):
        a = np.maximum(h @ params[f"layers.{k}.weight"].T + params[f"layers.{k}.bias"], 0.0)
        ahat, mu, var, _ = _bn_train(a)
        out.append((f"layers.{k}.bn", mu, var * scale))
        h = ahat * params[f"layers.{k}.bn.weight"] + params[f"layers.{k}.bn.bias"]
    return out
