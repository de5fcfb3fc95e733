"""Feed-forward regression network (ReLU hidden layers, linear output) in NumPy.

Training follows the usual defaults of such regressors: Glorot-uniform start,
Adam (lr 0.001, betas 0.9/0.999), mini-batches of min(200, n), squared loss
with an L2 penalty ``alpha``, and early stopping on a random 10% of the
windows: training stops after 10 epochs without a 1e-4 gain in validation
R^2, and the best weights are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class MLP:
    weights: list
    biases: list

    def predict(self, X: np.ndarray) -> np.ndarray:
        a = np.asarray(X, float)
        for i, (W, b) in enumerate(zip(self.weights, self.biases)):
            a = a @ W + b
            if i < len(self.weights) - 1:
                a = np.maximum(a, 0.0)
        return a[:, 0]


def _r2(y, p):
    ss = np.sum((y - y.mean()) ** 2)
    return 1.0 - np.sum((y - p) ** 2) / ss if ss > 0 else 0.0


def fit_mlp(X: np.ndarray, y: np.ndarray, hidden=(64,), alpha: float = 1e-4, lr: float = 1e-3,
            max_epochs: int = 200, seed: int = 42, early_stopping: bool = True,
            val_frac: float = 0.1, patience: int = 10, tol: float = 1e-4) -> MLP:
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    if len(X) < 10:
        raise ValueError(f"too few training windows: {len(X)}")
    rng = np.random.default_rng(seed)
    if early_stopping:
        perm = rng.permutation(len(X))
        n_val = max(1, int(round(val_frac * len(X))))
        Xv, yv, X, y = X[perm[:n_val]], y[perm[:n_val]], X[perm[n_val:]], y[perm[n_val:]]
    sizes = [X.shape[1], *hidden, 1]
    shapes = [(fi, fo) for fi, fo in zip(sizes[:-1], sizes[1:])]
    # All weights and biases live in one flat buffer (the layer arrays are views into
    # it), so each Adam step is a handful of vector operations.
    n_par = sum(fi * fo + fo for fi, fo in shapes)
    theta = np.empty(n_par)
    grad = np.empty(n_par)
    Ws, bs, gWs, gbs = [], [], [], []
    off = 0
    for fi, fo in shapes:
        bound = np.sqrt(6.0 / (fi + fo))
        for arr, garr, shape in ((Ws, gWs, (fi, fo)), (bs, gbs, (fo,))):
            size = int(np.prod(shape))
            view = theta[off:off + size].reshape(shape)
            view[...] = rng.uniform(-bound, bound, shape)
            arr.append(view)
            garr.append(grad[off:off + size].reshape(shape))
            off += size
    m = np.zeros(n_par)
    v = np.zeros(n_par)
    b1, b2, eps = 0.9, 0.999, 1e-8
    n = len(X)
    batch = min(200, n)
    step = 0
    best, best_theta, stall = -np.inf, None, 0
    L = len(Ws)
    for _ in range(max_epochs):
        order = rng.permutation(n)
        for s in range(0, n, batch):
            idx = order[s:s + batch]
            xb, yb = X[idx], y[idx]
            acts = [xb]
            for i in range(L):
                z = acts[-1] @ Ws[i] + bs[i]
                acts.append(np.maximum(z, 0.0) if i < L - 1 else z)
            k = len(idx)
            delta = (acts[-1][:, 0] - yb)[:, None] / k
            for i in range(L - 1, -1, -1):
                np.matmul(acts[i].T, delta, out=gWs[i])
                gWs[i] += (alpha / k) * Ws[i]
                np.sum(delta, axis=0, out=gbs[i])
                if i:
                    delta = (delta @ Ws[i].T) * (acts[i] > 0)
            step += 1
            m *= b1
            m += (1 - b1) * grad
            v *= b2
            v += (1 - b2) * grad * grad
            theta -= (lr * np.sqrt(1 - b2 ** step) / (1 - b1 ** step)) * m / (
                np.sqrt(v) + eps * np.sqrt(1 - b2 ** step))
        if early_stopping:
            score = _r2(yv, MLP(Ws, bs).predict(Xv))
            stall = stall + 1 if score < best + tol else 0
            if score > best:
                best = score
                best_theta = theta.copy()
            if stall > patience:
                break
    if early_stopping and best_theta is not None:
        theta[...] = best_theta
    return MLP([w.copy() for w in Ws], [b.copy() for b in bs])
