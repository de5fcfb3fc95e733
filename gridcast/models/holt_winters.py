"""Additive Holt-Winters (additive trend, additive season, undamped) for one series.

For fixed smoothing weights every one-step error is an affine function of the
initial state (level, trend and one value per season position), so the
initial state minimising the sum of squared errors is a least-squares solve.
Only the three weights are searched: a coarse grid, then BFGS on logits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridcast.models.optim import minimize

GRID = np.array([0.05, 0.2, 0.5, 0.8])


@dataclass
class HoltWintersFit:
    alpha: float
    beta: float
    gamma: float
    level: float
    trend: float
    season: np.ndarray     # the season value of each position, indexed by time mod m
    n: int
    sse: float


BLOCK = 256  # steps whose errors are held at once


def _error_factor(y: np.ndarray, w: np.ndarray, m: int):
    """A triangular factor of the affine one-step errors for weight rows ``w`` (B, 3), and the
    state after the last.

    For any initial state, the factor's rows have the same sum of squares as all errors.
    """
    B = w.shape[0]
    k = m + 2
    alpha, ab, gamma = w[:, 0:1], w[:, 0:1] * w[:, 1:2], w[:, 2:3]
    lvl = np.zeros((B, k + 1))
    lvl[:, 0] = 1.0
    tr = np.zeros((B, k + 1))
    tr[:, 1] = 1.0
    S = np.zeros((B, m, k + 1))
    S[:, np.arange(m), 2 + np.arange(m)] = 1.0
    n = len(y)
    E, factor = np.empty((B, min(n, BLOCK), k + 1)), np.zeros((B, 0, k + 1))
    for t in range(n):
        j, at = t % m, t % BLOCK
        e = -(lvl + tr + S[:, j])
        e[:, k] += y[t]
        E[:, at] = e
        lvl = lvl + tr + alpha * e
        tr = tr + ab * e
        S[:, j] = S[:, j] + gamma * e
        if at == BLOCK - 1 or t == n - 1:
            factor = np.linalg.qr(np.concatenate([factor, E[:, :at + 1]], axis=1), mode="r")
    return factor, lvl, tr, S


def _best_state(factor: np.ndarray):
    """The initial state with the least sum of squared errors, and that sum."""
    x0 = -np.einsum("bkj,bj->bk", np.linalg.pinv(factor[..., :-1], rcond=1e-5), factor[..., -1])
    rest = np.einsum("bkj,bj->bk", factor[..., :-1], x0) + factor[..., -1]
    return x0, np.sum(rest * rest, axis=1)


def fit_holt_winters(y: np.ndarray, m: int = 24) -> HoltWintersFit:
    y = np.asarray(y, float)
    if len(y) < 2 * m:
        raise ValueError(f"needs {2 * m} rows, has {len(y)}")
    scale = float(np.std(y)) or 1.0
    ys = (y - y.mean()) / scale

    def sse(weights):
        return _best_state(_error_factor(ys, weights, m)[0])[1]

    grid = np.array(np.meshgrid(GRID, GRID, GRID, indexing="ij")).reshape(3, -1).T
    start = grid[int(np.argmin(sse(grid)))]
    n = len(y)

    def objective(u):
        return sse(1 / (1 + np.exp(-u))) / n

    p0 = np.clip(start, 1e-3, 1 - 1e-3)
    u, _, _ = minimize(objective, np.log(p0 / (1 - p0)), max_iter=50)
    w = 1 / (1 + np.exp(-u))
    factor, lvl, tr, S = _error_factor(ys, w[None, :], m)
    x0, sse_min = _best_state(factor)
    xa = np.r_[x0[0], 1.0]
    level = lvl[0] @ xa
    trend = tr[0] @ xa
    season = S[0] @ xa
    # Back to the original scale: level carries the mean, trend and season scale only.
    return HoltWintersFit(float(w[0]), float(w[1]), float(w[2]), level * scale + y.mean(),
                          trend * scale, season * scale, n, float(sse_min[0]) * scale ** 2)


def forecast_holt_winters(fit: HoltWintersFit, h: int) -> np.ndarray:
    """level + step * trend + the season of the step's position."""
    m = len(fit.season)
    steps = np.arange(1, h + 1)
    return fit.level + steps * fit.trend + fit.season[(fit.n + steps - 1) % m]


def error_response(fit: HoltWintersFit, h: int) -> np.ndarray:
    """How much the forecasts for 1 to ``h`` rows ahead rise with the latest one-step error."""
    ahead = np.arange(1, h + 1)
    return fit.alpha * (1 + fit.beta * ahead) + fit.gamma * (ahead % len(fit.season) == 0)
