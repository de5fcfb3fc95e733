"""One-step linear autoregression on lags, and recursive multi-step forecasts."""

from __future__ import annotations

import numpy as np


def lag_matrix(y: np.ndarray, lags: int):
    """Rows t >= lags of [lag_1 .. lag_lags] (newest first) and targets y_t."""
    n = len(y)
    X = np.column_stack([y[lags - k:n - k] for k in range(1, lags + 1)])
    return X, y[lags:]


def fit_linear_ar(y: np.ndarray, lags: int = 24) -> np.ndarray:
    """OLS of y_t on a constant and ``lags`` lags; fails unless uniquely solvable."""
    y = np.asarray(y, float)
    if len(y) < 2 * lags + 1:
        raise ValueError(f"needs {2 * lags + 1} train rows, has {len(y)}")
    X, target = lag_matrix(y, lags)
    X = np.column_stack([np.ones(len(X)), X])
    if np.linalg.matrix_rank(X) < X.shape[1]:
        raise ValueError("least-squares solution is not unique")
    return np.linalg.lstsq(X, target, rcond=None)[0]


def recursive(predict_one, history: np.ndarray, h: int, lags: int) -> np.ndarray:
    """Feed each prediction back as the newest lag for ``h`` steps.

    ``predict_one(window, step)`` receives the last ``lags`` values, oldest first.
    """
    window = list(np.asarray(history, float)[-lags:])
    out = np.empty(h)
    for i in range(h):
        out[i] = predict_one(np.asarray(window[-lags:]), i)
        window.append(out[i])
    return out


def forecast_linear_ar(coef: np.ndarray, history: np.ndarray, h: int) -> np.ndarray:
    lags = len(coef) - 1
    return recursive(lambda w, _: coef[0] + coef[1:] @ w[::-1], history, h, lags)
