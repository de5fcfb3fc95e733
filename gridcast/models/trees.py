"""Gradient-boosted regression trees (squared error, second-order gains) in NumPy.

Each tree grows depth-first to ``depth`` levels by exact greedy splits: the
gain of a split is G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)
and a leaf's weight is -G/(H+lambda) scaled by the learning rate. There is no
row or column sampling; the start value is the mean target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Boosted:
    base: float
    lr: float
    trees: list = field(default_factory=list)   # each: list of nodes (feat, thr, left, right, value)

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, float)
        if len(X) == 1:
            return np.array([self.predict_row(X[0].tolist())])
        out = np.full(len(X), self.base)
        for nodes in self.trees:
            out += self.lr * _tree_predict(nodes, X)
        return out

    def predict_row(self, x: list) -> float:
        """One row by a plain walk down each tree (recursive forecasts call this per step)."""
        total = 0.0
        for nodes in self.trees:
            i = 0
            feat, thr, left, right, value = nodes[0]
            while feat >= 0:
                i = left if x[feat] < thr else right
                feat, thr, left, right, value = nodes[i]
            total += value
        return self.base + self.lr * total


def _tree_predict(nodes, X):
    res = np.empty(len(X))
    stack = [(0, np.arange(len(X)))]
    while stack:
        i, rows = stack.pop()
        feat, thr, left, right, value = nodes[i]
        if feat < 0:
            res[rows] = value
            continue
        go_left = X[rows, feat] < thr
        stack.append((left, rows[go_left]))
        stack.append((right, rows[~go_left]))
    return res


def _best_split(xs, gs, G: float, min_child: float, lam: float):
    """The split with the highest gain of a node whose gradients add up to ``G``.

    ``xs`` and ``gs`` hold its rows' values and gradients, one row for each feature, by value.
    """
    k = xs.shape[1]
    GL = np.cumsum(gs, axis=1)[:, :-1]
    HL = np.arange(1.0, k)
    HR = k - HL
    gain = GL ** 2 / (HL + lam) + (G - GL) ** 2 / (HR + lam) - G ** 2 / (k + lam)
    gain[~((xs[:, 1:] > xs[:, :-1]) & (HL >= min_child) & (HR >= min_child))] = -np.inf
    # Of equal gains, that of the smallest position, then of the first feature.
    pos = int(np.argmax(gain.max(axis=0)))
    feat = int(np.argmax(gain[:, pos]))
    if not np.isfinite(gain[feat, pos]) or gain[feat, pos] <= 0:
        return None
    return feat, float(0.5 * (xs[feat, pos] + xs[feat, pos + 1]))


def fit_boosted(X: np.ndarray, y: np.ndarray, n_trees: int = 100, depth: int = 5,
                lr: float = 0.1, lam: float = 1.0, min_child: float = 1.0) -> Boosted:
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    if len(X) < 2:
        raise ValueError("too few training rows")
    model = Boosted(float(y.mean()), lr)
    pred = np.full(len(y), model.base)
    columns = np.ascontiguousarray(X.T)
    # Each feature's rows by value. They are sorted once: a node keeps the order of its parent.
    by_value = np.argsort(columns, axis=1, kind="stable")
    sorted_values = np.take_along_axis(columns, by_value, axis=1)
    for _ in range(n_trees):
        g = pred - y          # gradient of squared error; the hessian is 1 per row
        nodes, leaf_of = [], np.empty(len(y))

        def grow(rows, order, xs, level):
            i = len(nodes)
            nodes.append(None)
            G = g[rows].sum()
            split = (_best_split(xs, g[order], G, min_child, lam)
                     if level < depth and len(rows) > 1 else None)
            if split is None:
                nodes[i] = (-1, 0.0, -1, -1, float(-G / (len(rows) + lam)))
                leaf_of[rows] = nodes[i][4]
                return i
            feat, thr = split
            left = columns[feat] < thr
            in_left, children = left[rows], []
            for mine, go in ((in_left, left), (~in_left, ~left)):
                if level + 1 < depth:
                    at = np.flatnonzero(go[order])
                    parts = [a.ravel()[at].reshape(len(a), -1) for a in (order, xs)]
                else:
                    parts = [None, None]
                children.append(grow(rows[mine], *parts, level + 1))
            nodes[i] = (feat, thr, *children, 0.0)
            return i

        grow(np.arange(len(y)), by_value, sorted_values, 0)
        model.trees.append(nodes)
        pred += lr * leaf_of
    return model
