"""A small BFGS minimiser whose objective takes a batch of parameter vectors.

Evaluating the gradient's finite differences and the line-search candidates
as one batch amortises the per-step Python cost of recursive likelihoods.
"""

from __future__ import annotations

import numpy as np

STEPS = np.array([4.0, 2.0, 1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001])


def minimize(fb, x0: np.ndarray, max_iter: int = 50, gtol: float = 1e-6,
             ftol: float = 1e-10, h: float = 1e-5, H0: np.ndarray | None = None,
             return_hess: bool = False, slope=None):
    """Minimise ``fb`` (batch of vectors -> batch of values) from ``x0``.

    Returns ``(x, f, n_iter)``, plus the inverse-Hessian estimate when
    ``return_hess``; ``H0`` warm-starts that estimate. ``slope`` gives the value and the gradient
    at one vector; without it, central differences do. A
    batched backtracking search with an Armijo test gives the step.
    """
    x = np.asarray(x0, float).copy()
    k = len(x)
    eye = np.eye(k)

    def differences(x):
        hs = h * np.maximum(1.0, np.abs(x))
        pts = np.vstack([x[None, :], x + eye * hs, x - eye * hs])
        vals = fb(pts)
        f0, fwd, bwd = vals[0], vals[1:k + 1], vals[k + 1:]
        # Central differences; where one side leaves the objective's domain (inf),
        # a one-sided difference from the other side.
        with np.errstate(invalid="ignore"):
            g = np.where(np.isfinite(fwd) & np.isfinite(bwd), (fwd - bwd) / (2 * hs),
                         np.where(np.isfinite(fwd), (fwd - f0) / hs, (f0 - bwd) / hs))
        return f0, g

    value_grad = slope or differences
    f, g = value_grad(x)
    if not np.isfinite(f):
        raise FloatingPointError("objective is not finite at the start")
    warm = H0 is not None and H0.shape == (k, k) and np.all(np.isfinite(H0))
    H = H0.copy() if warm else eye.copy()
    it = 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) < gtol:
            break
        d = -H @ g
        if g @ d >= 0:
            H = eye.copy()
            d = -g
        # The full quasi-Newton step usually passes the Armijo test: then one batched
        # pass gives both its value and its gradient. Otherwise search a batch of steps.
        f_new, g_new = value_grad(x + d)
        if np.isfinite(f_new) and f_new <= f + 1e-4 * (g @ d):
            x_new = x + d
        else:
            cand = x[None, :] + STEPS[:, None] * d[None, :]
            vals = fb(cand)
            ok = np.isfinite(vals) & (vals <= f + 1e-4 * STEPS * (g @ d))
            if ok.any():
                j = int(np.argmin(np.where(ok, vals, np.inf)))
            elif np.isfinite(vals).any() and np.nanmin(vals) < f:
                j = int(np.nanargmin(vals))
            elif not np.allclose(H, eye):
                H = eye.copy()
                continue
            else:
                break
            x_new = cand[j]
            f_new, g_new = value_grad(x_new)
        s, yv = x_new - x, g_new - g
        done = abs(f - f_new) <= ftol * max(1.0, abs(f))
        x, f, g = x_new, f_new, g_new
        sy = s @ yv
        if sy > 1e-12:
            if it == 1 and not warm:
                H = eye * (sy / (yv @ yv))
            rho = 1.0 / sy
            V = eye - rho * np.outer(s, yv)
            H = V @ H @ V.T + rho * np.outer(s, s)
        if done:
            break
    if return_hess:
        return x, f, it, H
    return x, f, it


def minimize_many(fn, x0: np.ndarray, max_iter: int, gtol: float = 1e-6, ftol: float = 1e-10,
                  H0: np.ndarray | None = None):
    """BFGS from each row of ``x0``, all searches taking their steps together.

    ``fn(x, at)`` gives values and gradients of the rows ``x``, which belong to the searches
    ``at``. Each evaluation is one step; one that gains too little is repeated shorter. Returns
    ``(x, f, n_iter, H)`` with a row for each search; ``H`` estimates the inverse Hessians, and
    ``H0`` goes on with such estimates.
    """
    x = np.array(x0, float)
    B, k = x.shape
    eye = np.eye(k)
    f, g = fn(x, np.arange(B))
    H = np.repeat(eye[None], B, axis=0) if H0 is None else np.array(H0, float)
    plain, t, n_iter = np.full(B, H0 is None), np.ones(B), np.zeros(B, int)
    live = np.flatnonzero(np.isfinite(f) & (np.abs(g).max(axis=1) >= gtol))
    for it in range(1, max_iter + 1):
        if not len(live):
            break
        n_iter[live] = it
        d = -(H[live] @ g[live, :, None])[:, :, 0]
        slope = np.sum(d * g[live], axis=1)
        if (up := slope >= 0).any():
            H[live[up]], plain[live[up]] = eye, True
            d[up] = -g[live[up]]
            slope = np.sum(d * g[live], axis=1)
        s, slope = t[live, None] * d, t[live] * slope
        f_new, g_new = fn(x[live] + s, live)
        gain = f[live] - f_new
        good = np.isfinite(f_new) & (gain >= -1e-4 * slope)
        done = np.zeros(len(live), bool)
        if not good.all():
            at, lost = live[~good], -gain[~good]
            fall = slope[~good]
            t[at] *= np.where(np.isfinite(lost), np.clip(-fall / (2 * (lost - fall)), 0.1, 0.5), 0.2)
            short = t[at] < 1e-5
            done[~good] = short & plain[at]
            H[at[short]], plain[at[short]], t[at[short]] = eye, True, 1.0
        at, s, y = live[good], s[good], g_new[good] - g[live[good]]
        done[good] = ((gain[good] <= ftol * np.maximum(1.0, np.abs(f[at])))
                      | (np.abs(g_new[good]).max(axis=1) < gtol))
        x[at], f[at], g[at], t[at] = x[at] + s, f_new[good], g_new[good], 1.0
        sy = np.sum(s * y, axis=1)
        if not (bent := sy > 1e-12).all():
            at, s, y, sy = at[bent], s[bent], y[bent], sy[bent]
        first = plain[at]
        H[at[first]] = eye * (sy[first] / np.sum(y[first] ** 2, axis=1))[:, None, None]
        plain[at] = False
        V = eye - s[:, :, None] * (y / sy[:, None])[:, None]
        H[at] = V @ H[at] @ np.swapaxes(V, 1, 2) + s[:, :, None] * (s / sy[:, None])[:, None]
        live = live[~done]
    return x, f, n_iter, H
