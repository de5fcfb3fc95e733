"""ARIMA(p, d, q) by exact Gaussian maximum likelihood, in NumPy, for one series.

The differenced series is an ARMA process in state-space (Harvey) form. Its
innovations are linear in the state before the first value, which is integrated
out for the exact likelihood; the innovation variance is concentrated out. AR and
MA polynomials are parameterised through partial autocorrelations (tanh of free
values), so every candidate is stationary and invertible. A constant (the process
mean) is estimated only when d = 0. The likelihood of a series with cycles has
several maxima, so the search starts from the series' strongest cycles as well as
from the Hannan-Rissanen regressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from gridcast.models.optim import minimize_many


def pacf_to_coef(u: np.ndarray) -> np.ndarray:
    """Free values (..., k) to coefficients of a stationary AR polynomial."""
    r = np.tanh(u)
    k = r.shape[-1]
    phi = np.zeros_like(r)
    for j in range(k):
        prev = phi[..., :j].copy()
        phi[..., :j] = prev - r[..., j:j + 1] * prev[..., ::-1]
        phi[..., j] = r[..., j]
    return phi


def coef_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Inverse of :func:`pacf_to_coef` for one stationary coefficient vector."""
    phi = np.asarray(phi, float).copy()
    k = len(phi)
    r = np.zeros(k)
    for j in range(k - 1, -1, -1):
        rj = float(np.clip(phi[j], -0.9999, 0.9999))
        r[j] = rj
        if j:
            phi[:j] = (phi[:j] + rj * phi[:j][::-1]) / (1 - rj * rj)
    return np.arctanh(r)


def _stationary(phi: np.ndarray) -> bool:
    if len(phi) == 0:
        return True
    roots = np.roots(np.r_[-phi[::-1], 1.0])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _initial_cov(phi: np.ndarray, R: np.ndarray) -> np.ndarray:
    """Stationary state covariance: solves P = T P T' + R R' per batch element."""
    B, r = R.shape
    T = np.zeros((B, r, r))
    T[:, :, 0] = phi
    idx = np.arange(r - 1)
    T[:, idx, idx + 1] = 1.0
    kron = np.einsum("bij,bkl->bikjl", T, T).reshape(B, r * r, r * r)
    Q = np.einsum("bi,bj->bij", R, R).reshape(B, r * r)
    lhs = np.eye(r * r)[None] - kron
    try:
        P = np.linalg.solve(lhs, Q[..., None])[..., 0]
    except np.linalg.LinAlgError:
        # A candidate on the edge of stationarity: the pseudo-inverse keeps the batch going.
        P = np.einsum("bij,bj->bi", np.linalg.pinv(lhs), Q)
    P = P.reshape(B, r, r)
    return 0.5 * (P + np.transpose(P, (0, 2, 1)))


def innovations(y: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Exact likelihood terms of zero-mean ARMA for a batch: ``(ssq, log det, innovations)``.

    ``y`` is one series (n,) shared by the batch, or one per element (B, n); ``phi`` (B, r) and
    ``theta`` (B, r - 1) are padded to state size r. Given the state before the first value, the
    innovations follow from ``y`` by a fixed filter, so they are ``v - G m`` with an unknown
    ``m`` of known covariance. ``ssq`` and ``log det`` are those of the normal density of ``y``
    at innovation variance 1; the innovations are the expected ones given all of ``y``.
    """
    B, r = phi.shape
    n = y.shape[-1]
    R = np.ones((B, r))
    R[:, 1:] = theta
    T = np.zeros((B, r, r))
    T[:, :, 0] = phi
    idx = np.arange(r - 1)
    T[:, idx, idx + 1] = 1.0
    K = T @ R[:, :, None]
    A = T.copy()
    A[:, :, :1] -= K
    G = np.zeros((B, 1, r))                                   # rows e1' A^t, doubled each time
    G[:, 0, 0] = 1.0
    while G.shape[1] < n:
        G = np.concatenate([G, G @ A], axis=1)
        A = A @ A
    G = G[:, :n]
    size = 1 << (2 * n - 1).bit_length()
    past = np.fft.irfft(np.fft.rfft((G @ K)[:, :, 0], size) * np.fft.rfft(y, size), size)
    v = np.broadcast_to(y, (B, n)).copy()
    v[:, 1:] -= past[:, :n - 1]
    S = _initial_cov(phi, R) - R[:, :, None] * R[:, None, :]
    usable = np.isfinite(S).all(axis=(1, 2))
    spread, axes = np.linalg.eigh(np.where(usable[:, None, None], S, 0.0))
    usable &= spread[:, 0] >= -1e-6 * np.maximum(spread[:, -1], 1.0)
    GL = G @ (axes * np.sqrt(np.maximum(spread, 0.0))[:, None, :])
    GLt = np.swapaxes(GL, 1, 2)
    C = np.eye(r) + GLt @ GL
    # Beyond this, at the edge of stationarity, rounding leaves no likelihood.
    usable &= np.trace(C, axis1=1, axis2=2) < 1e13
    C = np.where(usable[:, None, None], C, np.eye(r))
    e = v - (GL @ np.linalg.solve(C, GLt @ v[:, :, None]))[:, :, 0]
    ssq = np.where(usable, np.sum(v * e, axis=1), np.inf)
    return ssq, np.linalg.slogdet(C)[1], e


def likelihood_slope(y: np.ndarray, phi: np.ndarray, theta: np.ndarray,
                     lengths: np.ndarray | None = None):
    """The log of :func:`innovations`' density, and how it moves, for one series or a batch.

    Returns ``0.5 log(ssq / n) + 0.5 log(det) / n`` and its derivatives by ``phi`` (r,), ``theta``
    (r - 1,) and a value taken from all of ``y``. With ``g`` the series of ``1 / theta(B)``, the
    density's covariance is ``I + G S G'``, where column l of ``G`` is ``g`` delayed by l rows.
    In a batch, each argument and result has one row for each element, of whose series only the
    first ``lengths`` values count.
    """
    if phi.ndim == 1:
        return tuple(a[0] for a in likelihood_slope(y[None], phi[None], theta[None]))
    (B, n), r = y.shape, phi.shape[1]
    R, T, idx = np.ones((B, r)), np.zeros((B, r, r)), np.arange(r - 1)
    R[:, 1:], T[:, :, 0], T[:, idx, idx + 1] = theta, phi, 1.0
    A = T.copy()
    A[:, :-1, 0], A[:, -1, 0] = -theta, 0.0
    G = np.zeros((B, 1, r))
    G[:, 0, 0] = 1.0
    while G.shape[1] < n:
        G, A = np.concatenate([G, G @ A], axis=1), A @ A
    G = G[:, :n]
    size = 1 << (2 * n - 1).bit_length()
    size = 3 * size // 4 if 3 * size // 4 >= 2 * n else size
    kernel, total = np.fft.rfft(G[:, :, 0], size), np.cumsum(G[:, :, 0], axis=1)

    def over_theta(x):
        return np.fft.irfft(kernel * np.fft.rfft(x, size), size)[:, :n]

    def times(matrix, vector):
        return (matrix @ vector[:, :, None])[:, :, 0]

    def less_ar(x):
        out = x.copy()
        for j in range(r):
            out[:, j + 1:] -= phi[:, j, None] * x[:, :n - j - 1]
        return out

    def by_delay(x, k):
        """Sums of ``e`` times ``x`` delayed by 1 to ``k`` rows."""
        found = [np.einsum("bn,bn->b", e[:, j:], x[:, :n - j]) for j in range(1, k + 1)]
        return np.array(found).reshape(k, B).T

    past = over_theta(y)
    v = less_ar(past)
    if lengths is not None:
        counts = np.arange(n) < lengths[:, None]
        v, G, n_used = v * counts, G * counts[:, :, None], lengths
    else:
        n_used = np.full(B, n)
    lhs = np.eye(r * r) - (T[:, :, None, :, None] * T[:, None, :, None, :]).reshape(B, r * r, r * r)
    RR = R[:, :, None] * R[:, None]
    try:
        solved = np.linalg.inv(lhs)
    except np.linalg.LinAlgError:
        solved = np.linalg.pinv(lhs)
    P = times(solved, RR.reshape(B, r * r)).reshape(B, r, r)
    S = 0.5 * (P + np.swapaxes(P, 1, 2)) - RR
    usable = np.isfinite(S).all(axis=(1, 2))
    spread, axes = np.linalg.eigh(np.where(usable[:, None, None], S, 0.0))
    usable &= spread[:, 0] >= -1e-6 * np.maximum(spread[:, -1], 1.0)
    L = axes * np.sqrt(np.maximum(spread, 0.0))[:, None]
    Lt, Gt = np.swapaxes(L, 1, 2), np.swapaxes(G, 1, 2)
    M = Gt @ G
    C = np.eye(r) + Lt @ M @ L
    usable &= np.trace(C, axis1=1, axis2=2) < 1e13
    C = np.where(usable[:, None, None], C, np.eye(r))
    Q = L @ np.linalg.solve(C, Lt)
    b = times(Gt, v)
    q = times(Q, b)
    e = v - times(G, q)
    ssq = np.sum(v * e, axis=1)
    value = 0.5 * (np.log(ssq / n_used) + np.linalg.slogdet(C)[1] / n_used)
    # By S, and through it by the covariance of the first state.
    h, over = b - times(M, q), ssq[:, None]
    by_S = (M - M @ Q @ M) / (2 * n_used[:, None, None]) - h[:, :, None] * (h / (2 * over))[:, None]
    by_P = times(np.swapaxes(solved, 1, 2), by_S.reshape(B, r * r)).reshape(B, r, r)
    # By the innovations, which move less what each parameter multiplies.
    level = less_ar(total)
    by_phi = 2 * times(by_P @ T, P[:, :, 0]) - by_delay(past, r) / over
    by_theta = 2 * times(by_P - by_S, R)[:, 1:] - by_delay(over_theta(e), r - 1) / over
    twice, later = np.fft.irfft(kernel * kernel, size), np.zeros((B, 2 * r - 1, n))
    for k in range(2 * r - 1):
        later[:, k, k:] = twice[:, :n - k]
    D = later @ G
    for j in range(1, r):
        by_theta[:, j - 1] -= np.einsum("blm,bml->b", Q, D[:, j:j + r]) / n_used
    return (np.where(usable & np.isfinite(value), value, np.inf), by_phi, by_theta,
            -np.sum(level * e, axis=1) / ssq)


TOLERANCE = 1e-8  # gain in log-likelihood per value at which a fit is done
TRIAL_STEPS = 30  # steps from each start before the search goes on from the best ones
FINALISTS = 3  # starts from which it goes on
DAMPING = [(0.99, 0.95), (0.95, 0.95), (0.95, 0.5), (0.95, 0.0)]  # of AR and MA cycles at the start


@dataclass
class ArimaFit:
    order: tuple
    phi: np.ndarray
    theta: np.ndarray
    mean: float
    sigma2: float
    llf: float
    aic: float
    free: np.ndarray
    n_iter: int
    hess_inv: np.ndarray | None = None


def _unpack(free: np.ndarray, p: int, q: int, const: bool):
    ar = pacf_to_coef(free[:, :p]) if p else np.zeros((len(free), 0))
    ma = -pacf_to_coef(free[:, p:p + q]) if q else np.zeros((len(free), 0))
    mu = free[:, p + q] if const else np.zeros(len(free))
    return ar, ma, mu


def _coef_slope(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`pacf_to_coef` of vectors (B, k), and its derivatives: a row for each free value."""
    k = u.shape[1]
    found = pacf_to_coef(u[:, None] + np.concatenate([np.zeros((1, k)), np.eye(k)]) * 1e-30j)
    return found[:, 0].real, found[:, 1:].imag / 1e-30


def _padded(ar, ma, r):
    B = ar.shape[0]
    phi = np.zeros((B, r))
    phi[:, :ar.shape[1]] = ar
    theta = np.zeros((B, r - 1))
    theta[:, :ma.shape[1]] = ma
    return phi, theta


def _hannan_rissanen(z: np.ndarray, p: int, q: int):
    n = len(z)
    if p + q == 0:
        return np.zeros(0), np.zeros(0)
    m = min(max(p + q + 5, int(round(math.log(n) ** 2))), n // 4)
    if m < 1 or n - m < 2 * (p + q) + 5:
        return np.zeros(p), np.zeros(q)
    X = np.column_stack([z[m - j:n - j] for j in range(1, m + 1)])
    b = np.linalg.lstsq(X, z[m:], rcond=None)[0]
    e = np.zeros(n)
    e[m:] = z[m:] - X @ b
    s = m + max(p, q)
    cols = [z[s - j:n - j] for j in range(1, p + 1)] + [e[s - j:n - j] for j in range(1, q + 1)]
    coef = np.linalg.lstsq(np.column_stack(cols), z[s:], rcond=None)[0]
    ar, ma = coef[:p], coef[p:]
    for _ in range(20):
        if _stationary(ar) and _stationary(-ma):
            break
        ar, ma = ar * 0.8, ma * 0.8
    else:
        ar, ma = np.zeros(p), np.zeros(q)
    return ar, ma


def _cycles(z: np.ndarray) -> list:
    """Angular frequencies of the peaks of the periodogram, strongest first."""
    power = np.abs(np.fft.rfft(z * np.hanning(len(z)))) ** 2
    peaks = [i for i in range(1, len(power) - 1) if power[i - 1] <= power[i] >= power[i + 1]]
    return [2 * np.pi * i / len(z) for i in sorted(peaks, key=lambda i: -power[i])]


def _cyclic(cycles: list, damping: float, rest: float, k: int) -> np.ndarray:
    """Free values of a ``k``-term polynomial: a pair of roots at each of the first cycles.

    Where no pair is left for a root, it is ``rest``.
    """
    pairs = [damping * np.exp(1j * w * sign) for w in cycles[:k // 2] for sign in (1, -1)]
    return coef_to_pacf(-np.poly(np.r_[pairs, np.full(k - len(pairs), rest)]).real[1:])


def _wide(free: np.ndarray, order: tuple, p: int, q: int) -> np.ndarray:
    """Free values of the same process with room for ``p`` and ``q`` terms and a mean."""
    out, (p0, _, q0) = np.zeros(p + q + 1), order
    out[:p0], out[p:p + q0], out[p + q:] = free[:p0], free[p0:p0 + q0], free[p0 + q0:].sum()
    return out


def _used(order: tuple, p: int, q: int) -> np.ndarray:
    """Which of the values that :func:`_wide` gives are free in ``order``."""
    return np.r_[np.arange(p) < order[0], np.arange(q) < order[2], order[1] == 0]


def _search(z: np.ndarray, p: int, q: int, starts: list, used: list, steps: int, H=None,
            lengths: np.ndarray | None = None):
    """Raise the likelihood of ``z`` from all ``starts`` (see :func:`_wide`) at once.

    With ``lengths``, each start has a series of its own, of which so many values count.
    """
    used = np.array(used)

    def slope(free, at):
        (ar, of_ar), (ma, of_ma) = _coef_slope(free[:, :p]), _coef_slope(free[:, p:p + q])
        phi, theta = _padded(ar, -ma, max(p, q + 1))
        with np.errstate(all="ignore"):
            f, by_phi, by_theta, by_mean = likelihood_slope(
                (z if lengths is None else z[at]) - free[:, -1:], phi, theta,
                None if lengths is None else lengths[at])
        grad = np.concatenate([(of_ar @ by_phi[:, :p, None])[:, :, 0],
                               -(of_ma @ by_theta[:, :q, None])[:, :, 0], by_mean[:, None]], axis=1)
        grad = np.where(used[at], grad, 0.0)
        return np.where(np.isfinite(grad).all(axis=1), f, np.inf), grad

    return minimize_many(slope, np.array(starts), steps, ftol=TOLERANCE, H0=H)


def _starts(z: np.ndarray, order: tuple, cycles: list) -> list:
    p, d, q = order
    ar, ma = _hannan_rissanen(z, p, q)
    mean = [0.0] * (d == 0)
    found = [np.r_[coef_to_pacf(ar), coef_to_pacf(-ma), mean]]
    if max(p, q) > 1:
        found += [np.r_[_cyclic(cycles, a, 0.7, p), _cyclic(cycles, m, 0.9, q), mean]
                  for a, m in DAMPING]
    return found


def _scaled(x: np.ndarray, d: int):
    """The differenced series with mean 0 (if ``d`` is 0) and deviation 1, and these two."""
    w = np.diff(x, n=d) if d else np.asarray(x, float)
    mean = float(w.mean()) if d == 0 and len(w) else 0.0
    sd = float(np.std(w - mean)) if len(w) else 0.0
    return (w - mean) / (sd or 1.0), mean, sd


def _check(n: int, sd: float, order: tuple) -> None:
    if n < max(10, 2 * (order[0] + order[2]) + 5):
        raise ValueError(f"too short for ARIMA{order}: {n} usable values")
    if not np.isfinite(sd) or sd == 0:
        raise ValueError("constant series")


def _fit(scaled: tuple, order: tuple, free: np.ndarray, n_iter: int, H) -> ArimaFit:
    (z, mean, sd), (p, d, q), n = scaled, order, len(scaled[0])
    ar, ma, mu = _unpack(free[None, :], p, q, d == 0)
    ssq, slog, _ = innovations(z - mu[0], *_padded(ar, ma, max(p, q + 1)))
    sigma2_z = ssq[0] / n
    llf = -0.5 * n * (math.log(2 * math.pi * sigma2_z) + 1) - 0.5 * slog[0] - n * math.log(sd)
    return ArimaFit(order, ar[0], ma[0], mean + sd * float(mu[0]), sigma2_z * sd * sd, llf,
                    -2 * llf + 2 * (len(free) + 1), free, n_iter, H)


def fit_orders(x: np.ndarray, orders: list, max_iter: int = 1000,
               known: dict | None = None) -> dict:
    """Exact-likelihood fits of ``orders``, all with the same d, until no likelihood rises.

    The search for an order takes some steps from a regression and from the series' strongest
    cycles with several dampings, and goes on from the likeliest. It also starts from the
    likeliest fit of an order that this one contains, so it is never less likely than that.
    The searches of all orders run together, as one step of many costs little more than one of
    one. ``known`` holds earlier fits of the series by order. Gives an exception in place of a fit
    that fails.
    """
    out, d = {}, orders[0][1]
    scaled = _scaled(np.asarray(x, float), d)
    z = scaled[0]
    for order in orders:
        try:
            _check(len(z), scaled[2], order)
        except ValueError as exc:
            out[order] = exc
    todo = [o for o in orders if o not in out]
    if not todo:
        return out
    p, q = max(o[0] for o in todo), max(o[2] for o in todo)
    cycles = _cycles(z)
    begun = [(o, _wide(s, o, p, q)) for o in todo for s in _starts(z, o, cycles)]

    def search(begun, steps, H=None):
        return _search(z, p, q, [s for _, s in begun], [_used(o, p, q) for o, _ in begun], steps, H)

    free, f, _, H = search(begun, min(TRIAL_STEPS, max_iter))
    chosen = []
    for order in todo:
        tried = sorted((i for i, b in enumerate(begun) if b[0] == order and np.isfinite(f[i])),
                       key=lambda i: f[i])
        chosen += [i for j, i in enumerate(tried)
                   if j == 0 or f[i] - f[tried[j - 1]] > 1e-5][:FINALISTS]
    best: dict = {}
    level = math.log(scaled[2]) + 0.5 * math.log(2 * math.pi) + 0.5
    smaller = {o: [_wide(fit.free, o, p, q), -fit.llf / len(z) - level]
               for o, fit in (known or {}).items()
               if o[1] == d and o[0] <= p and o[2] <= q and o not in todo}

    def keep(begun, found):
        for (order, _), *end in zip(begun, *found, strict=True):
            if np.isfinite(end[1]) and (order not in best or end[1] < best[order][1]):
                best[order] = end

    if chosen:
        begun = [(begun[i][0], free[i]) for i in chosen]
        keep(begun, search(begun, max_iter, H[chosen]))

    def from_smaller(orders, likelier_only):
        begun = []
        for order in orders:
            within = [b for o, b in (smaller | best).items()
                      if o != order and o[0] <= order[0] and o[2] <= order[2]]
            start = min(within, key=lambda b: b[1], default=None)
            if start and not (likelier_only and order in best and best[order][1] <= start[1]):
                begun.append((order, start[0]))
        if begun:
            keep(begun, search(begun, max_iter))

    from_smaller(todo, False)
    for terms in sorted({o[0] + o[2] for o in todo}):
        from_smaller([o for o in todo if o[0] + o[2] == terms], True)
    for order in todo:
        if order not in best:
            out[order] = ArithmeticError("no start has a finite likelihood")
        elif best[order][2] >= max_iter:
            out[order] = ArithmeticError(f"no convergence in {max_iter} steps")
        else:
            free, _, steps, H = best[order]
            used = _used(order, p, q)
            out[order] = _fit(scaled, order, free[used], int(steps), H[np.ix_(used, used)])
    return out


def fit_arima(x: np.ndarray, order: tuple, max_iter: int = 1000,
              known: dict | None = None) -> ArimaFit:
    """Exact-likelihood ARIMA fit, found as by :func:`fit_orders`.

    ``known`` keeps the fits of one series by order. Raises ArithmeticError without convergence.
    """
    known = {} if known is None else known
    fit = known[order] if order in known else fit_orders(x, [order], max_iter, known)[order]
    if isinstance(fit, Exception):
        raise fit
    known[order] = fit
    return fit


def refit(x: np.ndarray, ends: list, order: tuple, starts: list, max_iter: int = 1000) -> list:
    """Fits of the first ``ends`` values of ``x``, each from an earlier fit in ``starts``.

    All searches run together. A fit that fails is an exception.
    """
    p, d, q = order
    scaled, used = [_scaled(np.asarray(x[:end], float), d) for end in ends], _used(order, p, q)
    z, H = np.zeros((len(ends), len(x))), np.repeat(np.eye(len(used))[None], len(ends), axis=0)
    for i, (part, _, _) in enumerate(scaled):
        z[i, :len(part)], H[i][np.ix_(used, used)] = part, starts[i].hess_inv
    free, f, steps, H = _search(z, p, q, [_wide(s.free, order, p, q) for s in starts],
                                [used] * len(ends), max_iter, H,
                                np.array([len(part) for part, _, _ in scaled]))
    out = []
    for i, part in enumerate(scaled):
        try:
            _check(len(part[0]), part[2], order)
            if not np.isfinite(f[i]) or steps[i] >= max_iter:
                raise ArithmeticError(f"no convergence in {max_iter} steps")
            out.append(_fit(part, order, free[i][used], int(steps[i]), H[i][np.ix_(used, used)]))
        except (ArithmeticError, ValueError) as exc:
            out.append(exc)
    return out


def forecast_arima(x: np.ndarray, fit: ArimaFit, h: int) -> np.ndarray:
    """h-step forecasts from the end of ``x`` under ``fit`` (undifferenced)."""
    p, d, q = fit.order
    x = np.asarray(x, float)
    w = np.diff(x, n=d) if d else x
    r = max(p, q + 1)
    phi, theta = _padded(fit.phi[None, :], fit.theta[None, :], r)
    e = innovations(w - fit.mean, phi, theta)[2][0]
    values, shocks = list(w[-r:] - fit.mean), list(e[-r:])
    for _ in range(h):
        values.append(phi[0] @ values[:-r - 1:-1] + theta[0] @ shocks[:-r:-1])
        shocks.append(0.0)
    fw = np.array(values[-h:]) + fit.mean
    for k in range(d, 0, -1):
        last = np.diff(x, n=k - 1)[-1] if k > 1 else x[-1]
        fw = last + np.cumsum(fw)
    return fw


def error_response(fit: ArimaFit, h: int) -> np.ndarray:
    """How much the forecasts for 1 to ``h`` rows ahead rise with the latest one-step error."""
    p, d, q = fit.order
    phi, theta = _padded(fit.phi[None, :], fit.theta[None, :], max(p, q + 1))
    state, out = np.r_[1.0, theta[0]][:phi.shape[1]], np.empty(h + 1)
    for i in range(h + 1):
        out[i] = state[0]
        state = phi[0] * state[0] + np.r_[state[1:], 0.0]
    for _ in range(d):
        out = np.cumsum(out)
    return out[1:]
