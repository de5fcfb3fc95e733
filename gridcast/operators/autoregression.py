"""Least squares on a series' own lags, for every key at once, from sums that Spark adds up.

A regression on lags needs only sums of products of the series with its lagged self. Those for
different rows and lags differ by a few values at either end of the series. So one aggregate with
one row for each key holds all that regressions with any number of lags need, and solving them is
a small step on that row.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.features import _ts
from gridcast.operators.series import KEY, TS, VALUE
from gridcast.session import ship_package

UNIQUE = 1e-13  # least share of the largest eigenvalue that counts as more than rounding


def lagged_sums(series: DataFrame, lags: int, key: str = KEY, ts: str = TS,
                value: str = VALUE) -> DataFrame:
    """Per key: ``n``, ``mean``, ``sums`` of products with lags 0 to ``lags``, ``head`` and ``tail``.

    Values are taken as differences from the key's mean. ``head`` and ``tail`` are the first and
    last ``lags`` of them, or all if there are fewer.
    """
    rows, whole = Window.partitionBy(key).orderBy(ts), Window.partitionBy(key)
    d = F.col("_d")
    placed = series.select(key, ts, F.avg(value).over(whole).alias("_mean"), (
        F.col(value) - F.avg(value).over(whole)).alias("_d"), F.count(value).over(whole).alias("_n"))
    lagged = placed.select("*", F.row_number().over(rows).alias("_at"),
                           *[F.lag(d, k).over(rows).alias(f"_l{k}") for k in range(1, lags + 1)])

    def part(where) -> F.Column:
        found = F.sort_array(F.collect_list(F.when(where, F.struct("_at", "_d"))))
        return F.transform(found, lambda x: x["_d"])

    return lagged.groupBy(key).agg(
        F.count(d).alias("n"), F.any_value("_mean").alias("mean"),
        F.array(*[F.coalesce(F.sum(d * (F.col(f"_l{k}") if k else d)), F.lit(0.0))
                  for k in range(lags + 1)]).alias("sums"),
        part(F.col("_at") <= lags).alias("head"),
        part(F.col("_at") > F.col("_n") - lags).alias("tail"))


def products(sums: np.ndarray, head: np.ndarray, tail: np.ndarray, lags: int,
             start: int) -> np.ndarray:
    """Sums of products of ``[1, d(t), d(t - 1), .., d(t - lags)]`` over rows ``t >= start``.

    ``start`` is ``lags`` at least. Entry ``i, j`` follows from its upper left neighbour: the rows
    are the same but for one at either end.
    """
    out = np.zeros((lags + 2, lags + 2))
    own = out[1:, 1:]
    for k in range(lags + 1):
        own[0, k] = sums[k] - head[k:start] @ head[:max(start - k, 0)]
    for i in range(lags):
        before, last = head[start - lags:start - i][::-1], tail[len(tail) - lags:len(tail) - i][::-1]
        own[i + 1, i + 1:] = own[i, i:-1] + head[start - 1 - i] * before - tail[-1 - i] * last
    own += np.triu(own, 1).T
    # The differences from the mean add up to nothing over all rows.
    out[0, 1:] = out[1:, 0] = [-head[:start - i].sum() - tail[len(tail) - i:].sum()
                               for i in range(lags + 1)]
    return out


def solve(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solution of the normal equations ``a x = b`` and the inverse of ``a``."""
    scale = np.sqrt(a.diagonal())
    if not (scale > 0).all():
        raise ValueError("least-squares solution is not unique")
    values, axes = np.linalg.eigh(a / np.outer(scale, scale))
    if values[0] <= UNIQUE * values[-1]:
        raise ValueError("least-squares solution is not unique")
    inverse = axes / values @ axes.T / np.outer(scale, scale)
    return inverse @ b, inverse


def recursive_forecast(series: DataFrame, start, end, lags: int = 24, key: str = KEY, ts: str = TS,
                       value: str = VALUE) -> DataFrame:
    """Fit each key's rows before ``start`` on their ``lags`` and forecast those in ``[start, end)``.

    Each forecast is the newest lag of the next. Returns ``key, ts, step, yhat, status, fit_s,
    predict_s``, one row for each row to forecast. A key with fewer than ``2 lags + 1`` earlier
    rows, or without a unique solution, has a null ``yhat`` and a ``status`` that tells why.
    """
    ship_package(series.sparkSession)
    t = F.col(ts)

    def one(n: int, mean: float, sums: np.ndarray, head: np.ndarray, tail: np.ndarray,
            steps: int) -> tuple:
        begun = time.perf_counter()
        try:
            if not n >= 2 * lags + 1:
                raise ValueError(f"needs {2 * lags + 1} train rows, has {0 if n != n else int(n)}")
            found = products(sums, head, tail, lags, lags)
            found[0, 0] = n - lags
            rest = [0, *range(2, lags + 2)]
            weights, _ = solve(found[np.ix_(rest, rest)], found[rest, 1])
        except (ValueError, np.linalg.LinAlgError) as exc:
            return None, f"failed: {exc}", time.perf_counter() - begun, 0.0
        fitted = time.perf_counter()
        known = np.concatenate([tail[-lags:], np.empty(steps)])
        for i in range(lags, lags + steps):
            known[i] = weights[0] + weights[1:] @ known[i - lags:i][::-1]
        return known[lags:] + mean, "ok", fitted - begun, time.perf_counter() - fitted

    @F.pandas_udf("yhat array<double>, status string, fit_s double, predict_s double")
    def forecast(n: pd.Series, mean: pd.Series, sums: pd.Series, head: pd.Series, tail: pd.Series,
                 steps: pd.Series) -> pd.DataFrame:
        made = [one(*x) for x in zip(n, mean, sums, head, tail, steps, strict=True)]
        return pd.DataFrame(made, columns=["yhat", "status", "fit_s", "predict_s"])

    ahead = (series.where((t >= _ts(start)) & (t < _ts(end))).select(key, ts)
             .withColumn("step", F.row_number().over(Window.partitionBy(key).orderBy(ts))))
    asked = ahead.groupBy(key).agg(F.count("*").cast("int").alias("steps"))
    fits = asked.join(lagged_sums(series.where(t < _ts(start)), lags, key, ts, value), key, "left")
    fits = fits.select(key, forecast("n", "mean", "sums", "head", "tail", "steps").alias("f"))
    return ahead.join(fits, key).select(
        key, ts, "step", F.get("f.yhat", F.col("step") - 1).alias("yhat"), "f.status", "f.fit_s",
        "f.predict_s")


# --- augmented Dickey-Fuller test -------------------------------------------------------
# MacKinnon (1994) p-value polynomials for the constant-only case, one unit root:
# Phi(poly(t)) with the small-p branch for t <= -1.61, clamped outside [-18.83, 2.74].
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74
# MacKinnon (2010) critical values, constant case: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRIT = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809),
}


def _phi(z: float) -> float:
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    return _phi(sum(c * stat ** i for i, c in enumerate(coef)))


def adf_critical(nobs: int) -> dict:
    return {k: sum(c / nobs ** i for i, c in enumerate(v)) for k, v in ADF_CRIT.items()}


def _largest_lag(n: int) -> int:
    return min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)


def dickey_fuller(n: int, sums: np.ndarray, head: np.ndarray, tail: np.ndarray,
                  max_lag: int | None = None) -> tuple | None:
    """Statistic, lag and rows of the augmented Dickey-Fuller test, from :func:`lagged_sums`.

    The test regresses changes on the last value and ``p`` earlier changes. A regression of values
    on ``p + 1`` earlier values has the same residuals, and its weights less one add up to the
    weight of the last value.
    """
    most = _largest_lag(n) if max_lag is None else min(max_lag, _largest_lag(n))
    if n < 10 or most < 0 or not sums[0] > 0:
        return None

    def fit(p: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        rest = [0, *range(2, p + 3)]
        weights, inverse = solve(found[np.ix_(rest, rest)], found[rest, 1])
        return weights, inverse, found[1, 1] - weights @ found[rest, 1]

    def from_row(start: int) -> np.ndarray:
        found = products(sums, head, tail, start, start)
        found[0, 0] = n - start
        return found

    whole, best = from_row(most + 1), (math.inf, 0)
    for p in range(most + 1):
        try:
            ssr = fit(p, whole)[2]
        except ValueError:
            continue
        if ssr > 0:
            rows = n - most - 1
            best = min(best, (rows * (math.log(2 * math.pi * ssr / rows) + 1) + 2 * (p + 2), p))
    p = best[1]
    rows = n - p - 1
    try:
        weights, inverse, ssr = fit(p, from_row(p + 1))
    except ValueError:
        return None
    if rows <= p + 2 or ssr <= 0:
        return None
    error = math.sqrt(ssr / (rows - p - 2) * inverse[1:, 1:].sum())
    return (weights[1:].sum() - 1) / error, p, rows


def adf_test(series: DataFrame, key: str = KEY, ts: str = TS, value: str = VALUE,
             max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test per key (constant only, lag by Gaussian AIC).

    Lag p is chosen from 0..min(ceil(12 (n/100)^0.25), n div 2 - 2) on the rows usable at the
    largest lag, then refitted on all rows usable at p. ``max_lag`` bounds p further. Series under 10 rows or constant give nulls.
    """
    ship_package(series.sparkSession)
    names = ["statistic", "p_value", "used_lag", "nobs", *ADF_CRIT]
    longest = series.groupBy(key).count().agg(F.max("count")).first()[0] or 0

    @F.pandas_udf("statistic double, p_value double, used_lag int, nobs int, crit_1 double, "
                  "crit_5 double, crit_10 double")
    def test(n: pd.Series, sums: pd.Series, head: pd.Series, tail: pd.Series) -> pd.DataFrame:
        made = []
        for x in zip(n, sums, head, tail, strict=True):
            found = dickey_fuller(*x, max_lag)
            made.append([None] * len(names) if found is None else [
                found[0], adf_pvalue(found[0]), *found[1:], *adf_critical(found[2]).values()])
        out = pd.DataFrame(made, columns=names, dtype=float)
        return out.astype({"used_lag": "Int32", "nobs": "Int32"})

    sums = lagged_sums(series, max(_largest_lag(longest) + 1, 1), key, ts, value)
    return sums.select(key, test("n", "sums", "head", "tail").alias("t")).select(key, "t.*")
