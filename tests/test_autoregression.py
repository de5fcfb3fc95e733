"""Regressions on lags from sums, against least squares on the whole series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from gridcast.models import linear
from gridcast.operators import autoregression, smoothing
from gridcast.plans import exploration, statistics
from tests.conftest import duck
from tests.helpers import assert_same

START = dt.datetime(2031, 10, 1)


def _series(spark, arrays):
    rows = [(k, START + dt.timedelta(hours=i), float(v)) for k, x in arrays.items()
            for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")


def _ar1(n, a, seed):
    x, noise = np.zeros(n), np.random.default_rng(seed).normal(size=n)
    for i in range(1, n):
        x[i] = a * x[i - 1] + noise[i]
    return x


def _fit(x, p, start):
    """Regression of changes on the last value and ``p`` earlier changes, from row ``start`` on."""
    dx = np.diff(x)
    at = np.arange(start, len(dx))
    a = np.column_stack([np.ones(len(at)), x[at], *[dx[at - j] for j in range(1, p + 1)]])
    weights = np.linalg.lstsq(a, dx[at], rcond=None)[0]
    return weights, a, float(((dx[at] - a @ weights) ** 2).sum())


def _dickey_fuller(x):
    n = len(x)
    most = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    rows = n - 1 - most
    aic = [rows * math.log(_fit(x, p, most)[2] / rows) + 2 * (p + 2) for p in range(most + 1)]
    p = int(np.argmin(aic))
    weights, a, ssr = _fit(x, p, p)
    error = ssr / (len(a) - a.shape[1]) * np.linalg.inv(a.T @ a)[1, 1]
    return weights[1] / math.sqrt(error), p, len(a)


@pytest.fixture(scope="module")
def arrays():
    daily = np.sin(np.arange(700) / 24 * 2 * np.pi) * 40 + 1e4
    return {1: _ar1(900, 0.5, 1), 2: _ar1(2000, 1.0, 5), 3: daily + _ar1(700, 0.8, 2),
            4: _ar1(10, 0.3, 3), 5: np.ones(50), 6: np.arange(5.0), 7: _ar1(60, 0.9, 4) * 1e-6}


def test_dickey_fuller_equals_whole_regressions(spark, arrays):
    found = {r.square_id: r for r in autoregression.adf_test(_series(spark, arrays)).collect()}
    for k in (1, 2, 3, 4, 7):
        stat, lag, rows = _dickey_fuller(arrays[k])
        assert found[k].statistic == pytest.approx(stat, rel=1e-6)
        assert (found[k].used_lag, found[k].nobs) == (lag, rows)
    assert found[1].p_value < 0.01 < 0.05 < found[2].p_value
    assert all(v is None for k in (5, 6) for v in found[k][1:])


def test_dickey_fuller_without_lags_equals_sql(spark, sf001):
    found = autoregression.adf_test(exploration.hourly(spark, sf001), max_lag=0)
    assert_same(found.select("square_id", "statistic").toPandas(),
                duck(sf001).execute(statistics.DICKEY_FULLER_SQL).df())


def test_forecasts_equal_whole_regressions(spark, arrays):
    origin = START + dt.timedelta(hours=500)
    found = autoregression.recursive_forecast(_series(spark, arrays | {8: np.ones(600)}), origin,
                                              origin + dt.timedelta(hours=100), 24).toPandas()
    for k in (1, 2, 3):
        one = found[found.square_id == k].sort_values("step")
        want = linear.forecast_linear_ar(linear.fit_linear_ar(arrays[k][:500], 24), arrays[k][:500], 100)
        assert np.allclose(one.yhat, want, rtol=1e-6, atol=1e-6) and list(one.step) == list(range(1, 101))
    # A constant series has no unique solution, and others have no rows to forecast.
    assert set(found[found.square_id == 8].status.str[:6]) == {"failed"}
    assert set(found.square_id) == {1, 2, 3, 8}


def test_smoothing_equals_its_recursion(spark, arrays):
    found = smoothing.smoothed_forecast(_series(spark, arrays), 24, 30, 0.3, 0.1, 0.2).toPandas()
    for k in (1, 3, 7):
        x = arrays[k]
        first, second = x[:24].mean(), x[24:48].mean()
        level, trend, season = first, (second - first) / 24, list(x[:24] - first)
        for i in range(24, len(x)):
            old, s = level, season[i % 24]
            level = 0.3 * (x[i] - s) + 0.7 * (level + trend)
            trend = 0.1 * (level - old) + 0.9 * trend
            season[i % 24] = 0.2 * (x[i] - level) + 0.8 * s
        want = [level + h * trend + season[(len(x) + h - 1) % 24] for h in range(1, 31)]
        one = found[found.square_id == k].sort_values("step")
        assert np.allclose(one.yhat, want, rtol=1e-9)
        assert one.ts.iloc[0] == pd.Timestamp(START) + pd.Timedelta(hours=len(x))
    assert set(found.square_id) == {1, 2, 3, 5, 7}
