"""Time-series statistics computed for every key at once.

Rolling windows, autocorrelation and decomposition are window and aggregate
expressions over ``Window.partitionBy(key).orderBy(ts)``, so each key is sorted
inside its own task and no step sees the whole table. Only the partial
autocorrelation recursion runs as an Arrow-batched pandas UDF, over one small
array per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.series import KEY, TS, VALUE
from gridcast.session import ship_package

Z95 = 1.96


def rolling_stats(series: DataFrame, window: int = 24, key: str = KEY, ts: str = TS,
                  value: str = VALUE) -> DataFrame:
    """Trailing mean and sample deviation over ``window`` rows, null until full."""
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(-(window - 1), 0)
    full = F.count(value).over(w) == window
    return series.select(key, ts, value,
                         F.when(full, F.avg(value).over(w)).alias("rolling_mean"),
                         F.when(full, F.stddev_samp(value).over(w)).alias("rolling_std"))


def _lag_products(series: DataFrame, lags: int, key: str, ts: str, value: str) -> DataFrame:
    """Per key: n and the array of centred lag products S_0..S_lags in one pass.

    S_k = sum over t > k of (x_t - m)(x_{t-k} - m). All lags are taken over
    the same window spec, then summed by one aggregate; no row is exploded.
    """
    w = Window.partitionBy(key).orderBy(ts)
    centred = series.select(key, ts, (F.col(value) - F.avg(value).over(Window.partitionBy(key)))
                            .alias("_d"))
    d = F.col("_d")
    # Window functions cannot nest inside aggregates, so materialise the lags first.
    lagged = centred.select(key, d, *[F.lag(d, k).over(w).alias(f"_l{k}") for k in range(1, lags + 1)])
    sums = [F.sum(d * d)] + [F.sum(d * F.col(f"_l{k}")) for k in range(1, lags + 1)]
    return lagged.groupBy(key).agg(F.count(d).alias("n"), F.array(*sums).alias("_s"))


def acf(series: DataFrame, lags: int = 72, key: str = KEY, ts: str = TS,
        value: str = VALUE) -> DataFrame:
    """Autocorrelation at lags 0..min(lags, n - 1) with a Bartlett 95% band.

    r_k = S_k / S_0 (not ``corr`` of lagged pairs). half_width at lag k is
    1.96 sqrt((1 + 2 sum_{j<k} r_j^2) / n), 0 at lag 0. A constant series has
    null r and band.
    """
    prods = _lag_products(series, lags, key, ts, value)
    s0 = F.col("_s")[0]
    r = F.transform("_s", lambda s: F.when(s0 != 0, s / s0))
    cum = F.transform(r, lambda x, i: F.aggregate(
        F.slice(r, 2, F.greatest(i - 1, F.lit(0))), F.lit(0.0), lambda acc, y: acc + y * y))
    rows = prods.select(key, "n", F.arrays_zip(r.alias("acf"), cum.alias("c")).alias("_z"))
    out = rows.select(key, "n", F.posexplode("_z").alias("lag", "_e"))
    band = F.when(F.col("lag") == 0, F.when(F.col("_e.acf").isNotNull(), F.lit(0.0))).otherwise(
        F.lit(Z95) * F.sqrt((1 + 2 * F.col("_e.c")) / F.col("n")))
    return (out.where(F.col("lag") <= F.col("n") - 1)
            .select(key, F.col("lag").cast("int").alias("lag"), F.col("_e.acf").alias("acf"),
                    F.when(F.col("_e.acf").isNotNull(), band).alias("half_width")))


def _durbin_levinson(r: np.ndarray, k_max: int) -> np.ndarray:
    """PACF phi_kk for k = 1..k_max from autocorrelations r_0..r_k_max."""
    out = np.empty(k_max)
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, k_max + 1):
        a = (r[k] - np.dot(phi, r[1:k][::-1])) / v if k > 1 else r[1]
        phi = np.concatenate([phi - a * phi[::-1], [a]])
        v *= (1.0 - a * a)
        out[k - 1] = a
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf_udf(sums: pd.Series, n: pd.Series) -> pd.Series:
    res = []
    for s, m in zip(sums, n):
        k_max = min(len(s) - 1, int(m) // 2 - 1)
        s = np.asarray(s, dtype=float)
        if k_max < 1:
            res.append([])
        elif s[0] == 0:
            res.append([None] * k_max)
        else:
            res.append(_durbin_levinson(s / s[0], k_max).tolist())
    return pd.Series(res)


def pacf(series: DataFrame, lags: int = 72, key: str = KEY, ts: str = TS,
         value: str = VALUE) -> DataFrame:
    """Yule-Walker partial autocorrelation at lags 1..min(lags, n div 2 - 1).

    Uses the unadjusted r_k of :func:`acf`; the Durbin-Levinson recursion is a
    pandas UDF over the per-key array of lag sums. Band 1.96 / sqrt(n).
    """
    ship_package(series.sparkSession)
    prods = _lag_products(series, lags, key, ts, value)
    out = prods.select(key, "n", F.posexplode(_pacf_udf("_s", "n")).alias("_i", "pacf"))
    return out.select(key, (F.col("_i") + 1).cast("int").alias("lag"), "pacf",
                      (F.lit(Z95) / F.sqrt("n")).alias("half_width"))


# --- seasonal decomposition -----------------------------------------------------------
def seasonal_decompose(series: DataFrame, period: int, key: str = KEY, ts: str = TS,
                       value: str = VALUE, min_rows: int | None = None) -> DataFrame:
    """Additive decomposition of each key's rows (moving-average method).

    Trend is a centred moving average over ``period`` rows (``period + 1``
    with half-weight ends when even), null for ``period div 2`` rows at each
    end. Seasonal is the mean detrended value per position mod ``period``,
    centred to sum to zero; residual = observed - trend - seasonal. Keys with
    fewer than ``min_rows`` rows (default: two full periods) are left out.
    """
    w = Window.partitionBy(key).orderBy(ts)
    h = period // 2
    x = F.col(value)
    pos = series.select(key, ts, x.alias("observed"),
                        (F.row_number().over(w) - 1).cast("int").alias("position"),
                        F.count(x).over(Window.partitionBy(key)).alias("_n"))
    pos = pos.where(F.col("_n") >= (min_rows or 2 * period))
    wp = Window.partitionBy(key).orderBy("position")
    o = F.col("observed")
    total = F.sum(o).over(wp.rowsBetween(-h, h))
    first, last = F.lag(o, h).over(wp), F.lead(o, h).over(wp)
    if period % 2 == 0:
        trend = (total - 0.5 * first - 0.5 * last) / period
    else:
        trend = total / period
    trended = pos.withColumn("trend", F.when(first.isNotNull() & last.isNotNull(), trend)) \
        .withColumn("_phase", F.col("position") % period)
    phase_means = (trended.groupBy(key, "_phase")
                   .agg(F.avg(F.col("observed") - F.col("trend")).alias("_pm")))
    seasonal = phase_means.select(
        key, "_phase", (F.col("_pm") - F.avg("_pm").over(Window.partitionBy(key))).alias("seasonal"))
    out = trended.join(seasonal, [key, "_phase"])
    return out.select(key, "position", ts, "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("residual"))


def first_rows(facts: DataFrame, n: int, key: str = KEY, ts: str = TS) -> DataFrame:
    """The ``n`` earliest rows per key, as a per-key group limit."""
    w = Window.partitionBy(key).orderBy(ts)
    return facts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def clean_rows(facts: DataFrame, value: str = VALUE) -> DataFrame:
    """Rows whose measure is present, as double."""
    v: Column = F.col(value).cast("double")
    return facts.where(v.isNotNull() & ~F.isnan(v)).withColumn(value, v)
