"""Train/test splits, per-key scaling, lag features and supervised windows.

Lags and windows count rows of each key's series (ordered by time), not clock
hours, and all are window expressions over ``partitionBy(key).orderBy(ts)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import weekday_monday0
from gridcast.operators.series import KEY, TS, VALUE


def _ts(v) -> F.Column:
    """A zone-less timestamp literal, built from text so no session or local zone applies."""
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


def time_split(series: DataFrame, start, end=None, ts: str = TS) -> DataFrame:
    """Adds ``split``: 'train' before ``start``, 'test' in ``[start, end)``.

    Rows from ``end`` on are dropped; without ``end`` the test part is open.
    """
    t = F.col(ts)
    out = series.where(t < _ts(end)) if end is not None else series
    return out.withColumn("split", F.when(t < _ts(start), F.lit("train")).otherwise(F.lit("test")))


def minmax_scalers(series: DataFrame, fit_before, key: str = KEY, ts: str = TS,
                   value: str = VALUE) -> DataFrame:
    """Per-key ``(lo, hi, n_train)`` from the rows before ``fit_before`` only."""
    return (series.where(F.col(ts) < _ts(fit_before)).groupBy(key)
            .agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                 F.count(value).alias("n_train")))


def scaled(x, lo, hi) -> F.Column:
    """(x - lo) / (hi - lo), dividing by 1 when the range is zero; never clipped."""
    rng = hi - lo
    return (x - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscaled(s, lo, hi) -> F.Column:
    rng = hi - lo
    return s * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def minmax_scale(series: DataFrame, scalers: DataFrame, key: str = KEY,
                 value: str = VALUE, out: str = "scaled") -> DataFrame:
    """Adds ``out`` using each key's scaler; keys without a scaler are dropped."""
    return (series.join(scalers.select(key, "lo", "hi"), key)
            .withColumn(out, scaled(F.col(value), F.col("lo"), F.col("hi"))))


def lag_features(series: DataFrame, lags: int = 24, key: str = KEY, ts: str = TS,
                 value: str = VALUE, calendar: bool = True) -> DataFrame:
    """``lag_1`` (newest) .. ``lag_n`` plus calendar fields of ``ts``.

    Rows with fewer than ``lags`` earlier rows are dropped. Calendar fields:
    hour, dayofweek (Monday 0), day of month, month.
    """
    w = Window.partitionBy(key).orderBy(ts)
    cols = [F.lag(value, k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    out = series.select("*", *cols).where(F.col(f"lag_{lags}").isNotNull())
    if calendar:
        out = out.select("*", F.hour(ts).alias("hour"), weekday_monday0(ts).alias("dayofweek"),
                         F.dayofmonth(ts).alias("day"), F.month(ts).alias("month"))
    return out


def sliding_windows(series: DataFrame, window: int = 24, key: str = KEY, ts: str = TS,
                    value: str = VALUE, label: str = "label") -> DataFrame:
    """The previous ``window`` values (oldest first) as ``features`` and this value as label.

    A key with n rows gives n - window windows. ``collect_list`` over a bounded
    row frame keeps each array at ``window`` elements.
    """
    w = Window.partitionBy(key).orderBy(ts)
    feats = F.collect_list(value).over(w.rowsBetween(-window, -1))
    return (series.select(key, ts, feats.alias("features"), F.col(value).alias(label))
            .where(F.size("features") == window))


def test_windows(series: DataFrame, scalers: DataFrame, start, end=None, window: int = 144,
                 key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """One-step windows of scaled actual values for each test row.

    Windows are built over the whole scaled series (train tail, then earlier
    test rows), then only test rows in ``[start, end)`` with a full window stay.
    """
    s = minmax_scale(series, scalers, key, value, "_x")
    wins = sliding_windows(s, window, key, ts, "_x")
    t = F.col(ts)
    cond = t >= _ts(start)
    if end is not None:
        cond = cond & (t < _ts(end))
    return wins.where(cond)


def holdout_split(windows: DataFrame, frac: float = 0.8, key: str = KEY,
                  ts: str = TS) -> DataFrame:
    """Numbers each key's windows by time; the first floor(frac n) train, the rest validate."""
    w = Window.partitionBy(key).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    pos = F.row_number().over(w)
    return (windows.select("*", pos.cast("int").alias("position"), n.alias("_n"))
            .withColumn("role", F.when(F.col("position") <= F.floor(F.col("_n") * frac),
                                       F.lit("train")).otherwise(F.lit("validate")))
            .drop("_n"))
