"""Interquartile-fence anomalies on per-key series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.features import _ts
from gridcast.operators.series import KEY, TS, VALUE, hourly_series, top_series


def iqr_fences(series: DataFrame, mult: float = 1.5, key: str = KEY, value: str = VALUE,
               approx_accuracy: int | None = None) -> DataFrame:
    """``(key, q1, q3, lower_fence, upper_fence)`` per key.

    Quartiles interpolate linearly at ``p (n - 1)`` of the sorted values
    (Spark's exact ``percentile``). With ``approx_accuracy`` the quartiles come
    from ``percentile_approx`` instead: a sketch merged map-side, whose rank
    error is at most ``n / accuracy``.
    """
    if approx_accuracy:
        q = F.percentile_approx(value, [0.25, 0.75], approx_accuracy)
    else:
        q = F.percentile(value, [0.25, 0.75])
    fences = series.groupBy(key).agg(q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return fences.select(
        key, q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(mult) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(mult) * (q3 - q1)).alias("upper_fence"))


def flag_anomalies(series: DataFrame, fences: DataFrame, key: str = KEY,
                   value: str = VALUE) -> DataFrame:
    """Adds fences and ``is_anomaly`` (strictly outside) to every series row."""
    v = F.col(value)
    return (series.join(fences.select(key, "lower_fence", "upper_fence"), key)
            .withColumn("is_anomaly", (v < F.col("lower_fence")) | (v > F.col("upper_fence"))))


def iqr_anomalies(series: DataFrame, mult: float = 1.5, key: str = KEY, ts: str = TS,
                  value: str = VALUE) -> DataFrame:
    """Only the anomalous rows, with their key's fences."""
    flagged = flag_anomalies(series, iqr_fences(series, mult, key, value), key, value)
    return flagged.where("is_anomaly").select(key, ts, value, "lower_fence", "upper_fence")


def anomaly_summary(series: DataFrame, mult: float = 1.5, key: str = KEY, ts: str = TS,
                    value: str = VALUE) -> DataFrame:
    """Per key: fences, anomaly count, largest anomaly and its (earliest) time."""
    fences = iqr_fences(series, mult, key, value)
    flagged = series.join(fences, key).withColumn(
        "_a", (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence")))
    # Largest anomalous value, earliest time on a tie: the minimum of (-value, ts).
    best = F.min(F.when(F.col("_a"), F.struct((-F.col(value)).alias("nv"), F.col(ts).alias("t"))))
    agg = flagged.groupBy(key, "q1", "q3", "lower_fence", "upper_fence").agg(
        F.count_if("_a").alias("n_anomalies"), best.alias("_best"))
    return agg.select(key, "q1", "q3", "lower_fence", "upper_fence",
                      F.col("n_anomalies").cast("bigint").alias("n_anomalies"),
                      (-F.col("_best.nv")).alias("max_anomaly"),
                      F.col("_best.t").alias("max_anomaly_ts"))


def approx_anomaly_fences(series: DataFrame, mult: float = 1.5, accuracy: int = 1000,
                          key: str = KEY, value: str = VALUE) -> DataFrame:
    """Fences from approximate quartiles, plus the count of rows outside them."""
    fences = iqr_fences(series, mult, key, value, approx_accuracy=accuracy)
    flagged = flag_anomalies(series, fences, key, value)
    counts = flagged.groupBy(key).agg(F.count_if("is_anomaly").cast("bigint").alias("n_anomalies"))
    return fences.join(counts, key).select(key, "q1", "q3", "lower_fence", "upper_fence",
                                           "n_anomalies")


def citywide_anomaly_hours(series: DataFrame, mult: float = 1.5, key: str = KEY,
                           ts: str = TS, value: str = VALUE) -> DataFrame:
    """Times where at least one key is anomalous, with the share of keys that are."""
    flagged = flag_anomalies(series, iqr_fences(series, mult, key, value), key, value)
    per_ts = flagged.groupBy(ts).agg(
        F.count_if("is_anomaly").cast("bigint").alias("n_anomalous"),
        F.count(F.lit(1)).alias("n_squares"))
    return (per_ts.where(F.col("n_anomalous") > 0)
            .withColumn("share", F.col("n_anomalous") / F.col("n_squares")))


def busiest_anomaly_hours(facts: DataFrame, mult: float = 1.5, key: str = KEY, ts: str = TS,
                          value: str = VALUE) -> DataFrame:
    """Every hourly value of the busiest key, flagged against its IQR fences.

    The busiest key comes from a distributed top-1; the one-row result is
    broadcast to filter the raw facts before resampling.
    """
    busiest = top_series(facts, 1, key, value).select(key)
    picked = facts.join(F.broadcast(busiest), key, "left_semi")
    series = hourly_series(picked, key, ts, value).select(key, ts, value)
    flagged = flag_anomalies(series, iqr_fences(series, mult, key, value), key, value)
    return flagged.select(key, ts, value, "lower_fence", "upper_fence", "is_anomaly")


def residual_anomalies(series: DataFrame, start, end=None, season: int = 24, mult: float = 1.5,
                       key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Rows from ``start`` whose seasonal one-step error is outside fences learned before it.

    The error is the value minus the value ``season`` rows earlier (the
    seasonal-naive forecast). Fences are the IQR fences of each key's errors
    on rows before ``start``; a daily peak that repeats yesterday's has a small
    error and is not flagged, a sudden event is.
    """
    w = Window.partitionBy(key).orderBy(ts)
    err = series.select(key, ts, value, (F.col(value) - F.lag(value, season).over(w)).alias("error"))
    err = err.where(F.col("error").isNotNull())
    t = F.col(ts)
    fences = iqr_fences(err.where(t < _ts(start)), mult, key, "error")
    test = err.where(t >= _ts(start)) if end is None else err.where((t >= _ts(start)) & (t < _ts(end)))
    flagged = flag_anomalies(test, fences, key, "error")
    return flagged.where("is_anomaly").select(key, ts, value, "error", "lower_fence", "upper_fence")
