"""Scoring forecasts against actuals, and the reports built on the scores.

Forecast tables share one schema: ``(key, model, protocol, ts, step, yhat,
status, fit_s, predict_s)``. Scores are joins on ``(key, ts)`` and grouped
aggregates; a failed model gets NULL errors, never 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.features import _ts
from gridcast.operators.series import KEY, TS, VALUE

MAPE_EPS = 1e-6


def stand_in_forecasts(series: DataFrame, start, end, key: str = KEY, ts: str = TS,
                       value: str = VALUE) -> DataFrame:
    """Two baseline forecasts for every test row in ``[start, end)``.

    'naive_24' (one step): the actual value 24 rows earlier, absent when there
    is none. 'last_value' (fixed origin): the key's last value before ``start``.
    Both come from one pass of one window (a lag, and a running last value of
    the train rows), then one explode emits a row per model.
    """
    w = Window.partitionBy(key).orderBy(ts)
    t = F.col(ts)
    is_train = t < _ts(start)
    last_train = F.last(F.when(is_train, F.col(value)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    test_pos = F.sum((~is_train).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    marked = series.select(key, ts, F.lag(value, 24).over(w).alias("_n24"),
                           last_train.alias("_last"), test_pos.cast("int").alias("step"))
    test = marked.where(~is_train & (t < _ts(end)))
    models = F.array(
        F.struct(F.lit("naive_24").alias("model"), F.lit("one_step").alias("protocol"),
                 F.col("_n24").alias("yhat")),
        F.struct(F.lit("last_value").alias("model"), F.lit("fixed_origin").alias("protocol"),
                 F.col("_last").alias("yhat")))
    out = test.select(key, ts, "step", F.explode(models).alias("_m")).where(F.col("_m.yhat").isNotNull())
    return out.select(
        key, "_m.model", "_m.protocol", ts, "step", "_m.yhat", F.lit("ok").alias("status"),
        F.lit(None).cast("double").alias("fit_s"), F.lit(None).cast("double").alias("predict_s"))


def forecast_metrics(actual: DataFrame, forecasts: DataFrame, key: str = KEY, ts: str = TS,
                     value: str = VALUE) -> DataFrame:
    """Per key and model over forecasts joined to actuals: n, MAE, RMSE, MAPE.

    MAPE = 100 mean(|(y - yhat) / (y + 1e-6)|); rows with NULL yhat do not count.
    """
    j = forecasts.where(F.col("yhat").isNotNull()).join(actual.select(key, ts, value), [key, ts])
    e = F.col(value) - F.col("yhat")
    return j.groupBy(key, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.abs(e / (F.col(value) + MAPE_EPS)))).alias("mape"))


def performance_table(actual: DataFrame, forecasts: DataFrame, key: str = KEY, ts: str = TS,
                      value: str = VALUE) -> DataFrame:
    """One row per key and model: errors, timings and rank by MAE within protocol.

    rank = 1 + models of the same key and protocol with smaller MAE (ties
    share); models without usable forecasts keep NULL errors and NULL rank.
    """
    models = forecasts.groupBy(key, "model").agg(
        F.first("protocol").alias("protocol"),
        F.max("fit_s").alias("fit_s"), F.max("predict_s").alias("predict_s"))
    scores = forecast_metrics(actual, forecasts, key, ts, value)
    t = models.join(scores, [key, "model"], "left")
    w = Window.partitionBy(key, "protocol").orderBy(F.asc_nulls_last("mae"))
    rank = F.when(F.col("mae").isNotNull(), F.rank().over(w)).cast("int")
    return t.select(key, "model", "protocol", "mae", "rmse", "mape", "fit_s", "predict_s",
                    rank.alias("rank"))


def failure_analysis(actual: DataFrame, forecasts: DataFrame, at: DataFrame, key: str = KEY,
                     ts: str = TS, value: str = VALUE) -> DataFrame:
    """Each model at a chosen time per key: actual, prediction and errors.

    ``at`` holds ``(key, ts)``, for example each key's largest anomaly.
    pct_error = 100 |error| / actual, NULL at a zero actual.
    """
    picked = at.select(key, ts).where(F.col(ts).isNotNull())
    j = (forecasts.join(picked, [key, ts]).join(actual.select(key, ts, value), [key, ts]))
    err = F.abs(F.col(value) - F.col("yhat"))
    return j.select(key, "model", ts, F.col(value).alias("actual"), "yhat",
                    err.alias("abs_error"),
                    F.when(F.col(value) != 0, 100 * err / F.col(value)).alias("pct_error"))


def forecast_vs_actual(actual: DataFrame, forecasts: DataFrame, models: list[str],
                       key: str = KEY, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Actuals beside each model's prediction, one column per model in ``models``."""
    wide = forecasts.groupBy(key, ts).pivot("model", models).agg(F.first("yhat"))
    return (actual.select(key, ts, F.col(value).alias("actual"))
            .join(wide, [key, ts], "left")
            .select(key, ts, "actual", *models))


def experiment_log(trials: DataFrame, key: str = KEY) -> DataFrame:
    """All trials with ``is_best`` per key and model (and ``d`` for ARIMA).

    ARIMA trials rank by AIC within the same differencing order (ties to the
    smaller p, then q); network trials by validation MAE (ties to the earlier
    trial). Failed trials are never best.
    """
    ok = F.col("status") == "ok"
    score = F.when(F.col("aic").isNotNull(), F.col("aic")).otherwise(F.col("val_mae"))
    group = [key, "model", F.coalesce(F.col("d"), F.lit(-1))]
    w = Window.partitionBy(*group).orderBy(F.when(ok & score.isNotNull(), 0).otherwise(1),
                                           score, "p", "q", "trial")
    return (trials.withColumn("_r", F.row_number().over(w))
            .withColumn("is_best", ok & score.isNotNull() & (F.col("_r") == 1))
            .select(key, "model", "params", "aic", "val_mae", "fit_s", "status", "is_best"))
