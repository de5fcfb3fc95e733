"""Forecasts to act on: prediction intervals, and the coming week from each square's best model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.models import arima, holt_winters, runner
from gridcast.plans.exploration import hourly
from gridcast.plans.features import TEST_END, TEST_START
from gridcast.plans.forecasting import holt_winters_model, linear_ar_model
from gridcast.session import run_dir
from gridcast.sources.history import write_parquet

NORMAL_95 = 1.959964  # half the width of a 95% interval, in standard deviations
WEEK = 168  # hours
ORIGINS = (3 * WEEK, 2 * WEEK, WEEK)  # rows before the end at which past weeks start


# --- prediction intervals ---------------------------------------------------------------
def _with_spread(yhat: np.ndarray, sigma2: float, response: np.ndarray) -> np.ndarray:
    """Forecasts with the innovation variance and each step's half interval."""
    growth = np.cumsum(np.r_[1.0, response[:-1] ** 2])[:len(yhat)]
    return np.column_stack([yhat, np.full(len(yhat), sigma2), NORMAL_95 * np.sqrt(sigma2 * growth)])


def _arima_spread(task: runner.SeriesTask, timer: runner.Timer) -> np.ndarray:
    h = len(task.ts_test)
    fit = timer.fit(arima.fit_arima, task.y_train, (5, 1, 3))
    yhat = timer.predict(arima.forecast_arima, task.y_train, fit, h)
    return _with_spread(yhat, fit.sigma2, arima.error_response(fit, h))


def _holt_winters_spread(task: runner.SeriesTask, timer: runner.Timer) -> np.ndarray:
    h = len(task.ts_test)
    fit = timer.fit(holt_winters.fit_holt_winters, task.y_train, 24)
    yhat = timer.predict(holt_winters.forecast_holt_winters, fit, h)
    return _with_spread(yhat, fit.sse / fit.n, holt_winters.error_response(fit, h))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals around the ARIMA and Holt-Winters forecasts of the test week.

    A forecast h rows ahead errs by the next h innovations, each weighted by how much it
    moves later forecasts, so intervals widen with the horizon.
    """
    found = runner.run_forecasts(
        hourly(spark, data_dir, TEST_END),
        {"arima_5_1_3": ("fixed_origin", _arima_spread),
         "holt_winters": ("fixed_origin", _holt_winters_spread)},
        TEST_START, TEST_END, extra=("sigma2", "half"))
    return found.select("square_id", "model", "protocol", "ts", "step", "yhat", "sigma2",
                        (F.col("yhat") - F.col("half")).alias("lower"),
                        (F.col("yhat") + F.col("half")).alias("upper"), "status")


# --- the coming week --------------------------------------------------------------------
def _last_week(task: runner.SeriesTask, timer: runner.Timer) -> np.ndarray:
    """Every value of the last week once more."""
    runner.require(len(task.y_train) >= WEEK, f"too few rows: {len(task.y_train)}")
    return task.y_train[-WEEK:][:len(task.ts_test)]


CANDIDATES = {"holt_winters": holt_winters_model(24), "last_week": _last_week,
              "linear_ar24": linear_ar_model(24)}


def _past_week(pdf: pd.DataFrame, trial: tuple[str, int], _key) -> list[dict]:
    """One candidate's mean absolute error over the week that starts ``trial[1]`` rows before
    the end, seeing only the rows before it."""
    name, back = trial
    y, t = pdf["internet"].to_numpy(float), pdf["ts"].to_numpy("datetime64[ns]")
    origin = len(y) - back
    row = {"model": name, "origin": None, "mae": None, "status": "ok"}
    try:
        runner.require(origin > 0, f"too few rows: {len(y)}")
        row["origin"] = pd.Timestamp(t[origin])
        week = slice(origin, origin + WEEK)
        task = runner.SeriesTask(None, y[:origin], t[:origin], y[week], t[week])
        yhat = CANDIDATES[name](task, runner.Timer())
        runner.require(np.isfinite(yhat).all(), "no finite forecast")
        row["mae"] = float(np.mean(np.abs(yhat - y[week])))
    except Exception as exc:
        row["status"] = f"failed: {type(exc).__name__}: {exc}"[:200]
    return [row]


def backtests(series: DataFrame) -> DataFrame:
    """Error of every square, candidate and past week."""
    trials = [(name, back) for name in CANDIDATES for back in ORIGINS]
    return runner.run_trials(series, trials, _past_week,
                             "model string, origin timestamp_ntz, mae double, status string")


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 168 hours of every square, by the candidate with the least error in the last
    three weeks. A candidate that failed in one of them isn't considered.

    The errors of all candidates are kept in the run's folder.
    """
    folder = run_dir(spark, "forecast_next_week")
    series = write_parquet(hourly(spark, data_dir), f"{folder}/hourly")
    tried = write_parquet(backtests(series), f"{folder}/backtests")
    scores = (tried.groupBy("square_id", "model")
              .agg(F.avg("mae").alias("mae"), F.count_if(F.col("status") != "ok").alias("failed"))
              .where("failed = 0"))
    best = F.min(F.struct("mae", "model"))
    chosen = write_parquet(scores.groupBy("square_id").agg(best.alias("best")).select(
        "square_id", F.col("best.model").alias("model"), F.col("best.mae").alias("backtest_mae")),
        f"{folder}/chosen")
    found = None
    for name, fn in CANDIDATES.items():
        own = series.join(chosen.where(F.col("model") == name), "square_id", "left_semi")
        part = runner.run_forecasts(own, {name: ("fixed_origin", fn)}, None, None,
                                    future=(WEEK, "1h"))
        found = part if found is None else found.unionByName(part)
    ok = F.col("status") == "ok"
    found = found.join(chosen.drop("model"), "square_id").select(
        "square_id", "ts", "step", F.when(ok, F.col("model")).alias("model"),
        F.when(ok, F.col("yhat")).alias("yhat"),
        F.when(ok, F.col("backtest_mae")).alias("backtest_mae"), "status")
    step = F.explode(F.sequence(F.lit(1), F.lit(WEEK)))
    none = (series.join(chosen, "square_id", "left_anti").groupBy("square_id")
            .agg(F.max("ts").alias("last")).select("square_id", "last", step.alias("step"))
            .select("square_id", F.timestamp_add("HOUR", F.col("step"), F.col("last")).alias("ts"),
                    "step", F.lit(None).cast("string").alias("model"),
                    F.lit(None).cast("double").alias("yhat"),
                    F.lit(None).cast("double").alias("backtest_mae"),
                    F.lit("failed: no candidate forecast all past weeks").alias("status")))
    return found.unionByName(none)
