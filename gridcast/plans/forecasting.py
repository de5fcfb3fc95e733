"""Forecasting jobs: per-square models over the test week, tuning and benchmarks.

Every square's hourly series is split at the forecast origin; each model is a
NumPy routine run per square by :mod:`gridcast.models.runner` (one task fits
its own squares). Forecasts share one schema keyed by model, so scoring and
reports are plain joins and aggregates.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.models import arima, holt_winters, linear, mlp, recurrent, runner, trees
from gridcast.operators import anomalies, autoregression, evaluate, features, series, smoothing
from gridcast.plans.exploration import HOURLY_CTE, history, hourly
from gridcast.plans.features import TEST_END, TEST_START
from gridcast.session import run_dir
from gridcast.sources.history import read_table, write_parquet, write_report

WINDOW = 24


# --- model functions (run inside tasks) ------------------------------------------------
def _scaler(y_train: np.ndarray):
    lo, hi = float(np.min(y_train)), float(np.max(y_train))
    div = (hi - lo) or 1.0
    return lo, div


def arima_model(order):
    """Per-series ARIMA fit on training values, forecasting every test row."""
    def fn(task: runner.SeriesTask, timer: runner.Timer):
        fit = timer.fit(arima.fit_arima, task.y_train, order)
        return timer.predict(arima.forecast_arima, task.y_train, fit, len(task.ts_test))
    return fn


def holt_winters_model(period: int = 24):
    """Per-series additive Holt-Winters fit with the given season length."""
    def fn(task, timer):
        fit = timer.fit(holt_winters.fit_holt_winters, task.y_train, period)
        return timer.predict(holt_winters.forecast_holt_winters, fit, len(task.ts_test))
    return fn


def linear_ar_model(lags: int = 24):
    """Per-series linear autoregression on lags, forecast recursively."""
    def fn(task, timer):
        coef = timer.fit(linear.fit_linear_ar, task.y_train, lags)
        return timer.predict(linear.forecast_linear_ar, coef, task.y_train, len(task.ts_test))
    return fn


def mlp_model(hidden, alpha: float = 1e-3, window: int = WINDOW):
    """Per-series network on scaled windows, forecast recursively and unscaled."""
    def fn(task, timer):
        lo, div = _scaler(task.y_train)
        s = (task.y_train - lo) / div
        runner.require(len(s) > window + 10, f"too few train rows: {len(s)}")
        X, y = linear.lag_matrix(s, window)
        net = timer.fit(mlp.fit_mlp, X[:, ::-1], y, hidden, alpha)
        out = timer.predict(linear.recursive, lambda w, _: net.predict(w[None, :])[0], s,
                            len(task.ts_test), window)
        return out * div + lo
    return fn


def _calendar(ts: np.ndarray) -> np.ndarray:
    t = pd.DatetimeIndex(ts)
    return np.column_stack([t.hour, t.dayofweek, t.day, t.month]).astype(float)


def gbt_model(n_trees: int = 100, depth: int = 5, lr: float = 0.1, lags: int = WINDOW):
    """Per-series boosted trees on scaled lags and target-hour calendar fields, recursive."""
    def fn(task, timer):
        lo, div = _scaler(task.y_train)
        s = (task.y_train - lo) / div
        runner.require(len(s) > lags + 1, f"too few train rows: {len(s)}")
        X, y = linear.lag_matrix(s, lags)
        Xf = np.column_stack([X, _calendar(task.ts_train[lags:])])
        model = timer.fit(trees.fit_boosted, Xf, y, n_trees, depth, lr)
        cal = _calendar(task.ts_test)
        out = timer.predict(linear.recursive,
                            lambda w, i: model.predict(np.r_[w[::-1], cal[i]][None, :])[0],
                            s, len(task.ts_test), lags)
        return out * div + lo
    return fn


def _pack(fit: arima.ArimaFit) -> np.ndarray:
    return np.r_[fit.free, fit.hess_inv.ravel()]


def _unpack(state: np.ndarray, order) -> arima.ArimaFit:
    k = int(round((np.sqrt(1 + 4 * len(state)) - 1) / 2))
    return arima.ArimaFit(order, None, None, 0.0, 0.0, 0.0, 0.0, state[:k], 0,
                          state[k:].reshape(k, k))


def walk_forward_first_fit(order):
    """The first fit of a walk-forward run, on the training rows only."""
    def first(y_train: np.ndarray):
        return _pack(arima.fit_arima(y_train, order))
    return first


def recurrent_model(cell: str, window: int = 144, units=(64, 32), epochs: int = 50):
    """One step ahead on windows of scaled actual values (train tail, then test rows).

    Test rows with fewer than ``window`` earlier rows get no forecast.
    """
    def fn(task, timer):
        lo, div = _scaler(task.y_train)
        s = (np.r_[task.y_train, task.y_test] - lo) / div
        n_tr = len(task.y_train)
        runner.require(n_tr > window + 10, f"too few train rows for {window}-row windows: {n_tr}")
        X = np.stack([s[i - window:i] for i in range(window, n_tr)])
        net = timer.fit(recurrent.fit_recurrent, X, s[window:n_tr], cell, units, 0.2, epochs)
        out = np.full(len(task.y_test), np.nan)
        rows = [i for i in range(n_tr, len(s)) if i >= window]
        if rows:
            Xt = np.stack([s[i - window:i] for i in rows])
            out[np.array(rows) - n_tr] = timer.predict(net.predict, Xt)
        return out * div + lo
    return fn


def walk_forward_step(order):
    """Refit on the history before each origin, starting from earlier fits."""
    def fit_new(hist):
        try:
            return arima.fit_arima(hist, order)
        except Exception as exc:
            return exc

    def steps(y: np.ndarray, ends: list, states: list, timer: runner.Timer):
        warm = [i for i, s in enumerate(states) if s is not None]
        fits = dict(zip(warm, timer.fit(arima.refit, y, [ends[i] for i in warm], order,
                                        [_unpack(states[i], order) for i in warm])
                        if warm else [], strict=True))
        out = []
        for i, end in enumerate(ends):
            fit = fits[i] if i in fits else timer.fit(fit_new, y[:end])
            out.append((fit, states[i]) if isinstance(fit, Exception) else
                       (timer.predict(arima.forecast_arima, y[:end], fit, 1)[0], _pack(fit)))
        return out
    return steps


# --- single-model jobs ----------------------------------------------------------------
def _fixed(spark, data_dir, name, protocol, fn) -> DataFrame:
    return runner.run_forecasts(hourly(spark, data_dir, TEST_END), {name: (protocol, fn)},
                                TEST_START, TEST_END)


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-origin ARIMA(5,1,3) forecast of the test week per square."""
    return _fixed(spark, data_dir, "arima_5_1_3", "fixed_origin", arima_model((5, 1, 3)))


def forecast_arima_515(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-origin ARIMA(5,1,5) forecast of the test week per square."""
    return _fixed(spark, data_dir, "arima_5_1_5", "fixed_origin", arima_model((5, 1, 5)))


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-origin Holt-Winters forecast of the test week per square."""
    return _fixed(spark, data_dir, "holt_winters", "fixed_origin", holt_winters_model(24))


def forecast_day_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 hours after each square's last data, by Holt-Winters smoothing with given weights.

    A plain forecast to judge fitted models by, and quick enough to run after every ingest.
    """
    return smoothing.smoothed_forecast(hourly(spark, data_dir), 24, 24, 0.3, 0.05, 0.1)


FORECAST_DAY_SMOOTHED_SQL = f"""WITH RECURSIVE {HOURLY_CTE},
s AS (SELECT square_id, ts, internet AS x, row_number() OVER (PARTITION BY square_id ORDER BY ts) AS i
      FROM hourly),
begun AS (SELECT square_id, count(*) AS n, max(ts) AS last_ts, avg(x) FILTER (i <= 24) AS a,
            avg(x) FILTER (i BETWEEN 25 AND 48) AS b, list(x ORDER BY i) FILTER (i <= 24) AS xs
          FROM s GROUP BY 1 HAVING count(*) >= 48),
f AS (SELECT square_id, 24::BIGINT AS i, a AS level, (b - a) / 24 AS trend,
        list_transform(xs, lambda v: v - a) AS season FROM begun
      UNION ALL
      SELECT f.square_id, s.i, 0.3 * (s.x - season[1]) + 0.7 * (level + trend),
        0.05 * (0.3 * (s.x - season[1]) + 0.7 * (level + trend) - level) + 0.95 * trend,
        list_append(season[2:], 0.1 * (s.x - 0.3 * (s.x - season[1]) - 0.7 * (level + trend))
                                + 0.9 * season[1])
      FROM f JOIN s ON s.square_id = f.square_id AND s.i = f.i + 1)
SELECT square_id, last_ts + to_hours(h::INT) AS ts, h::INT AS step, level + h * trend + season[h] AS yhat
FROM f JOIN begun USING (square_id), (SELECT range AS h FROM range(1, 25)) WHERE f.i = begun.n"""


def recursive_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive forecast from a 24-lag linear autoregression per square."""
    found = autoregression.recursive_forecast(hourly(spark, data_dir, TEST_END), TEST_START, TEST_END)
    return found.select("square_id", F.lit("linear_ar24").alias("model"),
                        F.lit("recursive").alias("protocol"), "ts", "step", "yhat", "status",
                        "fit_s", "predict_s")


def forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive boosted-tree forecast of the test week per square."""
    return _fixed(spark, data_dir, "gbt", "recursive", gbt_model())


def forecast_mlp_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive one-hidden-layer network forecast per square."""
    return _fixed(spark, data_dir, "mlp_shallow", "recursive", mlp_model((64,)))


def forecast_mlp_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive three-hidden-layer network forecast per square."""
    return _fixed(spark, data_dir, "mlp_deep", "recursive", mlp_model((64, 32, 16)))


def forecast_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step LSTM forecasts through the test week per square."""
    return _fixed(spark, data_dir, "lstm", "one_step", recurrent_model("lstm"))


def forecast_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step GRU forecasts through the test week per square."""
    return _fixed(spark, data_dir, "gru", "one_step", recurrent_model("gru"))


def walk_forward_arma(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step ARMA(5,5) forecasts, refitted on all history before each test hour."""
    return runner.run_walk_forward(hourly(spark, data_dir, TEST_END), "walk_forward_arma_5_0_5", "one_step",
                                   walk_forward_first_fit((5, 0, 5)), walk_forward_step((5, 0, 5)),
                                   TEST_START, TEST_END)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters on each square's whole hourly history, 24 hours ahead."""
    return runner.run_forecasts(hourly(spark, data_dir),
                                {"holt_winters": ("fixed_origin", holt_winters_model(24))},
                                None, None, future=(24, "1h"))


# --- pooled boosted trees on Spark ML -------------------------------------------------
def score_gbt_pooled_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Spark ML GBT over all squares' scaled lags; scored one step ahead on test rows.

    Training is distributed by Spark ML over the train rows of every square.
    Test rows of a square without train rows have no scaler: they are kept
    with status 'failed' and a NULL forecast.
    """
    s = features.time_split(hourly(spark, data_dir, TEST_END), TEST_START, TEST_END)
    # Step = position among all of the square's test rows, numbered before rows without
    # 24 earlier rows drop out.
    test_pos = F.sum((F.col("split") == "test").cast("int")).over(
        Window.partitionBy("square_id").orderBy("ts"))
    s = s.withColumn("_step", F.when(F.col("split") == "test", test_pos))
    sc = features.minmax_scalers(s, TEST_START)
    scaled = s.join(sc.select("square_id", "lo", "hi"), "square_id", "left").withColumn(
        "_x", features.scaled(F.col("internet"), F.col("lo"), F.col("hi")))
    lagged = features.lag_features(scaled.withColumn("_v", F.col("internet")), WINDOW, value="_v")
    lagged = lagged.select("square_id", "ts", "split", "_step", "lo", "hi", "_x", "hour", "dayofweek",
                           "day",
                           "month", *[features.scaled(F.col(f"lag_{k}"), F.col("lo"), F.col("hi"))
                                      .alias(f"lag_{k}") for k in range(1, WINDOW + 1)])
    cols = [f"lag_{k}" for k in range(1, WINDOW + 1)] + ["hour", "dayofweek", "day", "month"]
    data = VectorAssembler(inputCols=cols, outputCol="features",
                           handleInvalid="keep").transform(lagged)
    train = data.where("split = 'train' AND lo IS NOT NULL").select(
        "features", F.col("_x").alias("label"))
    t0 = time.perf_counter()
    model = GBTRegressor(maxIter=100, maxDepth=5, stepSize=0.1, seed=42,
                         lossType="squared").fit(train)
    fit_s = time.perf_counter() - t0
    test = data.where("split = 'test'")
    pred = model.transform(test)
    ok = F.col("lo").isNotNull()
    yhat = F.when(ok, features.unscaled(F.col("prediction"), F.col("lo"), F.col("hi")))
    return pred.select("square_id", F.lit("gbt_pooled").alias("model"),
                       F.lit("one_step").alias("protocol"), "ts", F.col("_step").cast("int").alias("step"),
                       yhat.alias("yhat"),
                       F.when(ok, F.lit("ok")).otherwise(F.lit("failed: no train rows")).alias("status"),
                       F.lit(fit_s).alias("fit_s"), F.lit(None).cast("double").alias("predict_s"))


# --- tuning -----------------------------------------------------------------------------
# By d, as orders with the same d start from each other's fits.
ARIMA_GRID = [[(p, d, q) for p in (1, 3, 5) for q in (1, 3, 5)] for d in (0, 1)]
MLP_GRID = ([("mlp_shallow", (h,), a) for h in (32, 64, 128) for a in (1e-4, 1e-3)]
            + [("mlp_deep", h, a) for h in ((64, 32, 16), (128, 64, 32)) for a in (1e-4, 1e-3)])


def _train_values(pdf: pd.DataFrame) -> np.ndarray:
    t = pdf["ts"].to_numpy(dtype="datetime64[ns]")
    return pdf["internet"].to_numpy(float)[t < np.datetime64(pd.Timestamp(TEST_START))]


def _arima_trial(pdf, orders, _key):
    t0 = time.perf_counter()
    fits = arima.fit_orders(_train_values(pdf), orders)
    # The orders are fitted together: each gets an equal share of the time.
    fit_s, out = (time.perf_counter() - t0) / len(orders), []
    for p, d, q in orders:
        fit = fits[p, d, q]
        failed = isinstance(fit, Exception)
        out.append({"p": p, "d": d, "q": q, "aic": None if failed else fit.aic, "fit_s": fit_s,
                    "status": f"failed: {type(fit).__name__}: {fit}"[:200] if failed else "ok"})
    return out


def _mlp_trial(pdf, trial, _key):
    name, hidden, alpha = trial
    y = _train_values(pdf)
    t0 = time.perf_counter()
    try:
        lo, div = _scaler(y)
        X, target = linear.lag_matrix((y - lo) / div, WINDOW)
        cut = int(np.floor(0.8 * len(X)))
        runner.require(cut >= 10 and len(X) - cut >= 1, f"too few windows: {len(X)}")
        net = mlp.fit_mlp(X[:cut, ::-1], target[:cut], hidden, alpha)
        val = float(np.mean(np.abs(net.predict(X[cut:, ::-1]) - target[cut:])))
        status = "ok"
    except Exception as exc:
        val, status = None, f"failed: {type(exc).__name__}: {exc}"[:200]
    return [{"val_mae": val, "fit_s": time.perf_counter() - t0, "status": status}]


def tune_arima_trials(hourly_df: DataFrame) -> DataFrame:
    """AIC and fit time of 18 ARIMA orders per square on training hours."""
    s = hourly_df.where(F.col("ts") < features._ts(TEST_START))
    out = runner.run_trials(s, ARIMA_GRID, _arima_trial, "p int, d int, q int, aic double, "
                            "fit_s double, status string")
    return out.select("square_id", F.lit("arima").alias("model"),
                      F.format_string("%d,%d,%d", "p", "d", "q").alias("params"),
                      "d", "p", "q", "trial", "aic", "fit_s", "status")


def _best_flag(trials: DataFrame) -> DataFrame:
    return evaluate.experiment_log(trials)


def tune_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARIMA order search per square with the best order per d flagged."""
    # Stored, as flagging the best reads the trials more than once.
    t = write_parquet(tune_arima_trials(hourly(spark, data_dir, TEST_START)),
                      run_dir(spark, "tune_arima") + "/trials")
    logged = _best_flag(t.withColumn("val_mae", F.lit(None).cast("double")))
    return (logged.join(t.select("square_id", "params", "d"), ["square_id", "params"])
            .select("square_id", "model", "params", "d", "aic", "fit_s", "status", "is_best"))


def _mlp_params(hidden, alpha) -> str:
    return f"hidden={','.join(str(h) for h in hidden)};alpha={alpha:g}"


def tune_mlp_trials(hourly_df: DataFrame) -> DataFrame:
    """Validation MAE of 10 network settings per square on training windows."""
    s = hourly_df.where(F.col("ts") < features._ts(TEST_START))
    out = runner.run_trials(s, MLP_GRID, _mlp_trial, "val_mae double, fit_s double, status string")
    names = F.array(*[F.lit(m) for m, _, _ in MLP_GRID])
    params = F.array(*[F.lit(_mlp_params(h, a)) for _, h, a in MLP_GRID])
    return out.select("square_id", F.element_at(names, F.col("trial") + 1).alias("model"),
                      F.element_at(params, F.col("trial") + 1).alias("params"),
                      F.lit(None).cast("int").alias("d"), F.lit(None).cast("int").alias("p"),
                      F.lit(None).cast("int").alias("q"), "trial", "val_mae", "fit_s", "status")


def tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network search per square with the best setting per model flagged."""
    t = tune_mlp_trials(hourly(spark, data_dir, TEST_START)).withColumn("aic", F.lit(None).cast("double"))
    return _best_flag(t).select("square_id", "model", "params", "val_mae", "fit_s", "status",
                                "is_best")


def _experiment_log(hourly_df: DataFrame) -> DataFrame:
    a = tune_arima_trials(hourly_df).withColumn("val_mae", F.lit(None).cast("double"))
    m = tune_mlp_trials(hourly_df).withColumn("aic", F.lit(None).cast("double"))
    return _best_flag(a.unionByName(m))


def experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ARIMA and network trial in one table with the best trials flagged; saved as CSV."""
    log = write_parquet(_experiment_log(hourly(spark, data_dir, TEST_START)),
                        run_dir(spark, "experiment_log") + "/table")
    write_report(log, run_dir(spark, "experiment_log") + "/report_csv",
                 ["square_id", "model", "params"])
    return log


# --- benchmark jobs -------------------------------------------------------------------
def benchmark_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest square plus watch-list squares that have history."""
    facts = history(spark, data_dir)
    busiest = series.top_series(facts, 1).select("square_id")
    watch = read_table(spark, data_dir, "watch_squares").select("square_id")
    present = watch.join(facts.select("square_id"), "square_id", "left_semi")
    return busiest.unionByName(present).distinct()


def _benchmark(spark: SparkSession, data_dir: str, job: str, fixed: dict,
               walk_forward: dict | None = None, tune: bool = False) -> DataFrame:
    folder = run_dir(spark, job)
    squares = benchmark_squares(spark, data_dir)
    s = series.select_series(hourly(spark, data_dir), squares)
    s = write_parquet(s, f"{folder}/hourly")
    parts = []
    if fixed:
        parts.append(runner.run_forecasts(s, fixed, TEST_START, TEST_END))
    for name, (protocol, first, step) in (walk_forward or {}).items():
        parts.append(runner.run_walk_forward(s, name, protocol, first, step, TEST_START, TEST_END))
    forecasts = parts[0]
    for p in parts[1:]:
        forecasts = forecasts.unionByName(p)
    forecasts = write_parquet(forecasts, f"{folder}/forecasts")
    if tune:
        log = write_parquet(_experiment_log(s), f"{folder}/trial_log")
        write_report(log, f"{folder}/trial_log_csv", ["square_id", "model", "params"])
    t = F.col("ts")
    actual = s.where((t >= features._ts(TEST_START)) & (t < features._ts(TEST_END)))
    perf = write_parquet(evaluate.performance_table(actual, forecasts), f"{folder}/performance")
    write_report(perf, f"{folder}/performance_csv", ["square_id", "protocol", "rank", "model"])
    at = anomalies.anomaly_summary(s).select("square_id", F.col("max_anomaly_ts").alias("ts"))
    evaluate.failure_analysis(actual, forecasts, at).write.parquet(f"{folder}/failure_analysis")
    return perf


def forecast_benchmark_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, forecast, score and report ARIMA and the two networks."""
    return _benchmark(spark, data_dir, "forecast_benchmark_mlp", {
        "arima_5_1_3": ("fixed_origin", arima_model((5, 1, 3))),
        "mlp_shallow": ("recursive", mlp_model((64,))),
        "mlp_deep": ("recursive", mlp_model((64, 32, 16))),
    }, tune=True)


def forecast_benchmark_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, score and report ARIMA(5,1,5), Holt-Winters and boosted trees."""
    return _benchmark(spark, data_dir, "forecast_benchmark_classic", {
        "arima_5_1_5": ("fixed_origin", arima_model((5, 1, 5))),
        "holt_winters": ("fixed_origin", holt_winters_model(24)),
        "gbt": ("recursive", gbt_model()),
    })


def forecast_benchmark_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast, score and report walk-forward ARMA, LSTM and GRU."""
    return _benchmark(spark, data_dir, "forecast_benchmark_recurrent", {
        "lstm": ("one_step", recurrent_model("lstm")),
        "gru": ("one_step", recurrent_model("gru")),
    }, walk_forward={"walk_forward_arma_5_0_5": ("one_step", walk_forward_first_fit((5, 0, 5)),
                                                 walk_forward_step((5, 0, 5)))})


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model to use by default: the inexpensive models and the two stand-ins run on
    every square over the test week, ranked by median MAE across squares within protocol."""
    s = hourly(spark, data_dir, TEST_END)
    fixed = runner.run_forecasts(s, {
        "holt_winters": ("fixed_origin", holt_winters_model(24)),
        "linear_ar24": ("recursive", linear_ar_model(24)),
        "mlp_shallow": ("recursive", mlp_model((64,))),
        "gbt": ("recursive", gbt_model()),
    }, TEST_START, TEST_END)
    fixed = write_parquet(fixed, run_dir(spark, "model_leaderboard") + "/forecasts")
    forecasts = fixed.unionByName(evaluate.stand_in_forecasts(s, TEST_START, TEST_END))
    t = F.col("ts")
    actual = s.where((t >= features._ts(TEST_START)) & (t < features._ts(TEST_END)))
    perf = evaluate.performance_table(actual, forecasts).where(F.col("mae").isNotNull())
    board = perf.groupBy("model", "protocol").agg(
        F.count(F.lit(1)).alias("n_squares"),
        F.percentile("mae", 0.5).alias("median_mae"), F.avg("mae").alias("mean_mae"),
        F.percentile("mape", 0.5).alias("median_mape"),
        F.avg((F.col("rank") == 1).cast("double")).alias("share_best"))
    w = Window.partitionBy("protocol").orderBy(F.asc_nulls_last("median_mae"))
    return board.withColumn("rank", F.rank().over(w).cast("int"))
