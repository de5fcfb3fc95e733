"""The shared grouped runner for per-key model jobs.

Spark resamples, splits and shuffles by key; each task then fits the models
of its own keys in NumPy. The runner sorts a key's rows by time, splits them
at the forecast origin, times fitting and predicting apart, and turns any
exception into a ``status`` so one bad key never fails the job.

AQE coalesces shuffle partitions by bytes, and model inputs are small but
slow, so the input is repartitioned by key to an explicit partition count
first; ``groupBy(key)`` then reuses that partitioning without another shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.features import _ts
from gridcast.operators.series import KEY, TS, VALUE
from gridcast.session import ship_package

OUTPUT_SCHEMA = ("model string, protocol string, ts timestamp_ntz, step int, yhat double, "
                 "status string, fit_s double, predict_s double")


@dataclass
class SeriesTask:
    """What a model sees for one key: train values, test values and their times."""
    key: object
    y_train: np.ndarray
    ts_train: np.ndarray
    y_test: np.ndarray
    ts_test: np.ndarray


class Timer:
    """Accumulates wall-clock seconds of the fit and predict phases."""

    def __init__(self) -> None:
        self.fit_s = 0.0
        self.predict_s = 0.0

    def fit(self, fn, *a, **k):
        t0 = time.perf_counter()
        try:
            return fn(*a, **k)
        finally:
            self.fit_s += time.perf_counter() - t0

    def predict(self, fn, *a, **k):
        t0 = time.perf_counter()
        try:
            return fn(*a, **k)
        finally:
            self.predict_s += time.perf_counter() - t0


RESTART = 24  # origins after which walk-forward refits start from the first fit again

# A model function returns one forecast per test row (length of ts_test).
ModelFn = Callable[[SeriesTask, Timer], np.ndarray]


def model_partitions(df: DataFrame, per_core: int = 16) -> int:
    """Many small tasks for each core, as keys are dealt unevenly and one fit can take long."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)


def few_keys(df: DataFrame, key: str = KEY, per_core: int = 2) -> bool:
    """Whether the keys are too few to keep every core busy with one group per key.

    Only then is it worth copying a key's rows into several groups (trials,
    origin blocks); with many keys per core one group per key is enough.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.select(key).distinct().count() < per_core * cores


def run_forecasts(series: DataFrame, models: dict[str, tuple[str, ModelFn]], start, end=None,
                  key: str = KEY, ts: str = TS, value: str = VALUE,
                  future: tuple[int, str] | None = None,
                  partitions: int | None = None, spread: bool | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Forecast every key's test rows with each model in ``models``.

    ``models`` maps a model name to ``(protocol, fn)``. Train rows are those
    before ``start``; test rows are in ``[start, end)``. With ``future=(h,
    every)`` there are no test rows: all rows train and the forecast covers
    ``h`` steps of ``every`` after the last row. Output: one row per key,
    model and test row. With several models and few keys (see
    :func:`few_keys`), each (key, model) is its own group so the models of one
    key fit in parallel; otherwise one group per key runs its models in turn.
    Models may return further figures for each row, in columns after the forecast;
    ``extra`` names them.
    """
    spark = series.sparkSession
    ship_package(spark)
    key_type = series.schema[key].dataType.simpleString()
    schema = ", ".join([f"{key} {key_type}", OUTPUT_SCHEMA, *[f"{c} double" for c in extra]])
    start_np = None if start is None else np.datetime64(pd.Timestamp(str(start)))
    end_np = None if end is None else np.datetime64(pd.Timestamp(str(end)))
    if future is not None:
        h_future, every = future
        step_ns = pd.Timedelta(every).value

    names = list(models)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        chosen = ([names[int(pdf["_model"].iloc[0])]] if "_model" in pdf.columns else names)
        pdf = pdf.sort_values(ts)
        t = pdf[ts].to_numpy(dtype="datetime64[ns]")
        y = pdf[value].to_numpy(dtype=float)
        if future is not None:
            tr = np.ones(len(y), bool)
            ts_test = t[-1] + np.arange(1, h_future + 1) * np.timedelta64(step_ns, "ns")
            y_test = np.full(h_future, np.nan)
        else:
            tr = t < start_np
            te = ~tr if end_np is None else (~tr) & (t < end_np)
            ts_test, y_test = t[te], y[te]
        task = SeriesTask(pdf[key].iloc[0], y[tr], t[tr], y_test, ts_test)
        frames = []
        for name in chosen:
            protocol, fn = models[name]
            timer = Timer()
            shape = (len(ts_test), 1 + len(extra)) if extra else (len(ts_test),)
            more = np.full((len(ts_test), len(extra)), np.nan)
            try:
                yhat = np.asarray(fn(task, timer), dtype=float)
                if yhat.shape != shape:
                    raise ValueError(f"model returned {yhat.shape}, wanted {shape}")
                if extra:
                    yhat, more = yhat[:, 0], yhat[:, 1:]
                status = np.where(np.isfinite(yhat), "ok", "failed: no finite forecast")
            except Exception as exc:
                yhat = np.full(len(ts_test), np.nan)
                status = f"failed: {type(exc).__name__}: {exc}"[:200]
            frames.append(pd.DataFrame({
                key: task.key, "model": name, "protocol": protocol, ts: ts_test,
                "step": np.arange(1, len(ts_test) + 1, dtype=np.int32),
                "yhat": np.where(np.isfinite(yhat), yhat, np.nan), "status": status,
                "fit_s": timer.fit_s, "predict_s": timer.predict_s,
                **dict(zip(extra, more.T, strict=True))}))
        return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(
            columns=[key] + [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")] + list(extra))

    inp = series.select(key, ts, value)
    if end is not None and future is None:
        inp = inp.where(F.col(ts) < _ts(end))
    n = partitions or model_partitions(series)
    if spread is None:
        spread = len(models) > 1 and few_keys(inp, key)
    if spread:
        ids = F.array(*[F.lit(i) for i in range(len(models))])
        inp = inp.select("*", F.explode(ids).alias("_model"))
        out = inp.repartition(n, key, "_model").groupBy(key, "_model").applyInPandas(run, schema)
    else:
        out = inp.repartition(n, key).groupBy(key).applyInPandas(run, schema)
    # NaN from a failed fit becomes NULL, as Spark aggregates do not skip NaN.
    return out.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("yhat", *extra)})


def require(cond: bool, msg: str) -> None:
    if not cond:
        raise ValueError(msg)


def run_walk_forward(series: DataFrame, model: str, protocol: str, fit_state, steps, start,
                     end=None, block: int | None = None, key: str = KEY, ts: str = TS,
                     value: str = VALUE, partitions: int | None = None) -> DataFrame:
    """One-step forecasts refitted on all actual history before each test row.

    Stage one fits each key once on its train rows (``fit_state(y_train)``
    returns a list of floats). Test rows are then cut into blocks of
    ``block`` consecutive origins; a block's group holds the key's rows up to
    its last origin and is cogrouped with the stage-one state, so the refits
    of one key spread over many tasks without repeating the first fit.
    Refits start from the state of the previous origin, and at every RESTART-th one from
    that of stage one (None if that fit failed). Blocks are whole runs between restarts, so
    forecasts do not depend on their size. The runs of a block advance together:
    ``steps(values, ends, states, timer)`` returns ``(yhat, state)``, or an exception in
    place of the forecast, for the history before each of ``ends``. They share its time
    equally. The first fit's time counts for the first step. By default a block is one run if
    keys are few (see :func:`few_keys`), else all of them, and no history is copied.
    """
    spark = series.sparkSession
    ship_package(spark)
    key_type = series.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, " + OUTPUT_SCHEMA
    t = F.col(ts)
    inp = series.select(key, ts, value)
    if end is not None:
        inp = inp.where(t < _ts(end))
    if block is None:
        block = RESTART if few_keys(inp, key) else 1 << 30
    block = -(-block // RESTART) * RESTART
    is_test = t >= _ts(start)
    w = Window.partitionBy(key).orderBy(ts)
    marked = inp.select("*", F.when(is_test, F.sum(is_test.cast("int")).over(w)).alias("step"),
                        F.sum(is_test.cast("int")).over(Window.partitionBy(key)).alias("_nt"))
    marked = marked.where(F.col("_nt") > 0)
    n = partitions or model_partitions(series)

    def first_fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[value].to_numpy(float)
        t0 = time.perf_counter()
        try:
            state = list(map(float, fit_state(y)))
        except Exception:
            state = None  # each step then fits from scratch and reports its own failure
        return pd.DataFrame({key: [pdf[key].iloc[0]], "_state": [state],
                             "_fit0": [time.perf_counter() - t0]})

    states = (marked.where(F.col("step").isNull()).select(key, ts, value)
              .repartition(n, key).groupBy(key)
              .applyInPandas(first_fit, f"{key} {key_type}, _state array<double>, "
                             "_fit0 double"))
    last_blk = F.floor((F.col("_nt") - 1) / block).cast("int")
    blocks = marked.groupBy(key).agg(F.max(last_blk).alias("_last"))
    states = states.join(blocks, key).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_blk")).drop("_last")
    # A row is needed by its own block and every later one; train rows by all blocks.
    first = F.when(F.col("step").isNull(), 0).otherwise(F.floor((F.col("step") - 1) / block))
    rows = marked.select("*", F.explode(F.sequence(first.cast("int"), last_blk)).alias("_blk"))

    def run(pdf: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        cols = [key, "model", "protocol", ts, "step", "yhat", "status", "fit_s", "predict_s"]
        if pdf.empty:
            return pd.DataFrame(columns=cols)
        pdf = pdf.sort_values(ts)
        blk = int(pdf["_blk"].iloc[0])
        step = pdf["step"].to_numpy(float)
        mine = np.where((step > blk * block) & (step <= (blk + 1) * block))[0]
        # As long in every block, so that rounding is the same too.
        y = np.zeros(int(np.isnan(step).sum() + pdf["_nt"].iloc[0]))
        y[:len(pdf)] = pdf[value].to_numpy(float)
        first_state = None
        if not st.empty and st["_state"].iloc[0] is not None:
            first_state = np.asarray(st["_state"].iloc[0], float)
        states, out = [first_state] * -(-len(mine) // RESTART), []
        for i in range(min(RESTART, len(mine))):
            ends, timer = mine[i::RESTART], Timer()
            found = steps(y, list(ends), states[:len(ends)], timer)
            states = [state for _, state in found]
            for at, (yhat, _) in zip(ends, found, strict=True):
                fit_s, predict_s = timer.fit_s / len(ends), timer.predict_s / len(ends)
                if step[at] == 1 and not st.empty:
                    fit_s += float(st["_fit0"].iloc[0])
                status = "ok"
                if isinstance(yhat, Exception):
                    yhat, status = np.nan, f"failed: {type(yhat).__name__}: {yhat}"[:200]
                elif not np.isfinite(yhat):
                    yhat, status = np.nan, "failed: non-finite forecast"
                out.append((pdf[key].iloc[0], model, protocol, pdf[ts].iloc[at], int(step[at]),
                            float(yhat), status, fit_s, predict_s))
        return pd.DataFrame(out, columns=cols)

    g_rows = rows.repartition(n, key, "_blk").groupBy(key, "_blk")
    g_states = states.repartition(n, key, "_blk").groupBy(key, "_blk")
    out = g_rows.cogroup(g_states).applyInPandas(run, schema)
    return out.withColumn("yhat", F.when(~F.isnan("yhat"), F.col("yhat")))


def run_trials(series: DataFrame, trials: list, trial_fn, schema: str,
               key: str = KEY, ts: str = TS, value: str = VALUE,
               partitions: int | None = None, spread: bool | None = None) -> DataFrame:
    """Evaluate every trial in ``trials`` on every key.

    With ``spread`` each row is repeated once per trial (exploding a literal
    array of trial numbers; the trial list is fixed in size) and every (key,
    trial) is its own group, so the fits of one key spread over tasks. Without
    it each key is one group that runs its trials in turn. By default trials
    are spread only when keys are few (see :func:`few_keys`).
    ``trial_fn(pdf_sorted, trial, key_value)`` returns a list of dicts, one for each row.
    """
    spark = series.sparkSession
    ship_package(spark)
    if spread is None:
        spread = few_keys(series, key)
    key_type = series.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, trial int, " + schema
    n = partitions or model_partitions(series)

    if spread:
        ids = F.array(*[F.lit(i) for i in range(len(trials))])
        inp = series.select(key, ts, value, F.explode(ids).alias("trial"))

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(ts)
            trial = int(pdf["trial"].iloc[0])
            out = trial_fn(pdf, trials[trial], pdf[key].iloc[0])
            return pd.DataFrame([{key: pdf[key].iloc[0], "trial": trial, **row} for row in out])

        return (inp.repartition(n, key, "trial").groupBy(key, "trial")
                .applyInPandas(run, out_schema))

    def run_all(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        k = pdf[key].iloc[0]
        return pd.DataFrame([{key: k, "trial": i, **row}
                             for i, t in enumerate(trials) for row in trial_fn(pdf, t, k)])

    return (series.select(key, ts, value).repartition(n, key).groupBy(key)
            .applyInPandas(run_all, out_schema))
