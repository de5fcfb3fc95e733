"""Jobs that fit, tune, score and report, each run whole on two made-up squares."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from gridcast.operators.anomalies import iqr_anomalies
from gridcast.plans import city, exploration, forecasting, statistics
from gridcast.plans.features import TEST_START
from gridcast.sources.history import table_path

TRAIN, TEST = 400, 14
BASE = ["square_id", "model", "protocol", "ts", "step", "yhat", "status", "fit_s", "predict_s"]


def _values():
    t = np.arange(TRAIN + TEST)
    return (100 + 30 * np.sin(2 * np.pi * t / 24)
            + np.random.default_rng(4).normal(0, 3, len(t)) + 80 * (t == 100))


@pytest.fixture(scope="module")
def folder(spark):
    """Seventeen days of square 7 up to the 14th test hour, and three hours of square 9."""
    start = dt.datetime.fromisoformat(str(TEST_START))
    rows = [(7, start + dt.timedelta(hours=i - TRAIN), float(v)) for i, v in enumerate(_values())]
    rows += [(9, start + dt.timedelta(hours=h), 1.0) for h in (-2, -1, 0)]
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet float").write.parquet(
        table_path(path, "square_traffic"))
    spark.createDataFrame([(9,), (5000,)], "square_id bigint").write.parquet(
        table_path(path, "watch_squares"))
    return path


@pytest.mark.parametrize("job", ["forecast_lstm", "forecast_gru", "walk_forward_arma"])
def test_one_step_forecasts(spark, folder, job):
    found = getattr(forecasting, job)(spark, folder).toPandas()
    assert list(found.columns) == BASE and set(found.protocol) == {"one_step"}
    one = found[found.square_id == 7].sort_values("step")
    truth = _values()[TRAIN:]
    assert list(one.step) == list(range(1, TEST + 1)) and (one.status == "ok").all()
    assert np.abs(one.yhat - truth).mean() < np.abs(truth - _values()[:TRAIN].mean()).mean()
    other = found[found.square_id == 9]
    assert len(other) == 1 and other.status.str.startswith("failed").all() and other.yhat.isna().all()


def test_pooled_trees(spark, folder):
    found = forecasting.score_gbt_pooled_one_step(spark, folder).toPandas()
    assert list(found.columns) == BASE and set(found.square_id) == {7}
    one = found.sort_values("step")
    assert list(one.step) == list(range(1, TEST + 1)) and (one.status == "ok").all()
    assert np.abs(one.yhat - _values()[TRAIN:]).mean() < 15


def test_order_search_and_its_log(spark, folder):
    orders = forecasting.tune_arima(spark, folder).toPandas()
    assert list(orders.columns) == ["square_id", "model", "params", "d", "aic", "fit_s", "status",
                                    "is_best"]
    one = orders[orders.square_id == 7]
    assert len(one) == len(set(one.params)) == 18 and len(orders) == 36
    for _, part in one.groupby("d"):
        assert part.aic[part.is_best].tolist() == [part.aic.min()]
    assert not orders[orders.square_id == 9].is_best.any()

    log = forecasting.experiment_log(spark, folder).toPandas()
    assert list(log.columns) == ["square_id", "model", "params", "aic", "val_mae", "fit_s", "status",
                                 "is_best"]
    assert len(log) == 2 * (18 + 10) and not (log.aic.notna() & log.val_mae.notna()).any()
    mine = log[(log.square_id == 7) & (log.model == "arima")].set_index("params")
    assert np.allclose(mine.aic[one.params], one.aic, rtol=1e-9)


@pytest.mark.parametrize("job, models", [
    ("forecast_benchmark_classic", {"arima_5_1_5", "holt_winters", "gbt"}),
    ("forecast_benchmark_mlp", {"arima_5_1_3", "mlp_shallow", "mlp_deep"}),
    ("forecast_benchmark_recurrent", {"lstm", "gru", "walk_forward_arma_5_0_5"})])
def test_benchmarks(spark, folder, job, models):
    found = getattr(forecasting, job)(spark, folder).toPandas()
    assert list(found.columns) == ["square_id", "model", "protocol", "mae", "rmse", "mape", "fit_s",
                                   "predict_s", "rank"]
    # The busiest square and the watched one that has rows, where every model fails.
    assert {(r.square_id, r.model) for r in found.itertuples()} == {
        (k, m) for k in (7, 9) for m in models} and len(found) == 6
    assert found[found.square_id == 9][["mae", "rmse", "mape"]].isna().all(None)
    for _, part in found[found.square_id == 7].groupby("protocol"):
        assert part.sort_values("mae")["rank"].tolist() == list(range(1, len(part) + 1))
        assert (part.mae <= part.rmse + 1e-12).all() and (part.mae > 0).all()


def test_leaderboard(spark, folder):
    found = forecasting.model_leaderboard(spark, folder).toPandas()
    assert {"holt_winters", "linear_ar24", "mlp_shallow", "gbt"} < set(found.model)
    for _, part in found.groupby("protocol"):
        assert part.sort_values("rank").median_mae.is_monotonic_increasing


def test_stationarity_of_every_square(spark, folder):
    found = statistics.adf_test_hourly(spark, folder).toPandas().set_index("square_id")
    assert list(found.columns) == ["statistic", "p_value", "used_lag", "nobs", "crit_1", "crit_5",
                                   "crit_10"]
    assert found.loc[9].isna().all() and found.nobs[7] == TRAIN + TEST - 1 - found.used_lag[7]
    assert found.crit_1[7] < found.crit_5[7] < found.crit_10[7]


def test_exploration_report_writes_every_table(spark, folder):
    found = exploration.exploration_report(spark, folder).collect()
    rows = {r.table: spark.read.parquet(r.path).count() for r in found}
    assert rows["top_squares"] == 2 and rows["busiest_rolling"] == TRAIN + TEST
    assert rows["busiest_adf"] == 1 and rows["anomaly_summary"] == 2


def test_events_hold_every_busy_hour_once(spark, folder):
    busy = iqr_anomalies(exploration.hourly(spark, folder)).where("internet > upper_fence").toPandas()
    found = city.city_events(spark, folder).toPandas()
    assert found.n_rows.sum() == len(busy) > 0
    assert found.excess.sum() == pytest.approx((busy.internet - busy.upper_fence).sum())


def test_sample_is_repeatable_and_of_real_rows(spark, sf001):
    facts = exploration.history(spark, sf001)
    found, again = (exploration.sample_history(spark, sf001) for _ in range(2))
    n, k = facts.count(), found.count()
    assert found.schema.names == ["square_id", "ts", "internet"]
    assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2
    assert found.exceptAll(again).isEmpty() and found.join(facts, ["square_id", "ts"], "left_anti").isEmpty()
