"""Small hand-checked cases for each operator rule."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import anomalies, evaluate, explore, features, series, stats

D0 = dt.datetime(2031, 10, 1)


def frame(spark, values, key=1, step=dt.timedelta(hours=1)):
    rows = [(key, D0 + i * step, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")


def col(df, name, order="ts"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def test_daily_sum_fills_empty_days_with_zero(spark):
    rows = [(1, D0, 1.0), (1, D0 + dt.timedelta(days=1), None), (1, D0 + dt.timedelta(days=3), 3.0)]
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    assert col(series.resample_sum_filled(df), "total", "day") == [1.0, 0.0, 0.0, 3.0]
    daily_mean = series.resample_mean(df, "1 day")
    assert col(daily_mean, "internet") == [1.0, 3.0]


def test_nan_is_missing(spark):
    df = frame(spark, [1.0, float("nan"), 3.0], step=dt.timedelta(minutes=10))
    h = series.hourly_series(df).first()
    assert h["internet"] == 2.0 and h["n_values"] == 2
    assert series.series_totals(df).first()["total"] == 4.0


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "total double")
    h = explore.density_histogram(df, "total", 2).orderBy("bin").collect()
    assert [r["bin_lo"] for r in h] == [0.0, 2.0] and h[1]["bin_hi"] == 4.0
    assert [r["density"] for r in h] == pytest.approx([0.2, 0.3])


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "total double")
    h = explore.density_histogram(df, "total", 4).orderBy("bin").collect()
    assert h[0]["bin_lo"] == 6.5 and h[-1]["bin_hi"] == 7.5 and sum(r["n"] for r in h) == 2


def test_skewness_population_form(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 100]], "total double")
    assert explore.distribution_summary(df).first()["skewness"] == pytest.approx(2.252110, abs=1e-6)


def test_grid_cells(spark):
    totals = spark.createDataFrame([(0, 1.0), (6169, 2.0), (10000, 3.0)], "square_id bigint, total double")
    g = explore.spatial_grid(totals)
    assert g.count() == 10000
    cells = {(r["grid_row"], r["grid_col"]): r["total"] for r in g.where("total > 0").collect()}
    assert cells == {(0, 0): 1.0, (61, 69): 2.0}


def test_rolling_window_three(spark):
    r = stats.rolling_stats(frame(spark, [1, 2, 3, 4]), 3).orderBy("ts").collect()
    assert [x["rolling_mean"] for x in r] == [None, None, 2.0, 3.0]
    assert [x["rolling_std"] for x in r] == [None, None, 1.0, 1.0]


def test_sliding_windows_two(spark):
    w = features.sliding_windows(frame(spark, [1, 2, 3, 4]), 2).orderBy("ts").collect()
    assert [(list(x["features"]), x["label"]) for x in w] == [([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]


def test_acf_and_pacf(spark):
    s = frame(spark, [1, 2, 3, 4, 5])
    a = stats.acf(s, 2).orderBy("lag").collect()
    assert [x["acf"] for x in a] == pytest.approx([1.0, 0.4, -0.1])
    assert a[0]["half_width"] == 0.0
    assert a[2]["half_width"] == pytest.approx(1.96 * np.sqrt((1 + 2 * 0.16) / 5))
    p = stats.pacf(frame(spark, [1, 2, 3, 4, 5, 6]), 2).orderBy("lag").collect()
    # n = 6 allows lags up to 6 div 2 - 1 = 2; check against a direct Yule-Walker solve.
    x = np.arange(1, 7, dtype=float) - 3.5
    r = [np.sum(x[k:] * x[:len(x) - k]) / np.sum(x * x) for k in range(3)]
    phi22 = np.linalg.solve([[r[0], r[1]], [r[1], r[0]]], [r[1], r[2]])[1]
    assert [q["pacf"] for q in p] == pytest.approx([r[1], phi22])


def test_pacf_example_from_acf(spark):
    from gridcast.operators.stats import _durbin_levinson
    assert _durbin_levinson(np.array([1.0, 0.4, -0.1]), 2) == pytest.approx([0.4, -0.309524], abs=1e-6)


def test_constant_series_acf_is_null(spark):
    a = stats.acf(frame(spark, [2, 2, 2, 2]), 2).collect()
    assert all(x["acf"] is None and x["half_width"] is None for x in a)


def test_decompose_period_four(spark):
    vals = [13, 10, 9, 14, 17, 14, 13, 18, 21, 18, 17, 22]
    d = stats.seasonal_decompose(frame(spark, vals), 4).orderBy("position").collect()
    trend = [x["trend"] for x in d]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:-2] == pytest.approx([12, 13, 14, 15, 16, 17, 18, 19])
    assert [x["seasonal"] for x in d[:4]] == pytest.approx([3, -1, -3, 1])
    assert all(abs(x["residual"]) < 1e-9 for x in d[2:-2])


def test_iqr_fences_and_summary(spark):
    s = frame(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    f = anomalies.iqr_fences(s).first()
    assert (f["q1"], f["q3"], f["lower_fence"], f["upper_fence"]) == (2.75, 6.25, -2.5, 11.5)
    a = anomalies.iqr_anomalies(s).collect()
    assert [x["internet"] for x in a] == [100.0]
    summ = anomalies.anomaly_summary(s).first()
    assert summ["n_anomalies"] == 1 and summ["max_anomaly"] == 100.0
    assert summ["max_anomaly_ts"] == D0 + dt.timedelta(hours=7)


def test_anomaly_tie_takes_earliest(spark):
    s = frame(spark, [1, 2, 3, 4, 5, 6, 7, 100, 100])
    assert anomalies.anomaly_summary(s).first()["max_anomaly_ts"] == D0 + dt.timedelta(hours=7)


def test_minmax_scaling_train_only(spark):
    s = frame(spark, [10, 20, 30, 40])
    start = D0 + dt.timedelta(hours=3)
    sc = features.minmax_scalers(s, start)
    out = features.minmax_scale(s, sc).orderBy("ts").collect()
    assert [x["scaled"] for x in out] == [0.0, 0.5, 1.0, 1.5]
    back = features.minmax_scale(s, sc).select(
        features.unscaled(F.col("scaled"), F.col("lo"), F.col("hi")).alias("u")).collect()
    assert sorted(x["u"] for x in back) == [10.0, 20.0, 30.0, 40.0]


def test_constant_scaler_divides_by_one(spark):
    s = frame(spark, [5, 5, 7])
    sc = features.minmax_scalers(s, D0 + dt.timedelta(hours=2))
    assert col(features.minmax_scale(s, sc), "scaled") == [0.0, 0.0, 2.0]


def test_metrics_example(spark):
    actual = frame(spark, [10, 20, 40])
    fc = frame(spark, [12, 18, 30]).withColumnRenamed("internet", "yhat") \
        .withColumn("model", F.lit("m")).withColumn("protocol", F.lit("p"))
    m = evaluate.forecast_metrics(actual, fc).first()
    assert m["mae"] == pytest.approx(4.666667, abs=1e-6)
    assert m["rmse"] == pytest.approx(6.0)
    assert m["mape"] == pytest.approx(18.333332, abs=1e-5)


def test_failed_model_has_null_errors_and_rank(spark):
    actual = frame(spark, [10, 20])
    ok = frame(spark, [11, 21]).withColumnRenamed("internet", "yhat")
    bad = frame(spark, [None, None]).withColumnRenamed("internet", "yhat")
    fc = (ok.withColumn("model", F.lit("good")).unionByName(bad.withColumn("model", F.lit("broken")))
          .withColumn("protocol", F.lit("p")).withColumn("fit_s", F.lit(None).cast("double"))
          .withColumn("predict_s", F.lit(None).cast("double")))
    t = {r["model"]: r for r in evaluate.performance_table(actual, fc).collect()}
    assert t["good"]["rank"] == 1 and t["good"]["mae"] == 1.0
    assert t["broken"]["mae"] is None and t["broken"]["rank"] is None


def test_sample_is_repeatable_under_repartitioning(spark):
    df = frame(spark, list(range(3000)), step=dt.timedelta(minutes=10))
    a = explore.sample_rows(df, 0.1, 42).collect()
    b = explore.sample_rows(df.repartition(7), 0.1, 42).collect()
    assert sorted(a) == sorted(b) and abs(len(a) - 300) <= 4 * np.sqrt(300) + 2


def test_global_rank_matches_sort(spark):
    from gridcast.operators.ordering import global_row_number
    rng = np.random.default_rng(3)
    rows = [(int(i), float(v)) for i, v in enumerate(rng.integers(0, 50, 500))]
    df = spark.createDataFrame(rows, "square_id bigint, total double").repartition(5)
    ranked = global_row_number(df, [F.desc("total"), F.asc("square_id")], "rank", 4).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["square_id"] for r in got] == [e[0] for e in expected]
    assert [r["rank"] for r in got] == list(range(1, 501))


def test_holdout_split_positions(spark):
    wins = features.sliding_windows(frame(spark, list(range(34))), 24)
    h = features.holdout_split(wins).orderBy("ts").collect()
    assert [x["role"] for x in h] == ["train"] * 8 + ["validate"] * 2


def test_series_completeness_gap(spark):
    rows = [(1, D0 + dt.timedelta(minutes=10 * i), 1.0) for i in [0, 1, 5, 6]]
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    c = explore.series_completeness(df).first()
    assert (c["expected"], c["n_rows"], c["missing_slots"], c["longest_gap"]) == (7, 4, 3, 3)


def test_decompose_minimum_rows(spark):
    vals = [13, 10, 9, 14, 17, 14, 13, 18, 21, 18]
    assert stats.seasonal_decompose(frame(spark, vals), 4).count() == 10
    assert stats.seasonal_decompose(frame(spark, vals), 4, min_rows=12).count() == 0
