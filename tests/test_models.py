"""Model properties on seeded synthetic series (values made up for the tests)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.models import arima, holt_winters, linear, mlp, trees
from gridcast.models import runner


def seasonal(n=1248, seed=0, noise=5.0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 0.02 * t + 30 * np.sin(2 * np.pi * t / 24) + rng.normal(size=n) * noise


def ar1(n=2000, phi=0.7, seed=1):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = phi * x[t - 1] + e[t]
    return x


def test_arima_recovers_ar_coefficient_and_exact_likelihood():
    x = ar1() + 5
    f = arima.fit_arima(x, (1, 0, 0))
    assert f.phi[0] == pytest.approx(0.7, abs=0.04)
    phi, mu, s2, n = f.phi[0], f.mean, f.sigma2, len(x)
    y = x - mu
    ll = (-0.5 * np.log(2 * np.pi * s2 / (1 - phi ** 2)) - y[0] ** 2 * (1 - phi ** 2) / (2 * s2)
          - 0.5 * (n - 1) * np.log(2 * np.pi * s2) - np.sum((y[1:] - phi * y[:-1]) ** 2) / (2 * s2))
    assert f.llf == pytest.approx(ll, rel=1e-9)
    assert f.aic == pytest.approx(-2 * ll + 2 * 3, rel=1e-9)


@pytest.mark.parametrize("order", [(2, 0, 1), (1, 0, 3), (5, 0, 5)])
def test_innovations_give_the_normal_density_and_its_conditional_mean(order):
    p, _, q = order
    rng = np.random.default_rng(p + q)
    free, n, h = rng.normal(0, 0.6, (3, p + q)), 80, 6
    x = rng.normal(size=n)
    ar, ma, _ = arima._unpack(free, p, q, False)
    ssq, logdet, _ = arima.innovations(x, *arima._padded(ar, ma, max(p, q + 1)))
    for i in range(3):
        # Covariances of the process from its response to single shocks.
        response = np.zeros(3000)
        for t in range(len(response)):
            response[t] = ((t == 0) + (ma[i, t - 1] if 0 < t <= q else 0)
                           + sum(ar[i, k] * response[t - 1 - k] for k in range(min(p, t))))
        cov = np.array([response[:len(response) - k] @ response[k:] for k in range(n + h)])
        full = cov[np.abs(np.subtract.outer(np.arange(n + h), np.arange(n + h)))]
        solved = np.linalg.solve(full[:n, :n], x)
        assert ssq[i] == pytest.approx(x @ solved, rel=1e-7)
        assert logdet[i] == pytest.approx(np.linalg.slogdet(full[:n, :n])[1], abs=1e-7)
        fit = arima.ArimaFit(order, ar[i], ma[i], 0.0, 1.0, 0.0, 0.0, free[i], 0)
        assert np.allclose(arima.forecast_arima(x, fit, h), full[n:, :n] @ solved, atol=1e-7)


def test_arima_finds_the_cycles_of_a_series():
    # Two cycles under noise: the fit has to reach the likelihood of the true process.
    rng = np.random.default_rng(8)
    t, shocks = np.arange(700), rng.normal(size=700)
    roots = [0.995 * np.exp(1j * 2 * np.pi * s / k) for k in (24, 12) for s in (1, -1)]
    ar = -np.poly(roots).real[1:]
    ma = np.poly([0.8 * r for r in roots]).real[1:]
    x = np.zeros(len(t))
    for i in t:
        x[i] = shocks[i] + sum(ar[k] * x[i - 1 - k] + ma[k] * shocks[i - 1 - k]
                               for k in range(min(4, i)))
    fit = arima.fit_arima(x, (4, 0, 4))
    ssq, logdet, _ = arima.innovations(x, *arima._padded(ar[None], ma[None], 5))
    true = -0.5 * len(x) * (np.log(2 * np.pi * ssq[0] / len(x)) + 1) - 0.5 * logdet[0]
    assert fit.llf >= true


def test_random_walk_forecast_repeats_last_value():
    rw = np.cumsum(np.random.default_rng(2).normal(size=300))
    f = arima.ArimaFit((0, 1, 0), np.zeros(0), np.zeros(0), 0.0, 1.0, 0.0, 0.0, np.zeros(0), 0)
    assert np.allclose(arima.forecast_arima(rw, f, 5), rw[-1])


def test_parameter_transform_round_trip():
    u = np.array([0.3, -1.2, 0.5])
    assert np.allclose(arima.coef_to_pacf(arima.pacf_to_coef(u[None])[0]), u)


def _naive_mae(x, n_train):
    return np.mean(np.abs(x[n_train - 1] - x[n_train:]))


def test_holt_winters_beats_last_value_on_seasonal_data():
    x = seasonal()
    f = holt_winters.fit_holt_winters(x[:1080], 24)
    fc = holt_winters.forecast_holt_winters(f, 168)
    assert np.mean(np.abs(fc - x[1080:])) < 0.5 * _naive_mae(x, 1080)


def test_holt_winters_needs_two_seasons():
    with pytest.raises(ValueError):
        holt_winters.fit_holt_winters(np.arange(40.0), 24)


def test_linear_ar_recovers_coefficients():
    x = ar1(3000, 0.6) + 10
    c = linear.fit_linear_ar(x, 2)
    assert c[1] == pytest.approx(0.6, abs=0.05) and abs(c[2]) < 0.05


def test_mlp_and_trees_beat_last_value():
    x = seasonal()
    lo, hi = x[:1080].min(), x[:1080].max()
    s = (x - lo) / (hi - lo)
    X, y = linear.lag_matrix(s[:1080], 24)
    net = mlp.fit_mlp(X[:, ::-1], y, (64,), 1e-3)
    fc = linear.recursive(lambda w, _: net.predict(w[None, :])[0], s[:1080], 168, 24) * (hi - lo) + lo
    assert np.mean(np.abs(fc - x[1080:])) < 0.7 * _naive_mae(x, 1080)
    model = trees.fit_boosted(X, y, 30, 4, 0.3)
    one = model.predict(linear.lag_matrix(s, 24)[0][1080 - 24:]) * (hi - lo) + lo
    assert np.mean(np.abs(one - x[1080:])) < 0.7 * _naive_mae(x, 1080)


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(20, 4)), rng.normal(size=20)
    net = mlp.fit_mlp(X, y, (5, 3), 0.0, max_epochs=1, early_stopping=False)

    def loss(n):
        return 0.5 * np.mean((n.predict(X) - y) ** 2)

    W = net.weights[0]
    i, j = 1, 2
    old = W[i, j]
    W[i, j] = old + 1e-6
    lp = loss(net)
    W[i, j] = old - 1e-6
    lm = loss(net)
    W[i, j] = old
    # Analytic gradient by one manual backward pass.
    a0 = X
    z1 = a0 @ net.weights[0] + net.biases[0]
    a1 = np.maximum(z1, 0)
    z2 = a1 @ net.weights[1] + net.biases[1]
    a2 = np.maximum(z2, 0)
    out = a2 @ net.weights[2] + net.biases[2]
    d = (out[:, 0] - y)[:, None] / len(y)
    d = (d @ net.weights[2].T) * (z2 > 0)
    d = (d @ net.weights[1].T) * (z1 > 0)
    assert (a0.T @ d)[i, j] == pytest.approx((lp - lm) / 2e-6, rel=1e-5, abs=1e-9)


def test_runner_isolates_a_bad_series(spark):
    from gridcast.plans.forecasting import holt_winters_model
    t0 = dt.datetime(2031, 10, 1)
    x = seasonal(300)
    rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(x)]
    rows += [(2, t0 + dt.timedelta(hours=i), 1.0) for i in range(270, 300)]   # too short
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    start = t0 + dt.timedelta(hours=276)
    out = runner.run_forecasts(df, {"hw": ("fixed_origin", holt_winters_model(24))}, start).collect()
    by = {}
    for r in out:
        by.setdefault(r["square_id"], []).append(r)
    assert len(by[1]) == 24 and all(r["status"] == "ok" and r["yhat"] is not None for r in by[1])
    assert all(r["status"].startswith("failed") and r["yhat"] is None for r in by[2])
    assert [r["step"] for r in sorted(by[1], key=lambda r: r["ts"])] == list(range(1, 25))


def test_fixed_origin_forecast_ignores_test_values(spark):
    from gridcast.plans.forecasting import linear_ar_model
    t0 = dt.datetime(2031, 10, 1)
    x = seasonal(200)
    start = t0 + dt.timedelta(hours=150)

    def run(values):
        rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
        return sorted((r["ts"], r["yhat"]) for r in runner.run_forecasts(
            df, {"lin": ("recursive", linear_ar_model(24))}, start).collect())

    changed = x.copy()
    changed[150:] += 1000
    assert run(x) == run(changed)


def test_trials_give_the_same_rows_spread_or_not(spark):
    from gridcast.plans.forecasting import _mlp_trial
    t0 = dt.datetime(2031, 10, 1)
    rows = [(k, t0 + dt.timedelta(hours=i), float(v)) for k in (1, 2)
            for i, v in enumerate(seasonal(200, seed=k))]
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    grid = [("mlp_shallow", (8,), 1e-3), ("mlp_shallow", (16,), 1e-3)]
    schema = "val_mae double, fit_s double, status string"
    a = runner.run_trials(df, grid, _mlp_trial, schema, spread=True).drop("fit_s").collect()
    b = runner.run_trials(df, grid, _mlp_trial, schema, spread=False).drop("fit_s").collect()
    assert sorted(a) == sorted(b) and len(a) == 4


def _hours(values, start=dt.datetime(2031, 10, 1)):
    return [(1, start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]


def test_walk_forward_blocks_do_not_change_forecasts(spark):
    from gridcast.plans.forecasting import walk_forward_first_fit, walk_forward_step
    df = spark.createDataFrame(_hours(ar1(260, 0.6) + 10),
                               "square_id bigint, ts timestamp_ntz, internet double")
    start = dt.datetime(2031, 10, 1) + dt.timedelta(hours=200)
    first, step = walk_forward_first_fit((3, 0, 1)), walk_forward_step((3, 0, 1))
    found = [{r["step"]: r["yhat"] for r in runner.run_walk_forward(
        df, "wf", "one_step", first, step, start, block=n).collect()} for n in (7, 30, 1000)]
    assert sorted(found[0]) == list(range(1, 61)) and found[0] == found[1] == found[2]


def test_walk_forward_recovers_from_a_short_history(spark):
    from gridcast.plans.forecasting import walk_forward_first_fit, walk_forward_step
    df = spark.createDataFrame(_hours(ar1(60, 0.6) + 10),
                               "square_id bigint, ts timestamp_ntz, internet double")
    start = dt.datetime(2031, 10, 1) + dt.timedelta(hours=6)
    rows = runner.run_walk_forward(df, "wf", "one_step", walk_forward_first_fit((1, 0, 1)),
                                   walk_forward_step((1, 0, 1)), start).collect()
    ok = {r["step"] for r in rows if r["status"] == "ok"}
    assert ok == set(range(5, 55)) and len(rows) == 54


def test_larger_arima_orders_are_never_less_likely():
    rng = np.random.default_rng(5)
    x = 20 + 8 * np.sin(np.arange(300) * np.pi / 12) + np.cumsum(rng.normal(0, 0.3, 300))
    for d in (0, 1):
        known = {}
        fits = [arima.fit_arima(x, (p, d, q), known=known) for p in (1, 3) for q in (1, 3)]
        for a in fits:
            for b in fits:
                if a.order[0] <= b.order[0] and a.order[2] <= b.order[2]:
                    assert b.llf >= a.llf - 1e-6


def test_arima_without_convergence_fails():
    with pytest.raises(ArithmeticError):
        arima.fit_arima(ar1(300, 0.6), (3, 0, 1), max_iter=2)


def test_tuning_fits_each_order_once(monkeypatch):
    from gridcast.plans import forecasting
    fitted = []
    real = arima.ArimaFit
    monkeypatch.setattr(arima, "ArimaFit", lambda order, *a: fitted.append(order) or real(order, *a))
    pdf = pd.DataFrame(_hours(ar1(200, 0.6) + 10), columns=["square_id", "ts", "internet"])
    rows = [r for grid in ([(1, 0, 1), (1, 0, 3), (3, 0, 1)], [(1, 1, 1)])
            for r in forecasting._arima_trial(pdf, grid, 1)]
    assert len(rows) == len(fitted) == len(set(fitted)) == 4


def test_models_give_the_same_forecasts_spread_or_not(spark):
    from gridcast.plans.forecasting import holt_winters_model, linear_ar_model
    t0 = dt.datetime(2031, 10, 1)
    rows = [(k, t0 + dt.timedelta(hours=i), float(v)) for k in (1, 2)
            for i, v in enumerate(seasonal(200, seed=k))]
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    models = {"hw": ("fixed_origin", holt_winters_model(24)),
              "lin": ("recursive", linear_ar_model(24))}
    start = t0 + dt.timedelta(hours=170)

    def run(spread):
        out = runner.run_forecasts(df, models, start, spread=spread)
        return sorted((r["square_id"], r["model"], r["step"], round(r["yhat"], 9), r["status"])
                      for r in out.collect())

    a, b = run(True), run(False)
    assert a == b and len(a) == 2 * 2 * 30


def test_acf_peaks_at_the_daily_lag_and_pacf_cuts_off_for_ar1(spark):
    from gridcast.operators import stats
    t0 = dt.datetime(2031, 10, 1)
    x = seasonal(1080, seed=3)
    rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(x)]
    a = {r["lag"]: r["acf"] for r in stats.acf(
        spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double"), 72).collect()}
    assert max(range(12, 37), key=lambda k: a[k]) == 24
    y = ar1(2000, 0.7, seed=4)
    rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(y)]
    p = {r["lag"]: (r["pacf"], r["half_width"]) for r in stats.pacf(
        spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double"), 10).collect()}
    assert p[1][0] == pytest.approx(0.7, abs=0.05)
    assert sum(abs(p[k][0]) > p[k][1] for k in range(2, 11)) <= 1


def test_spike_is_found_and_the_miss_reported(spark):
    from gridcast.operators import anomalies, evaluate
    t0 = dt.datetime(2031, 10, 1)
    x = seasonal(400, seed=6)
    x[350] = x[350] * 6          # one made-up spike inside the test part
    rows = [(1, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(x)]
    s = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    summ = anomalies.anomaly_summary(s).first()
    spike_ts = t0 + dt.timedelta(hours=350)
    assert summ["max_anomaly_ts"] == spike_ts and summ["max_anomaly"] == pytest.approx(x[350])
    start, end = t0 + dt.timedelta(hours=300), t0 + dt.timedelta(hours=400)
    fc = evaluate.stand_in_forecasts(s, start, end)
    actual = s.where(s.ts >= start)
    at = anomalies.anomaly_summary(s).selectExpr("square_id", "max_anomaly_ts AS ts")
    miss = {r["model"]: r for r in evaluate.failure_analysis(actual, fc, at).collect()}
    assert set(miss) == {"naive_24", "last_value"}
    n24 = miss["naive_24"]
    assert n24["yhat"] == pytest.approx(x[326]) and n24["actual"] == pytest.approx(x[350])
    assert n24["pct_error"] == pytest.approx(100 * abs(x[350] - x[326]) / x[350])


def test_fleet_results_do_not_depend_on_partitioning(spark):
    from gridcast.plans.forecasting import linear_ar_model
    t0 = dt.datetime(2031, 10, 1)
    rng = np.random.default_rng(9)
    rows = []
    for k in range(400):       # a made-up fleet of seasonal series
        level = rng.uniform(10, 1000)
        x = level * (1 + 0.3 * np.sin(2 * np.pi * (np.arange(150) + k) / 24)) + rng.normal(size=150)
        rows += [(k, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "square_id bigint, ts timestamp_ntz, internet double")
    models = {"lin": ("recursive", linear_ar_model(24))}
    start = t0 + dt.timedelta(hours=126)

    def run(n):
        out = runner.run_forecasts(df.repartition(n), models, start, partitions=n)
        return sorted((r["square_id"], r["step"], round(r["yhat"], 9)) for r in out.collect())

    a, b = run(2), run(16)
    assert a == b and len(a) == 400 * 24


def test_series_are_dealt_evenly_over_model_tasks(spark):
    keys = spark.range(100).withColumnRenamed("id", "square_id")
    dealt = keys.repartition(runner.model_partitions(keys), "square_id")
    # 25 series for each of 4 cores; no task holds a third of these.
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 8


@pytest.mark.parametrize(("p", "q"), [(1, 0), (3, 2), (2, 5), (5, 5)])
def test_slope_of_the_arima_likelihood(p, q):
    """The value and its derivatives agree with the likelihood and its differences."""
    rng = np.random.default_rng(p + q)
    y, phi, theta = rng.normal(size=150) + 0.5, np.zeros(max(p, q + 1)), np.zeros(max(p, q + 1) - 1)
    phi[:p] = arima.pacf_to_coef(rng.normal(size=p) * 0.5)
    theta[:q] = -arima.pacf_to_coef(rng.normal(size=q) * 0.5)

    def value(x):
        ssq, logdet, _ = arima.innovations(y - x[-1], x[None, :len(phi)], x[None, len(phi):-1])
        return 0.5 * (np.log(ssq[0] / len(y)) + logdet[0] / len(y))

    at = np.r_[phi, theta, 0.0]
    found, by_phi, by_theta, by_mean = arima.likelihood_slope(y, phi, theta)
    assert found == pytest.approx(value(at), abs=1e-12)
    steps = 1e-6 * np.eye(len(at))
    differences = [(value(at + d) - value(at - d)) / 2e-6 for d in steps]
    assert np.allclose(np.r_[by_phi, by_theta, by_mean], differences, atol=1e-6)


def test_boosted_trees_sort_the_rows_once(monkeypatch):
    """However many nodes the trees have; and the first split is the best of all splits."""
    rng = np.random.default_rng(3)
    X, sorts, sort = rng.integers(0, 6, (60, 4)).astype(float), [], np.argsort
    y = X[:, 2] * (X[:, 0] > 2) + rng.normal(0, 0.1, 60)
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or sort(*a, **k))
    model = trees.fit_boosted(X, y, n_trees=5, depth=3)
    assert len(sorts) == 1 and min(len(nodes) for nodes in model.trees) > 7
    g = y - y.mean()

    def gain(f, at):
        low = X[:, f] < at
        return g[low].sum() ** 2 / (low.sum() + 1) + g[~low].sum() ** 2 / ((~low).sum() + 1)

    best = max(gain(f, v + 0.5) for f in range(4) for v in range(5))
    assert gain(*model.trees[0][0][:2]) == pytest.approx(best)


def test_arima_orders_are_searched_together(monkeypatch):
    """One pass over the likelihood serves many searches, and the fits are those of single orders."""
    x, sizes, slope = ar1(300, 0.6) + 10, [], arima.likelihood_slope
    monkeypatch.setattr(arima, "likelihood_slope", lambda y, *a: sizes.append(len(y)) or slope(y, *a))
    orders = [(p, 0, q) for p in (1, 3) for q in (1, 3)]
    fits = arima.fit_orders(x, [*orders, (200, 0, 1)])
    assert sum(sizes) > 3 * len(sizes)
    assert isinstance(fits[200, 0, 1], ValueError)
    known = {}
    for order in orders:
        assert fits[order].llf == pytest.approx(arima.fit_arima(x, order, known=known).llf, abs=0.05)


def test_walk_forward_refits_advance_together(monkeypatch):
    """Refits at several origins share passes over the likelihood and are those of each alone."""
    from gridcast.plans.forecasting import walk_forward_first_fit, walk_forward_step
    x, order, sizes, slope = ar1(290, 0.6) + 10, (1, 0, 1), [], arima.likelihood_slope
    first, step = walk_forward_first_fit(order)(x[:200]), walk_forward_step(order)
    monkeypatch.setattr(arima, "likelihood_slope", lambda y, *a: sizes.append(len(y)) or slope(y, *a))
    ends = [200, 224, 248, 272]
    together = [v for v, _ in step(x, ends, [first] * 4, runner.Timer())]
    assert max(sizes) == 4
    for end, found in zip(ends, together, strict=True):
        fit = arima.fit_arima(x[:end], order)
        assert found == pytest.approx(arima.forecast_arima(x[:end], fit, 1)[0], abs=1e-4)
