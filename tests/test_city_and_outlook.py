"""City-wide jobs, next-week forecasts and text ingest on made-up data."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from gridcast.models import arima, holt_winters, runner
from gridcast.plans import city, forecasting, outlook, text_files
from gridcast.plans.ingest import NoUsableFiles
from gridcast.sources.history import table_path

SERIES = "square_id bigint, ts timestamp_ntz, internet float"
TEXT = "source_file string, line_no bigint, line string"
DAY = dt.datetime(2031, 12, 1)


def _folder(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(table_path(folder, name))
    return folder


def _daily(n, seed=0, noise=3.0):
    t = np.arange(n)
    return 100 + 30 * np.sin(2 * np.pi * t / 24) + np.random.default_rng(seed).normal(size=n) * noise


@pytest.fixture(scope="module")
def weeks(spark):
    """Five weeks of one square up to the end of the test week, and a square with two hours."""
    start = dt.datetime(2031, 10, 5)
    rows = [(1, start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(_daily(35 * 24))]
    rows += [(2, dt.datetime(2031, 11, 1, 23) + dt.timedelta(hours=i), 1.0) for i in range(2)]
    return _folder(spark, square_traffic=(rows, SERIES))


def _text(files):
    return [(f"sms-call-internet-mi-{name}.csv", i + 1, line) for name, lines in files.items()
            for i, line in enumerate(lines)]


def test_text_files(spark):
    ms = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    a = "datetime,CellID,countrycode,internet"
    files = {
        "1": ["SquareID,Timestamp,InternetTraffic\r", f"7,{ms},\r", f"7,{ms + 600000},2.5\r", "\r"],
        "2": ["\ufeff" + a, "2031-12-01 00:00:00,7,0,1.5", "2031-12-01 00:00:00,7,39,9",
              "2031-12-01T00:20:00,7,0", "2031-12-01 00:"],
        "3": ['"internet","CellID","datetime"', '"4.5","8","2031-12-01 00:00:00"'],
        "4": [a, "2031-12-01 00:30:00,7,0,1,2031-12-01 00:40:00,7,0,1"],
        "5": [a, "2031-12-01 00:50:00,,0,1"],
        "6": [a, "2031-12-01 00:50:00,7,0,much"],
        "7": ["datetime,CellID,countrycode", "2031-12-01 00:50:00,7,0"],
        "8_parsed": [a, "2031-12-01 00:50:00,7,0,1"],
        "9": [a],
    }
    folder = _folder(spark, landing_text=(_text(files), TEXT),
                     watch_squares=([(7,), (70,)], "square_id bigint"))
    out = tempfile.mkdtemp(prefix="run-")
    got = text_files.ingest_text_files(spark, folder, f"{out}/made").collect()
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    assert sorted(tuple(r) for r in got) == [(7, at(0), 1.5), (7, at(10), 2.5), (7, at(20), 0.0),
                                            (8, at(0), 4.5)]
    report = {r["source_file"][21:-4]: r["fault"] for r in
              spark.read.parquet(f"{out}/made/files").collect()}
    assert sorted(k for k, fault in report.items() if fault is None) == ["1", "2", "3", "9"]
    assert sorted(k for k, fault in report.items() if fault) == ["4", "5", "6", "7"]
    assert os.path.isdir(f"{out}/made/totals_csv")


def test_text_files_none_usable(spark):
    folder = _folder(spark, landing_text=(_text({"1": ["a,b", "1,2"]}), TEXT))
    with pytest.raises(NoUsableFiles):
        text_files.ingest_text_files(spark, folder)


def test_events_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    found = {(int(r) * 100 + int(c), int(h)) for r, c, h in
             zip(rng.integers(0, 12, 250), rng.choice([0, 1, 2, 3, 4, 98, 99], 250),
                 rng.integers(0, 12, 250), strict=True)}
    rows = [(s, DAY + dt.timedelta(hours=h), float(s + h), 1.0) for s, h in found]
    rows.append((10_000, DAY, 5.0, 1.0))  # outside the city
    left, sizes = set(found), []
    while left:
        todo, event = [left.pop()], []
        while todo:
            s, h = todo.pop()
            event.append((s, h))
            near = {(t, k) for t, k in left if abs(t // 100 - s // 100) <= 1
                    and abs(t % 100 - s % 100) <= 1 and abs(k - h) <= 1}
            left -= near
            todo += near
        first = min((h, s) for s, h in event)
        top = min((-(s + h), h, s) for s, h in event)
        sizes.append((DAY + dt.timedelta(hours=first[0]), first[1],
                      DAY + dt.timedelta(hours=max(h for _, h in event)),
                      len({s for s, _ in event}), len(event), DAY + dt.timedelta(hours=top[1]),
                      top[2], float(-top[0]), float(sum(s + h - 1 for s, h in event))))
    busy = spark.createDataFrame(rows, SERIES.replace("float", "double") + ", upper_fence double")
    assert sorted(tuple(r) for r in city.join_events(busy).collect()) == sorted(sizes)


def test_no_events(spark):
    busy = spark.createDataFrame([], SERIES.replace("float", "double") + ", upper_fence double")
    assert city.join_events(busy).collect() == []


def _profiles(spark, values):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)],
                                 "square_id bigint, profile array<double>")


def test_profiles_are_grouped_by_the_nearest_centre(spark):
    points = np.random.default_rng(2).normal(size=(120, 3))
    placed = {r["square_id"]: r for r in city.group_profiles(_profiles(spark, points)).collect()}
    labels = np.array([placed[i]["label"] for i in range(len(points))])
    assert sorted(set(labels)) == list(range(5))
    centres = np.stack([points[labels == k].mean(axis=0) for k in range(5)])
    apart = np.linalg.norm(points[:, None] - centres, axis=2)
    own = apart[np.arange(len(points)), labels]
    assert (own <= 1.01 * apart.min(axis=1) + 1e-9).all()
    assert np.allclose(own, [placed[i]["distance"] for i in range(len(points))])


def test_few_profiles_have_a_group_each(spark):
    placed = city.group_profiles(_profiles(spark, [[1, 2], [1, 2], [3, 0]])).collect()
    assert len({r["label"] for r in placed}) == 2 and all(r["distance"] == 0 for r in placed)
    assert city.group_profiles(_profiles(spark, [[1, 2]]).limit(0)).collect() == []


def test_level_does_not_change_the_group(spark):
    start = dt.datetime(2031, 10, 6)
    rows = [(k, start + dt.timedelta(hours=h), float(k * (1 + h % 24))) for k in (1, 2, 4)
            for h in range(168)] + [(9, start, 1.0), (8, start, None)]
    got = {r["square_id"]: r for r in
           city.group_squares_by_profile(spark, _folder(spark, square_traffic=(rows, SERIES))).collect()}
    assert {got[k]["group_no"] for k in (1, 2, 4)} == {1} and got[4]["n_members"] == 3
    assert got[9]["group_no"] is got[8]["n_members"] is got[9]["distance"] is None


def test_response_is_what_a_larger_last_error_adds():
    x = np.cumsum(_daily(400) - 100)
    fit = arima.fit_arima(x, (2, 1, 1))
    higher = np.r_[x[:-1], x[-1] + 1]
    rise = arima.forecast_arima(higher, fit, 30) - arima.forecast_arima(x, fit, 30)
    assert np.allclose(rise, arima.error_response(fit, 30), atol=1e-6)

    fit = holt_winters.fit_holt_winters(_daily(300), 24)
    season = fit.season.copy()
    season[(fit.n - 1) % 24] += fit.gamma
    moved = holt_winters.HoltWintersFit(fit.alpha, fit.beta, fit.gamma, fit.level + fit.alpha,
                                        fit.trend + fit.alpha * fit.beta, season, fit.n, fit.sse)
    rise = (holt_winters.forecast_holt_winters(moved, 50)
            - holt_winters.forecast_holt_winters(fit, 50))
    assert np.allclose(rise, holt_winters.error_response(fit, 50))


def test_intervals_widen_and_hold_most_values(spark, weeks):
    found = outlook.forecast_intervals(spark, weeks).toPandas()
    actual = dict(enumerate(_daily(35 * 24)[28 * 24:], 1))
    for _, part in found[found.square_id == 1].sort_values("step").groupby("model"):
        width = (part.upper - part.lower).to_numpy()
        assert len(part) == 168 and (np.diff(width) >= -1e-9).all()
        assert width[0] == pytest.approx(2 * outlook.NORMAL_95 * np.sqrt(part.sigma2.iloc[0]))
        y = part.step.map(actual)
        assert ((y >= part.lower) & (y <= part.upper)).mean() > 0.85
    bad = found[found.square_id == 2]
    assert bad.status.str.startswith("failed").all() and bad[["yhat", "lower", "sigma2"]].isna().all(None)


def test_next_week(spark, weeks):
    found = outlook.forecast_next_week(spark, weeks).toPandas()
    one, two = (found[found.square_id == k].sort_values("step") for k in (1, 2))
    assert list(one.step) == list(two.step) == list(range(1, 169))
    assert one.model.nunique() == 1 and one.ts.iloc[0].to_pydatetime() == dt.datetime(2031, 11, 9)
    y = _daily(35 * 24)
    naive = np.mean([np.abs(y[-k:][:168] - y[-k - 168:][:168]).mean() for k in outlook.ORIGINS])
    assert one.backtest_mae.iloc[0] <= naive + 1e-3
    assert np.abs(one.yhat - _daily(168, noise=0)).mean() < 5
    assert two.status.str.startswith("failed").all() and two.model.isna().all()


FIXED = ["forecast_arima", "forecast_arima_515", "forecast_holt_winters", "recursive_forecast_linear",
         "forecast_gbt", "forecast_mlp_shallow", "forecast_mlp_deep"]


@pytest.mark.parametrize("job", FIXED)
def test_test_week_forecasts(spark, weeks, job):
    """Each forecasts every hour near the truth; the short square fails by itself."""
    found = getattr(forecasting, job)(spark, weeks).toPandas()
    one = found[found.square_id == 1].sort_values("step")
    assert list(one.step) == list(range(1, 169)) and (one.status == "ok").all()
    assert np.abs(one.yhat - _daily(35 * 24)[28 * 24:]).mean() < 20
    assert list(found[found.square_id == 2].status.str[:6]) == ["failed"]


def test_next_day(spark, weeks):
    one = forecasting.forecast_next_day(spark, weeks).where("square_id = 1").toPandas()
    assert sorted(one.step) == list(range(1, 25)) and np.abs(
        one.sort_values("step").yhat - _daily(24, noise=0)).mean() < 5


def test_network_search_flags_one_best_of_each_model(spark, weeks):
    found = forecasting.tune_mlp(spark, weeks).toPandas()
    one = found[found.square_id == 1]
    assert len(one) == 10 and len(found) == 20
    for _, part in one.groupby("model"):
        assert list(part.val_mae[part.is_best]) == [part.val_mae.min()]
    assert not found[found.square_id == 2].is_best.any()


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_recurrent_forecasts_beat_the_last_value(cell):
    y = _daily(600, noise=1.0)
    hours = np.datetime64("2031-10-01") + np.arange(600) * np.timedelta64(1, "h")
    task = runner.SeriesTask(1, y[:500], hours[:500], y[500:], hours[500:])
    yhat = forecasting.recurrent_model(cell, 24, (16, 8), 30)(task, runner.Timer())
    assert np.abs(yhat - y[500:]).mean() < np.abs(np.diff(y[499:])).mean()
