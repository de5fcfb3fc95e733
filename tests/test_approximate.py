"""Approximate queries stay within their stated error against exact answers."""

import numpy as np

from gridcast.plans import exploration as ex
from gridcast.plans import ingest, statistics
from tests.conftest import duck


def test_distinct_squares_per_day_within_five_percent(spark, sf001):
    got = {r["day"]: r["n_squares"] for r in ex.approx_distinct_squares_daily(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT ts::DATE, count(DISTINCT square_id) FROM square_traffic GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_traffic_quantiles_rank_error(spark, sf001):
    vals = np.sort(np.array([v for (v,) in duck(sf001).execute(
        "SELECT internet::DOUBLE FROM square_traffic WHERE internet IS NOT NULL").fetchall()]))
    vals = vals[~np.isnan(vals)]
    n = len(vals)
    for r in ex.approx_traffic_quantiles(spark, sf001).collect():
        lo = np.searchsorted(vals, r["value"], "left")
        hi = np.searchsorted(vals, r["value"], "right")
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_fences_rank_error(spark, sf001):
    con = duck(sf001)
    hourly = con.execute(f"WITH {ex.HOURLY_CTE} SELECT square_id, internet FROM hourly").df()
    for r in ex.approx_anomaly_fences(spark, sf001).collect():
        x = np.sort(hourly.loc[hourly.square_id == r["square_id"], "internet"].to_numpy())
        n = len(x)
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            lo, hi = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
        iqr = r["q3"] - r["q1"]
        assert r["n_anomalies"] == int(np.sum((x < r["q1"] - 1.5 * iqr) | (x > r["q3"] + 1.5 * iqr)))


def test_pacf_matches_direct_yule_walker(spark, sf001):
    con = duck(sf001)
    hourly = con.execute(f"WITH {ex.HOURLY_CTE} SELECT square_id, ts, internet FROM hourly").df()
    got = statistics.pacf_hourly(spark, sf001).toPandas()
    sid = got.square_id.iloc[0]
    x = hourly[hourly.square_id == sid].sort_values("ts").internet.to_numpy()
    d = x - x.mean()
    r = np.array([np.sum(d[k:] * d[:len(d) - k]) for k in range(11)]) / np.sum(d * d)
    for k in (1, 3, 10):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi_kk = np.linalg.solve(R, r[1:k + 1])[-1]
        assert got[(got.square_id == sid) & (got.lag == k)].pacf.iloc[0] == \
            __import__("pytest").approx(phi_kk, abs=1e-9)


def test_file_reports_cover_every_catalogued_file(spark, sf001):
    rep = ingest.landing_file_report(spark, sf001).toPandas()
    prof = ingest.profile_landing_files(spark, sf001).toPandas()
    names = {r[0] for r in duck(sf001).execute("SELECT file_name FROM landing_files").fetchall()}
    assert set(rep.file_name) == names == set(prof.file_name)
    assert rep[rep.status == "loaded"].reason.isna().all()
    assert rep[rep.status != "loaded"].reason.notna().all()
    assert (rep[rep.status != "loaded"].rows_kept == 0).all()


def test_file_reports_match_sql_apart_from_free_text(spark, sf001):
    from tests.helpers import assert_same
    rep = ingest.landing_file_report(spark, sf001).drop("reason").toPandas()
    assert_same(rep, duck(sf001).execute(ingest.LANDING_FILE_REPORT_SQL).df())
    prof = ingest.profile_landing_files(spark, sf001).drop("error").toPandas()
    assert_same(prof, duck(sf001).execute(ingest.PROFILE_LANDING_FILES_SQL).df())
