"""Forecast preparation and scoring jobs on the hourly series.

The forecast origin and test end are parameters of every function; the job
defaults below are the test week the forecasting study uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import anomalies, evaluate, features
from gridcast.plans.exploration import FENCES_CTE, HOURLY_CTE, hourly
from gridcast.session import run_dir
from gridcast.sources.history import write_parquet, write_report

TEST_START = "2031-11-02 00:00:00"
TEST_END = "2031-11-09 00:00:00"


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows labelled train or test around the forecast origin."""
    return features.time_split(hourly(spark, data_dir, TEST_END), TEST_START, TEST_END)


TIME_SPLIT_SQL = f"""WITH {HOURLY_CTE}
SELECT square_id, ts, internet,
  CASE WHEN ts < TIMESTAMP '{TEST_START}' THEN 'train' ELSE 'test' END AS split
FROM hourly WHERE ts < TIMESTAMP '{TEST_END}'"""
SCALERS_CTE = f"""scalers AS (
  SELECT square_id, min(internet) AS lo, max(internet) AS hi, count(*) AS n_train
  FROM hourly WHERE ts < TIMESTAMP '{TEST_START}' GROUP BY 1)"""


def minmax_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-square min-max scaler fitted on training hours only."""
    return features.minmax_scalers(hourly(spark, data_dir, TEST_START), TEST_START)


MINMAX_SCALERS_SQL = f"WITH {HOURLY_CTE}, {SCALERS_CTE} SELECT * FROM scalers"


def minmax_scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test hours scaled with the training scaler, and scaled back."""
    s = features.time_split(hourly(spark, data_dir, TEST_END), TEST_START, TEST_END)
    sc = features.minmax_scalers(s, TEST_START)
    out = features.minmax_scale(s, sc)
    return out.select("square_id", "ts", "split", "internet", "scaled",
                      features.unscaled(F.col("scaled"), F.col("lo"), F.col("hi")).alias("unscaled"))


MINMAX_SCALE_SERIES_SQL = f"""WITH {HOURLY_CTE}, {SCALERS_CTE}
SELECT square_id, ts, CASE WHEN ts < TIMESTAMP '{TEST_START}' THEN 'train' ELSE 'test' END AS split,
  internet, (internet - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS scaled,
  ((internet - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END) * CASE WHEN hi = lo THEN 1 ELSE hi - lo END
    + lo AS unscaled
FROM hourly JOIN scalers USING (square_id) WHERE ts < TIMESTAMP '{TEST_END}'"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 lagged hourly values plus calendar fields of each hour."""
    return features.lag_features(hourly(spark, data_dir), 24)


LAG_FEATURES_SQL = f"""WITH {HOURLY_CTE}
SELECT * FROM (SELECT square_id, ts, internet,
  {", ".join(f"lag(internet, {k}) OVER w AS lag_{k}" for k in range(1, 25))},
  hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dayofweek, day(ts)::INT AS day, month(ts)::INT AS month
  FROM hourly WINDOW w AS (PARTITION BY square_id ORDER BY ts)) WHERE lag_24 IS NOT NULL"""


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the previous 24 hourly values, oldest first, with the current value."""
    return features.sliding_windows(hourly(spark, data_dir), 24)


SLIDING_WINDOWS_SQL = f"""WITH {HOURLY_CTE}
SELECT square_id, ts, features, label FROM (
  SELECT square_id, ts, list(internet) OVER (PARTITION BY square_id ORDER BY ts
           ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS features, internet AS label FROM hourly)
WHERE len(features) = 24"""


def test_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """144-value windows of scaled actual values for each test hour."""
    s = hourly(spark, data_dir, TEST_END)
    sc = features.minmax_scalers(s, TEST_START)
    return features.test_windows(s, sc, TEST_START, TEST_END, 144).select(
        "square_id", "ts", "features", "label")


TEST_WINDOWS_SQL = f"""WITH {HOURLY_CTE}, {SCALERS_CTE},
s AS (SELECT square_id, ts, (internet - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS x
      FROM hourly JOIN scalers USING (square_id))
SELECT square_id, ts, features, label FROM (
  SELECT square_id, ts, list(x) OVER (PARTITION BY square_id ORDER BY ts
           ROWS BETWEEN 144 PRECEDING AND 1 PRECEDING) AS features, x AS label FROM s)
WHERE len(features) = 144 AND ts >= TIMESTAMP '{TEST_START}' AND ts < TIMESTAMP '{TEST_END}'"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows split in time order into training and validation parts."""
    train = features.time_split(hourly(spark, data_dir, TEST_START), TEST_START, TEST_END) \
        .where("split = 'train'")
    wins = features.sliding_windows(train, 24)
    return features.holdout_split(wins, 0.8).select("square_id", "ts", "position", "role")


HOLDOUT_SPLIT_SQL = f"""WITH {HOURLY_CTE},
w AS (SELECT square_id, ts, len(list(internet) OVER (PARTITION BY square_id ORDER BY ts
        ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)) AS k
      FROM hourly WHERE ts < TIMESTAMP '{TEST_START}')
SELECT square_id, ts, position, CASE WHEN position <= floor(n * 0.8) THEN 'train' ELSE 'validate' END AS role
FROM (SELECT square_id, ts, (row_number() OVER (PARTITION BY square_id ORDER BY ts))::INT AS position,
        count(*) OVER (PARTITION BY square_id) AS n FROM w WHERE k = 24)"""


# --- scoring with stand-in forecasts --------------------------------------------------
def _actual_and_stand_ins(spark: SparkSession, data_dir: str):
    s = hourly(spark, data_dir)
    fc = evaluate.stand_in_forecasts(s, TEST_START, TEST_END)
    t = F.col("ts")
    actual = s.where((t >= features._ts(TEST_START)) & (t < features._ts(TEST_END)))
    return s, actual, fc


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the stand-in forecasts per square and model."""
    _, actual, fc = _actual_and_stand_ins(spark, data_dir)
    return evaluate.forecast_metrics(actual, fc)


STAND_INS_CTE = f"""marked AS (
  SELECT square_id, ts, internet, lag(internet, 24) OVER (PARTITION BY square_id ORDER BY ts) AS n24
  FROM hourly),
lastv AS (SELECT square_id, arg_max(internet, ts) AS lv FROM hourly
          WHERE ts < TIMESTAMP '{TEST_START}' GROUP BY 1),
test AS (SELECT m.*, l.lv FROM marked m LEFT JOIN lastv l USING (square_id)
         WHERE ts >= TIMESTAMP '{TEST_START}' AND ts < TIMESTAMP '{TEST_END}'),
fc AS (SELECT square_id, ts, internet, 'naive_24' AS model, 'one_step' AS protocol, n24 AS yhat
       FROM test WHERE n24 IS NOT NULL
       UNION ALL
       SELECT square_id, ts, internet, 'last_value', 'fixed_origin', lv FROM test WHERE lv IS NOT NULL)"""
METRICS_CTE = """metrics AS (
  SELECT square_id, model, any_value(protocol) AS protocol, count(*) AS n,
    avg(abs(internet - yhat)) AS mae, sqrt(avg((internet - yhat) * (internet - yhat))) AS rmse,
    100 * avg(abs((internet - yhat) / (internet + 1e-6))) AS mape
  FROM fc GROUP BY 1, 2)"""
FORECAST_METRICS_SQL = (f"WITH {HOURLY_CTE}, {STAND_INS_CTE}, {METRICS_CTE} "
                        "SELECT square_id, model, n, mae, rmse, mape FROM metrics")


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in models scored and ranked per square; also saved as a CSV report."""
    _, actual, fc = _actual_and_stand_ins(spark, data_dir)
    table = write_parquet(evaluate.performance_table(actual, fc),
                          run_dir(spark, "performance_table") + "/table")
    write_report(table, run_dir(spark, "performance_table") + "/report_csv",
                 order_by=["square_id", "protocol", "rank", "model"])
    return table


PERFORMANCE_TABLE_SQL = f"""WITH {HOURLY_CTE}, {STAND_INS_CTE}, {METRICS_CTE}
SELECT square_id, model, protocol, mae, rmse, mape, NULL::DOUBLE AS fit_s, NULL::DOUBLE AS predict_s,
  (rank() OVER (PARTITION BY square_id, protocol ORDER BY mae))::INT AS rank FROM metrics"""


def failure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stand-in model at each square's largest anomaly hour in the test week."""
    s, actual, fc = _actual_and_stand_ins(spark, data_dir)
    at = anomalies.anomaly_summary(s).select("square_id", F.col("max_anomaly_ts").alias("ts"))
    return evaluate.failure_analysis(actual, fc, at)


FAILURE_ANALYSIS_SQL = f"""WITH {HOURLY_CTE}, {FENCES_CTE},
top AS (SELECT h.square_id, arg_min(h.ts, struct_pack(nv := -h.internet, t := h.ts)) AS ts
        FROM hourly h JOIN fences f USING (square_id)
        WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence GROUP BY 1),
{STAND_INS_CTE}
SELECT fc.square_id, fc.model, fc.ts, fc.internet AS actual, fc.yhat, abs(fc.internet - fc.yhat) AS abs_error,
  CASE WHEN fc.internet <> 0 THEN 100 * abs(fc.internet - fc.yhat) / fc.internet END AS pct_error
FROM fc JOIN top USING (square_id, ts)"""


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week actuals beside each stand-in model's prediction."""
    _, actual, fc = _actual_and_stand_ins(spark, data_dir)
    return evaluate.forecast_vs_actual(actual, fc, ["naive_24", "last_value"])


FORECAST_VS_ACTUAL_SQL = f"""WITH {HOURLY_CTE}, {STAND_INS_CTE}
SELECT square_id, ts, internet AS actual, CASE WHEN n24 IS NOT NULL THEN n24 END AS naive_24, lv AS last_value
FROM test"""


def forecast_residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week hours whose seasonal one-step error is outside the square's training fences."""
    return anomalies.residual_anomalies(hourly(spark, data_dir, TEST_END), TEST_START, TEST_END)


FORECAST_RESIDUAL_ANOMALIES_SQL = f"""WITH {HOURLY_CTE},
e AS (SELECT square_id, ts, internet,
        internet - lag(internet, 24) OVER (PARTITION BY square_id ORDER BY ts) AS error
      FROM hourly WHERE ts < TIMESTAMP '{TEST_END}'),
f AS (SELECT square_id, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
      FROM (SELECT square_id, quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.75) AS q3
            FROM e WHERE error IS NOT NULL AND ts < TIMESTAMP '{TEST_START}' GROUP BY 1))
SELECT e.square_id, e.ts, e.internet, e.error, f.lower_fence, f.upper_fence
FROM e JOIN f USING (square_id)
WHERE e.ts >= TIMESTAMP '{TEST_START}' AND (e.error < f.lower_fence OR e.error > f.upper_fence)"""
