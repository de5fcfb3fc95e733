"""Series statistics jobs on every square's hourly (or raw) series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import autoregression, stats
from gridcast.plans.exploration import HOURLY_CTE, NAN_SQL, history, hourly


def acf_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation at lags 0 to 72 with a 95% band per hourly series."""
    return stats.acf(hourly(spark, data_dir), 72)


ACF_HOURLY_SQL = f"""WITH {HOURLY_CTE},
c AS (SELECT square_id, ts, internet - avg(internet) OVER (PARTITION BY square_id) AS d,
        count(*) OVER (PARTITION BY square_id) AS n FROM hourly),
l AS (SELECT c.*, k.lag, lag(d, k.lag::INT) OVER (PARTITION BY square_id, k.lag ORDER BY ts) AS dl
      FROM c, (SELECT range AS lag FROM range(73)) k WHERE k.lag <= c.n - 1),
s AS (SELECT square_id, lag, any_value(n) AS n, sum(d * dl) AS s FROM l GROUP BY 1, 2),
r AS (SELECT s.square_id, s.lag, s.n, CASE WHEN z.s0 <> 0 THEN s.s / z.s0 END AS acf
      FROM s JOIN (SELECT square_id, s AS s0 FROM s WHERE lag = 0) z USING (square_id))
SELECT square_id, lag::INT AS lag, acf,
  CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0
       ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag > 0 THEN acf * acf END) OVER (
         PARTITION BY square_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END
    AS half_width
FROM r"""


def pacf_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yule-Walker partial autocorrelation at lags 1 to 72 per hourly series."""
    return stats.pacf(hourly(spark, data_dir), 72)


def adf_test_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per hourly series."""
    return autoregression.adf_test(hourly(spark, data_dir))


# The statistic without lagged changes: the t-ratio of a straight line through changes and values.
DICKEY_FULLER_SQL = f"""WITH {HOURLY_CTE},
d AS (SELECT square_id, lag(internet) OVER w AS x, internet - lag(internet) OVER w AS y
      FROM hourly WINDOW w AS (PARTITION BY square_id ORDER BY ts)),
r AS (SELECT square_id, count(x) AS n, regr_slope(y, x) AS b, regr_sxx(y, x) AS sxx,
        regr_syy(y, x) AS syy FROM d GROUP BY 1)
SELECT square_id, CASE WHEN n >= 9 AND sxx > 0 THEN b / sqrt((syy - b * b * sxx) / (n - 2) / sxx) END
  AS statistic FROM r"""


def seasonal_decompose_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive decomposition of every hourly series with a 24-row season."""
    return stats.seasonal_decompose(hourly(spark, data_dir), 24)


def seasonal_decompose_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three days (432 present 10-minute rows) per square, daily period 144."""
    raw = stats.first_rows(stats.clean_rows(history(spark, data_dir)), 432)
    return stats.seasonal_decompose(raw, 144, min_rows=432)


def _decompose_sql(source: str, period: int, min_rows: int | None = None) -> str:
    h = period // 2
    return f"""p AS (SELECT square_id, ts, internet AS observed,
        (row_number() OVER (PARTITION BY square_id ORDER BY ts) - 1)::INT AS position,
        count(*) OVER (PARTITION BY square_id) AS n FROM {source}),
t AS (SELECT *, CASE WHEN position >= {h} AND position <= n - 1 - {h} THEN
        (sum(observed) OVER w - 0.5 * lag(observed, {h}) OVER w0 - 0.5 * lead(observed, {h}) OVER w0) / {period}
        END AS trend
      FROM p WHERE n >= {min_rows or 2 * period}
      WINDOW w AS (PARTITION BY square_id ORDER BY position ROWS BETWEEN {h} PRECEDING AND {h} FOLLOWING),
             w0 AS (PARTITION BY square_id ORDER BY position)),
pm AS (SELECT square_id, position % {period} AS ph, avg(observed - trend) AS m FROM t GROUP BY 1, 2),
se AS (SELECT square_id, ph, m - avg(m) OVER (PARTITION BY square_id) AS seasonal FROM pm)
SELECT t.square_id, t.position, t.ts, t.observed, t.trend, se.seasonal,
  t.observed - t.trend - se.seasonal AS residual
FROM t JOIN se ON se.square_id = t.square_id AND se.ph = t.position % {period}"""


SEASONAL_DECOMPOSE_HOURLY_SQL = f"WITH {HOURLY_CTE}, {_decompose_sql('hourly', 24)}"
SEASONAL_DECOMPOSE_RAW_SQL = f"""WITH raw AS (
  SELECT square_id, ts, internet FROM (
    SELECT square_id, ts, internet::DOUBLE AS internet,
      row_number() OVER (PARTITION BY square_id ORDER BY ts) AS rn
    FROM square_traffic WHERE internet IS NOT NULL AND NOT ({NAN_SQL})) WHERE rn <= 432),
{_decompose_sql('raw', 144, 432)}"""
