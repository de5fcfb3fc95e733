"""Exploration jobs over the curated 10-minute history.

Each job reads the ``square_traffic`` table from a folder of Parquet tables and
returns one result table. Jobs whose output is a saved artefact write it under
a fresh folder of the session's shared work folder (see ``gridcast.session``).
The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import anomalies, autoregression, explore, series, stats
from gridcast.operators.stats import rolling_stats
from gridcast.plans.hourly import read_hourly, refresh_hourly
from gridcast.session import run_dir
from gridcast.sources.history import (read_table, table_path, write_parquet, write_report,
                                      write_series_by_day)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated 10-minute history (square_id, ts, internet) of a table folder."""
    return series.read_history(spark, table_path(data_dir, "square_traffic"))


def hourly(spark: SparkSession, data_dir: str, before: str | None = None) -> DataFrame:
    """Hourly series; with ``before`` (an hour boundary) only hours before it.

    Read from the saved hourly table if that is up to date, else made from the history. The bound
    is applied to the stored timestamps, so the scan pushes it down; for an hour-aligned bound
    this keeps exactly the hours before it.
    """
    saved = read_hourly(spark, table_path(data_dir, "square_traffic"))
    if saved is not None:
        saved = saved.select("square_id", "ts", "internet")
        return saved if before is None else saved.where(
            F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    facts = history(spark, data_dir)
    if before is not None:
        facts = facts.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    return series.series_values(facts)


# --- shared SQL fragments -------------------------------------------------------------
# NaN test through the value's text: DuckDB's isnan() on FLOAT columns is not reliable in every
# plan shape, while the text of a NaN is always 'nan'.
NAN_SQL = "lower(internet::VARCHAR) = 'nan'"
CLEAN_SQL = f"CASE WHEN {NAN_SQL} THEN NULL ELSE internet::DOUBLE END"
TOTALS_CTE = f"""totals AS (
  SELECT square_id, coalesce(sum({CLEAN_SQL}), 0)::DOUBLE AS total
  FROM square_traffic GROUP BY square_id)"""
HOURLY_CTE = f"""hourly AS (
  SELECT square_id, date_trunc('hour', ts) AS ts, avg(v) AS internet, count(v) AS n_values
  FROM (SELECT square_id, ts, {CLEAN_SQL} AS v FROM square_traffic)
  GROUP BY 1, 2 HAVING count(v) > 0)"""
FENCES_CTE = """fences AS (
  SELECT square_id, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT square_id, quantile_cont(internet, 0.25) AS q1, quantile_cont(internet, 0.75) AS q3
        FROM hourly GROUP BY 1))"""


# --- totals and top-k -----------------------------------------------------------------
def square_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per square ranked from busiest; also saved as a CSV report."""
    ranked = series.ranked_totals(history(spark, data_dir)).select("square_id", "total", "rank")
    out = write_parquet(ranked, run_dir(spark, "square_totals") + "/table")
    write_report(out, run_dir(spark, "square_totals") + "/report_csv", order_by=["rank"])
    return out


SQUARE_TOTALS_SQL = f"""WITH {TOTALS_CTE}
SELECT square_id, total, (row_number() OVER (ORDER BY total DESC, square_id))::INT AS rank FROM totals"""


def top_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest squares."""
    return series.top_series(history(spark, data_dir), 10)


TOP_SQUARES_SQL = f"""WITH {TOTALS_CTE}
SELECT (row_number() OVER (ORDER BY total DESC, square_id))::INT AS rank, square_id, total
FROM totals ORDER BY total DESC, square_id LIMIT 10"""


def check_required_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each watch-list square exists in the history, with its total."""
    watch = read_table(spark, data_dir, "watch_squares")
    return explore.check_required(history(spark, data_dir), watch)


CHECK_REQUIRED_SQUARES_SQL = f"""WITH {TOTALS_CTE}
SELECT w.square_id, t.square_id IS NOT NULL AS present, t.total
FROM (SELECT DISTINCT square_id FROM watch_squares WHERE square_id IS NOT NULL) w
LEFT JOIN totals t USING (square_id)"""


def top5_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the five busiest squares."""
    return series.top_series_daily(history(spark, data_dir), 5)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total per square over its whole span, empty days 0."""
    return series.resample_sum_filled(history(spark, data_dir))


DAILY_CTE = f"""daily AS (
  SELECT s.square_id, d.day::DATE AS day, coalesce(x.total, 0)::DOUBLE AS total
  FROM (SELECT square_id, min(ts)::DATE AS lo, max(ts)::DATE AS hi FROM square_traffic GROUP BY 1) s,
       LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) d
  LEFT JOIN (SELECT square_id, ts::DATE AS day, sum({CLEAN_SQL}) AS total
             FROM square_traffic GROUP BY 1, 2) x
    ON x.square_id = s.square_id AND x.day = d.day::DATE)"""
DAILY_TOTALS_SQL = f"WITH {DAILY_CTE} SELECT square_id, day, total FROM daily"
TOP5_DAILY_TOTALS_SQL = f"""WITH {TOTALS_CTE}, {DAILY_CTE},
top AS (SELECT square_id, (row_number() OVER (ORDER BY total DESC, square_id))::INT AS rank
        FROM totals ORDER BY total DESC, square_id LIMIT 5)
SELECT top.rank, daily.square_id, daily.day, daily.total FROM daily JOIN top USING (square_id)"""


# --- resampling -----------------------------------------------------------------------
def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per square; saved by date, and read by the other hourly jobs from then on."""
    path = table_path(data_dir, "square_traffic")
    refresh_hourly(spark, path)
    saved = read_hourly(spark, path)
    return series.hourly_series(history(spark, data_dir)) if saved is None else saved


HOURLY_RESAMPLE_SQL = f"WITH {HOURLY_CTE} SELECT square_id, ts, internet, n_values FROM hourly"


def hourly_resample_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with every hour of each square's span present."""
    return series.resample_mean_filled(history(spark, data_dir))


HOURLY_RESAMPLE_FILLED_SQL = f"""
SELECT s.square_id, g.ts, x.internet, x.internet IS NULL AS filled
FROM (SELECT square_id, date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi
      FROM square_traffic GROUP BY 1) s,
     LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS ts) g
LEFT JOIN (SELECT square_id, date_trunc('hour', ts) AS ts, avg({CLEAN_SQL}) AS internet
           FROM square_traffic GROUP BY 1, 2) x
  ON x.square_id = s.square_id AND x.ts = g.ts"""


# --- calendar profiles and grid -------------------------------------------------------
def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 10-minute traffic by hour of day over all squares."""
    return explore.hourly_profile(history(spark, data_dir))


HOURLY_PROFILE_SQL = f"""SELECT hour(ts)::INT AS hour, avg({CLEAN_SQL}) AS mean_internet,
  count({CLEAN_SQL}) AS n FROM square_traffic GROUP BY 1 HAVING count({CLEAN_SQL}) > 0"""


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 10-minute traffic by hour of day, weekdays against weekends."""
    return explore.weekend_profile(history(spark, data_dir))


WEEKEND_PROFILE_SQL = f"""SELECT isodow(ts) >= 6 AS is_weekend, hour(ts)::INT AS hour,
  avg({CLEAN_SQL}) AS mean_internet, count({CLEAN_SQL}) AS n
FROM square_traffic GROUP BY 1, 2 HAVING count({CLEAN_SQL}) > 0"""


def spatial_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-square totals on the 100 x 100 grid, every cell present."""
    return explore.spatial_grid(series.series_totals(history(spark, data_dir)))


SPATIAL_GRID_SQL = f"""WITH {TOTALS_CTE}
SELECT (c.id // 100)::INT AS grid_row, (c.id % 100)::INT AS grid_col, c.id AS square_id,
  coalesce(t.total, 0)::DOUBLE AS total
FROM (SELECT range AS id FROM range(10000)) c LEFT JOIN totals t ON t.square_id = c.id"""


def grid_neighbourhood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals smoothed over each cell's 3 x 3 neighbourhood: hotspot maps less driven by one cell."""
    grid = explore.spatial_grid(series.series_totals(history(spark, data_dir)))
    return explore.neighbourhood_totals(grid, 1)


GRID_NEIGHBOURHOOD_TOTALS_SQL = f"""WITH {TOTALS_CTE},
g AS (SELECT (c.id // 100)::INT AS grid_row, (c.id % 100)::INT AS grid_col, c.id AS square_id,
        coalesce(t.total, 0)::DOUBLE AS total
      FROM (SELECT range AS id FROM range(10000)) c LEFT JOIN totals t ON t.square_id = c.id)
SELECT a.grid_row, a.grid_col, a.square_id, a.total, sum(b.total) AS neighbourhood_total,
  count(*) AS n_cells, sum(b.total) / count(*) AS neighbourhood_mean
FROM g a JOIN g b ON abs(a.grid_row - b.grid_row) <= 1 AND abs(a.grid_col - b.grid_col) <= 1
GROUP BY a.grid_row, a.grid_col, a.square_id, a.total"""


# --- distribution of totals -----------------------------------------------------------
def traffic_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of per-square totals in 50 equal-width bins."""
    return explore.density_histogram(series.series_totals(history(spark, data_dir)), "total", 50)


def traffic_log_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of ln(1 + total) per square in 50 bins."""
    return explore.density_histogram(series.series_totals(history(spark, data_dir)), "total", 50,
                                     log=True)


def _histogram_sql(x: str) -> str:
    return f"""WITH {TOTALS_CTE},
xs AS (SELECT {x} AS x FROM totals),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(x) AS n FROM xs),
c AS (SELECT least(floor((x - lo) / ((hi - lo) / 50))::INT, 49) AS bin, count(*) AS n
      FROM xs, r GROUP BY 1)
SELECT b.bin::INT AS bin, lo + b.bin * ((hi - lo) / 50) AS bin_lo,
  lo + b.bin * ((hi - lo) / 50) + ((hi - lo) / 50) AS bin_hi,
  coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / (r.n * ((hi - lo) / 50)) AS density
FROM (SELECT range AS bin FROM range(50)) b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin"""


TRAFFIC_DENSITY_HISTOGRAM_SQL = _histogram_sql("total")
TRAFFIC_LOG_DENSITY_HISTOGRAM_SQL = _histogram_sql("ln(1 + total)")


def totals_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and skewness of per-square totals."""
    return explore.distribution_summary(series.series_totals(history(spark, data_dir)), "total")


TOTALS_DISTRIBUTION_SUMMARY_SQL = f"""WITH {TOTALS_CTE},
m AS (SELECT count(*) AS n, avg(total) AS mean FROM totals)
SELECT m.n, m.mean, stddev_samp(total) AS stddev,
  CASE WHEN avg(power(total - m.mean, 2)) = 0 THEN NULL
       ELSE avg(power(total - m.mean, 3)) / power(avg(power(total - m.mean, 2)), 1.5) END AS skewness
FROM totals, m GROUP BY m.n, m.mean"""


# --- quality, previews and samples ----------------------------------------------------
def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the history: size, range, days, missing counts."""
    return explore.quality_report(history(spark, data_dir))


def _quality_sql(table: str) -> str:
    return f"""SELECT count(*) AS n_rows, count(DISTINCT square_id) AS n_squares,
  min(ts) AS first_ts, max(ts) AS last_ts,
  (floor(epoch(max(ts) - min(ts)) / 86400) + 1)::INT AS days,
  count(*) FILTER (WHERE square_id IS NULL) AS null_square,
  count(*) FILTER (WHERE internet IS NULL OR {NAN_SQL}) AS null_internet FROM {table}"""


HISTORY_QUALITY_REPORT_SQL = _quality_sql("square_traffic")


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square: expected 10-minute slots, rows, missing values and longest gap."""
    return explore.series_completeness(history(spark, data_dir))


SERIES_COMPLETENESS_SQL = """
SELECT square_id, min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch(max(ts) - min(ts)) // 600 + 1)::BIGINT AS expected, count(*) AS n_rows,
  count(*) FILTER (WHERE internet IS NULL OR lower(internet::VARCHAR) = 'nan') AS missing_values,
  (epoch(max(ts) - min(ts)) // 600 + 1)::BIGINT - count(*) AS missing_slots,
  coalesce(max(gap), 0)::BIGINT AS longest_gap
FROM (SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY square_id ORDER BY ts)) / 600 - 1 AS gap
      FROM square_traffic) GROUP BY square_id"""


def series_head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest rows of every square."""
    return explore.series_head(history(spark, data_dir), 10).select(
        "square_id", F.col("row_num").cast("int").alias("row_num"), "ts", "internet")


SERIES_HEAD_PREVIEW_SQL = """SELECT square_id, row_num::INT AS row_num, ts, internet FROM (
  SELECT *, row_number() OVER (PARTITION BY square_id ORDER BY ts) AS row_num FROM square_traffic)
WHERE row_num <= 10"""


def first_days_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square, its first fourteen dates with data: rows and peak value."""
    return explore.first_n_days(history(spark, data_dir), 14).select(
        "square_id", F.col("day_num").cast("int").alias("day_num"), "day", "n_rows", "max_internet")


FIRST_DAYS_SUMMARY_SQL = f"""SELECT square_id, day_num::INT AS day_num, day, n_rows, max_internet FROM (
  SELECT square_id, ts::DATE AS day, count(*) AS n_rows, max({CLEAN_SQL}) AS max_internet,
    row_number() OVER (PARTITION BY square_id ORDER BY ts::DATE) AS day_num
  FROM square_traffic GROUP BY square_id, ts::DATE) WHERE day_num <= 14"""


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample, written as Parquet and read back."""
    sample = explore.sample_rows(history(spark, data_dir), 0.01, 42)
    return write_parquet(sample, run_dir(spark, "sample_history") + "/sample")


def write_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rewritten as snappy Parquet partitioned by day, read back."""
    return write_series_by_day(history(spark, data_dir),
                               run_dir(spark, "write_history_by_day") + "/history")


WRITE_HISTORY_BY_DAY_SQL = "SELECT square_id, ts, internet, ts::DATE AS day FROM square_traffic"


def approx_distinct_squares_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of squares reporting each day (HyperLogLog++)."""
    return explore.approx_distinct_daily(history(spark, data_dir))


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of all 10-minute values."""
    return explore.approx_quantiles(history(spark, data_dir))


# --- anomalies ------------------------------------------------------------------------
def busiest_square_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly value of the busiest square, flagged against its IQR fences."""
    return anomalies.busiest_anomaly_hours(history(spark, data_dir))


BUSIEST_SQUARE_ANOMALY_HOURS_SQL = f"""WITH {TOTALS_CTE}, {HOURLY_CTE}, {FENCES_CTE},
busiest AS (SELECT square_id FROM totals ORDER BY total DESC, square_id LIMIT 1)
SELECT h.square_id, h.ts, h.internet, f.lower_fence, f.upper_fence,
  (h.internet < f.lower_fence OR h.internet > f.upper_fence) AS is_anomaly
FROM hourly h JOIN busiest USING (square_id) JOIN fences f USING (square_id)"""


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values outside each square's interquartile fences."""
    return anomalies.iqr_anomalies(hourly(spark, data_dir))


IQR_ANOMALIES_SQL = f"""WITH {HOURLY_CTE}, {FENCES_CTE}
SELECT h.square_id, h.ts, h.internet, f.lower_fence, f.upper_fence
FROM hourly h JOIN fences f USING (square_id)
WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per square: fences, anomaly count and the largest anomaly with its hour."""
    return anomalies.anomaly_summary(hourly(spark, data_dir))


ANOMALY_SUMMARY_CTE = f"""summary AS (
  SELECT f.square_id, f.q1, f.q3, f.lower_fence, f.upper_fence,
    count(*) FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) AS n_anomalies,
    max(h.internet) FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) AS max_anomaly,
    arg_min(h.ts, struct_pack(nv := -h.internet, t := h.ts))
      FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) AS max_anomaly_ts
  FROM hourly h JOIN fences f USING (square_id)
  GROUP BY f.square_id, f.q1, f.q3, f.lower_fence, f.upper_fence)"""
ANOMALY_SUMMARY_SQL = f"WITH {HOURLY_CTE}, {FENCES_CTE}, {ANOMALY_SUMMARY_CTE} SELECT * FROM summary"


def citywide_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where squares were anomalous together, with the share of squares."""
    return anomalies.citywide_anomaly_hours(hourly(spark, data_dir))


CITYWIDE_ANOMALY_HOURS_SQL = f"""WITH {HOURLY_CTE}, {FENCES_CTE}
SELECT h.ts, count(*) FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) AS n_anomalous,
  count(*) AS n_squares,
  count(*) FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) / count(*) AS share
FROM hourly h JOIN fences f USING (square_id) GROUP BY h.ts
HAVING count(*) FILTER (WHERE h.internet < f.lower_fence OR h.internet > f.upper_fence) > 0"""


def approx_anomaly_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences from approximate quartiles, with the rows outside them."""
    return anomalies.approx_anomaly_fences(hourly(spark, data_dir))


# --- rolling statistics ---------------------------------------------------------------
def rolling_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-row mean and sample deviation of every hourly series."""
    return rolling_stats(hourly(spark, data_dir), 24)


ROLLING_STATS_HOURLY_SQL = f"""WITH {HOURLY_CTE}
SELECT square_id, ts, internet,
  CASE WHEN count(*) OVER w = 24 THEN avg(internet) OVER w END AS rolling_mean,
  CASE WHEN count(*) OVER w = 24 THEN stddev_samp(internet) OVER w END AS rolling_std
FROM hourly WINDOW w AS (PARTITION BY square_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""


# --- the whole exploration job ----------------------------------------------------------
def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploration table written under one folder; returns the index of tables.

    The hourly series and the totals are materialised once and reused by the
    tables built on them, so the raw history is scanned twice in all.
    """
    folder = run_dir(spark, "exploration_report")
    facts = history(spark, data_dir)
    totals = write_parquet(series.series_totals(facts), f"{folder}/totals")
    hourly_df = write_series_by_day(series.hourly_series(facts), f"{folder}/hourly_series")
    hs = hourly_df.select("square_id", "ts", "internet")
    busiest = series.top_series(facts, 1).select("square_id")
    one = hs.join(F.broadcast(busiest), "square_id", "left_semi")
    tables = {
        "top_squares": series.top_series(facts, 10),
        "density_histogram": explore.density_histogram(totals, "total", 50),
        "log_density_histogram": explore.density_histogram(totals, "total", 50, log=True),
        "totals_summary": explore.distribution_summary(totals, "total"),
        "spatial_grid": explore.spatial_grid(totals),
        "first_days": explore.first_n_days(facts.join(F.broadcast(busiest), "square_id",
                                                      "left_semi"), 14),
        "busiest_rolling": rolling_stats(one, 24),
        "busiest_adf": autoregression.adf_test(one),
        "busiest_acf": stats.acf(one, 72),
        "busiest_pacf": stats.pacf(one, 72),
        "busiest_decompose": stats.seasonal_decompose(
            stats.first_rows(stats.clean_rows(facts.join(F.broadcast(busiest), "square_id",
                                                         "left_semi")), 432), 144, min_rows=432),
        "anomalies": anomalies.iqr_anomalies(hs),
        "anomaly_summary": anomalies.anomaly_summary(hs),
        "hourly_profile": explore.hourly_profile(facts),
        "weekend_profile": explore.weekend_profile(facts),
        "top5_daily": series.top_series_daily(facts, 5),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return spark.createDataFrame([(k, f"{folder}/{k}") for k in tables], "table string, path string")
