"""Every job with a reference SQL statement gives the same rows as DuckDB."""

import pytest

from gridcast.plans import exploration as ex
from gridcast.plans import features as fe
from gridcast.plans import forecasting as fc
from gridcast.plans import ingest as ig
from gridcast.plans import statistics as st
from gridcast.streaming import jobs as sj
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (ex.busiest_square_anomaly_hours, ex.BUSIEST_SQUARE_ANOMALY_HOURS_SQL),
    (ex.square_totals, ex.SQUARE_TOTALS_SQL),
    (ex.top_squares, ex.TOP_SQUARES_SQL),
    (ex.check_required_squares, ex.CHECK_REQUIRED_SQUARES_SQL),
    (ex.top5_daily_totals, ex.TOP5_DAILY_TOTALS_SQL),
    (ex.daily_totals, ex.DAILY_TOTALS_SQL),
    (ex.hourly_resample, ex.HOURLY_RESAMPLE_SQL),
    (ex.hourly_resample_filled, ex.HOURLY_RESAMPLE_FILLED_SQL),
    (ex.hourly_profile, ex.HOURLY_PROFILE_SQL),
    (ex.weekend_profile, ex.WEEKEND_PROFILE_SQL),
    (ex.spatial_grid, ex.SPATIAL_GRID_SQL),
    (ex.grid_neighbourhood_totals, ex.GRID_NEIGHBOURHOOD_TOTALS_SQL),
    (ex.traffic_density_histogram, ex.TRAFFIC_DENSITY_HISTOGRAM_SQL),
    (ex.traffic_log_density_histogram, ex.TRAFFIC_LOG_DENSITY_HISTOGRAM_SQL),
    (ex.totals_distribution_summary, ex.TOTALS_DISTRIBUTION_SUMMARY_SQL),
    (ex.history_quality_report, ex.HISTORY_QUALITY_REPORT_SQL),
    (ex.series_completeness, ex.SERIES_COMPLETENESS_SQL),
    (ex.series_head_preview, ex.SERIES_HEAD_PREVIEW_SQL),
    (ex.first_days_summary, ex.FIRST_DAYS_SUMMARY_SQL),
    (ex.write_history_by_day, ex.WRITE_HISTORY_BY_DAY_SQL),
    (ex.iqr_anomalies, ex.IQR_ANOMALIES_SQL),
    (ex.anomaly_summary, ex.ANOMALY_SUMMARY_SQL),
    (ex.citywide_anomaly_hours, ex.CITYWIDE_ANOMALY_HOURS_SQL),
    (ex.rolling_stats_hourly, ex.ROLLING_STATS_HOURLY_SQL),
    (fe.time_split, fe.TIME_SPLIT_SQL),
    (fe.minmax_scalers, fe.MINMAX_SCALERS_SQL),
    (fe.minmax_scale_series, fe.MINMAX_SCALE_SERIES_SQL),
    (fe.lag_features, fe.LAG_FEATURES_SQL),
    (fe.sliding_windows, fe.SLIDING_WINDOWS_SQL),
    (fe.test_windows, fe.TEST_WINDOWS_SQL),
    (fe.holdout_split, fe.HOLDOUT_SPLIT_SQL),
    (fe.forecast_metrics, fe.FORECAST_METRICS_SQL),
    (fe.performance_table, fe.PERFORMANCE_TABLE_SQL),
    (fe.failure_analysis, fe.FAILURE_ANALYSIS_SQL),
    (fe.forecast_vs_actual, fe.FORECAST_VS_ACTUAL_SQL),
    (fe.forecast_residual_anomalies, fe.FORECAST_RESIDUAL_ANOMALIES_SQL),
    (ig.read_layout_a, ig.READ_LAYOUT_A_SQL),
    (ig.read_layout_b, ig.READ_LAYOUT_B_SQL),
    (ig.reconcile_landing_with_history, ig.RECONCILE_LANDING_WITH_HISTORY_SQL),
    (ig.union_landing_sources, ig.UNION_LANDING_SOURCES_SQL),
    (ig.dedup_intervals, ig.DEDUP_INTERVALS_SQL),
    (ig.ingest_landing, ig.INGEST_LANDING_SQL),
    (ig.ingest_quality_report, ig.INGEST_QUALITY_REPORT_SQL),
    (ig.ingest_landing_incremental, ig.INGEST_LANDING_INCREMENTAL_SQL),
    (ig.merge_into_history, ig.MERGE_INTO_HISTORY_SQL),
    (ig.refresh_hourly_table, ig.REFRESH_HOURLY_TABLE_SQL),
    (st.acf_hourly, st.ACF_HOURLY_SQL),
    (fc.forecast_day_smoothed, fc.FORECAST_DAY_SMOOTHED_SQL),
    (st.seasonal_decompose_hourly, st.SEASONAL_DECOMPOSE_HOURLY_SQL),
    (st.seasonal_decompose_raw, st.SEASONAL_DECOMPOSE_RAW_SQL),
    (sj.stream_square_totals, sj.STREAM_SQUARE_TOTALS_SQL),
    (sj.stream_hourly_means, ex.HOURLY_RESAMPLE_SQL),
    (sj.stream_anomaly_alerts, sj.STREAM_ANOMALY_ALERTS_SQL),
    (sj.stream_ingest_landing, ig.INGEST_LANDING_SQL),
    (sj.compact_landed_history, sj.COMPACT_LANDED_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


ODD = [ex.square_totals, ex.hourly_resample, ex.daily_totals, ex.anomaly_summary,
       ex.series_completeness, ig.ingest_landing, ig.dedup_intervals, fe.forecast_metrics,
       ex.check_required_squares, ig.ingest_landing_incremental, sj.stream_ingest_landing,
       ig.merge_into_history, ig.refresh_hourly_table, sj.compact_landed_history]


@pytest.mark.parametrize("job", ODD, ids=[j.__name__ for j in ODD])
def test_odd_tables(spark, odd, job):
    """Nulls, repeated rows and repeated keys still give the rows the SQL statement gives."""
    sql = dict((c[0], c[1]) for c in CASES)[job]
    assert_same(job(spark, odd).toPandas(), duck(odd).execute(sql).df())
