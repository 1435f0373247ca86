"""Report jobs against the same results stated in DuckDB SQL, on normal and on odd tables."""

from __future__ import annotations

import pytest

from gridcast.plans import accuracy, reports
from tests.conftest import assert_same, run_sql

CASES = [
    (reports.series_extent, reports.SERIES_EXTENT_SQL),
    (reports.describe_series, reports.DESCRIBE_SERIES_SQL),
    (reports.fit_scaler, reports.FIT_SCALER_SQL),
    (reports.daily_profile, reports.DAILY_PROFILE_SQL),
    (reports.order_series, reports.ORDER_SERIES_SQL),
    (reports.latest_readings, reports.LATEST_READINGS_SQL),
    (reports.head_tail, reports.HEAD_TAIL_SQL),
    (reports.forecast_times, reports.FORECAST_TIMES_SQL),
    (reports.min_history_gate, reports.MIN_HISTORY_GATE_SQL),
    (reports.gap_report, reports.GAP_REPORT_SQL),
    (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    (reports.reading_quality, reports.READING_QUALITY_SQL),
    (reports.restated_actuals, reports.RESTATED_ACTUALS_SQL),
    (reports.lag_windows, reports.LAG_WINDOWS_SQL),
    (reports.window_quality_gate, reports.WINDOW_QUALITY_GATE_SQL),
    (reports.chronological_split, reports.CHRONOLOGICAL_SPLIT_SQL),
    (reports.stale_series, reports.STALE_SERIES_SQL),
    (accuracy.join_forecast_actual, accuracy.JOIN_FORECAST_ACTUAL_SQL),
    (accuracy.filter_mature, accuracy.FILTER_MATURE_SQL),
    (accuracy.align_period, accuracy.ALIGN_PERIOD_SQL),
    (accuracy.period_metrics, accuracy.PERIOD_METRICS_SQL),
    (accuracy.r2_score, accuracy.R2_SCORE_SQL),
    (accuracy.point_errors, accuracy.POINT_ERRORS_SQL),
    (accuracy.rolling_errors, accuracy.ROLLING_ERRORS_SQL),
    (accuracy.version_leaderboard, accuracy.VERSION_LEADERBOARD_SQL),
    (accuracy.error_by_hour, accuracy.ERROR_BY_HOUR_SQL),
    (accuracy.error_by_horizon, accuracy.ERROR_BY_HORIZON_SQL),
    (accuracy.skill_vs_baseline, accuracy.SKILL_VS_BASELINE_SQL),
    (accuracy.point_accuracy, accuracy.POINT_ACCURACY_SQL),
    (accuracy.expected_band, accuracy.EXPECTED_BAND_SQL),
    (accuracy.last_value_baseline, accuracy.LAST_VALUE_BASELINE_SQL),
    (accuracy.pending_backlog, accuracy.PENDING_BACKLOG_SQL),
    (accuracy.forecast_coverage, accuracy.FORECAST_COVERAGE_SQL),
    (accuracy.latest_forecast, accuracy.LATEST_FORECAST_SQL),
    (accuracy.forecast_bias, accuracy.FORECAST_BIAS_SQL),
    (accuracy.weekly_error_trend, accuracy.WEEKLY_ERROR_TREND_SQL),
    (accuracy.total_load, accuracy.TOTAL_LOAD_SQL),
    (accuracy.error_incidents, accuracy.ERROR_INCIDENTS_SQL),
    (accuracy.forecast_ranges, accuracy.FORECAST_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(folder, sql))
