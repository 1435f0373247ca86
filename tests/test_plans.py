"""Physical plans: pushed filters, pruned scans, JVM-only relational jobs, group limits."""

from __future__ import annotations

import io
import contextlib

from gridcast.plans import accuracy, reports, tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_range_scan_pushes_both_bounds(spark, sf001):
    plan = plan_of(tables.scan_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan
    assert "ReadSchema: struct<series_id:string,ts:timestamp,value:double>" in plan


def test_extent_reads_only_its_columns(spark, sf001):
    plan = plan_of(reports.series_extent(spark, sf001))
    assert "ReadSchema: struct<series_id:string,ts:timestamp>" in plan


def test_version_filter_reaches_the_forecast_scan(spark, sf001):
    plan = plan_of(accuracy.point_accuracy(spark, sf001))
    assert "EqualTo(model_version,v1)" in plan and "EqualTo(horizon,1)" in plan


def test_relational_jobs_stay_in_the_jvm(spark, sf001):
    for job in (accuracy.rolling_errors, accuracy.version_leaderboard, reports.lag_windows, tables.score_ready):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_newest_rows_use_a_group_limit(spark, sf001):
    for job in (reports.latest_readings, reports.head_tail):
        assert "WindowGroupLimit" in plan_of(job(spark, sf001)), job.__name__
