"""Chunked windows with tiny chunks and buckets (many halo edges) still give the exact answers."""

from __future__ import annotations

import pytest

from gridcast.operators import ordered
from gridcast.plans import accuracy, forecasting, reports
from tests.conftest import assert_same, run_sql

CASES = [
    (reports.order_series, reports.ORDER_SERIES_SQL),
    (reports.lag_windows, reports.LAG_WINDOWS_SQL),
    (reports.window_quality_gate, reports.WINDOW_QUALITY_GATE_SQL),
    (reports.chronological_split, reports.CHRONOLOGICAL_SPLIT_SQL),
    (reports.gap_report, reports.GAP_REPORT_SQL),
    (accuracy.rolling_errors, accuracy.ROLLING_ERRORS_SQL),
    (accuracy.skill_vs_baseline, accuracy.SKILL_VS_BASELINE_SQL),
    (accuracy.last_value_baseline, accuracy.LAST_VALUE_BASELINE_SQL),
    (forecasting.affected_windows, forecasting.AFFECTED_WINDOWS_SQL),
    (forecasting.backfill_missing_targets, forecasting.BACKFILL_MISSING_TARGETS_SQL),
]


@pytest.fixture
def tiny_chunks(monkeypatch):
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 37)
    monkeypatch.setattr(ordered, "BUCKET_HOURS", 29)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tiny_chunks_match_sql(spark, odd, tiny_chunks, job, sql):
    assert_same(job(spark, odd), run_sql(odd, sql))


def test_quartiles_with_few_value_buckets(spark, odd, monkeypatch):
    from gridcast.operators import series

    monkeypatch.setattr(series, "VALUE_RANGES", 3)
    assert_same(reports.describe_series(spark, odd), run_sql(odd, reports.DESCRIBE_SERIES_SQL))


def test_quartiles_of_spiky_and_constant_series(spark):
    """Most values equal, a few far away; and one value throughout. Ranges hold a share of the distinct values each."""
    import numpy as np

    from gridcast.operators import series

    rng = np.random.default_rng(3)
    spiky = np.concatenate([np.full(3000, 5.0), 5 + rng.random(2001) / 1e6, [1e12, -1e12]])
    rows = [("spiky", float(v)) for v in spiky] + [("constant", 7.0)] * 500 + [("one", 1.5), ("none", None), ("none", float("nan"))]
    found = {r.series_id: r for r in series.describe_series(spark.createDataFrame(rows, "series_id string, value double")).collect()}
    assert set(found) == {"spiky", "constant", "one"}
    assert [found["spiky"][q] for q in ("q25", "q50", "q75")] == pytest.approx(np.quantile(spiky, [0.25, 0.5, 0.75]), rel=1e-12)
    assert [found["constant"][q] for q in ("min", "q25", "q50", "q75", "max", "std")] == [7.0] * 5 + [0.0]
    assert found["one"].q50 == 1.5 and found["one"].std is None
