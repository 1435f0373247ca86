"""Table jobs (scans, merges, scoring, registry, scalers) against DuckDB SQL, on normal and odd tables."""

from __future__ import annotations

import pytest

from gridcast.plans import tables
from tests.conftest import assert_same, run_sql

CASES = [
    (tables.scan_readings, tables.SCAN_READINGS_SQL),
    (tables.scan_forecasts, tables.SCAN_FORECASTS_SQL),
    (tables.filter_model_horizon, tables.FILTER_MODEL_HORIZON_SQL),
    (tables.upsert_readings, tables.UPSERT_READINGS_SQL),
    (tables.upsert_forecasts, tables.UPSERT_FORECASTS_SQL),
    (tables.insert_pending_metrics, tables.INSERT_PENDING_METRICS_SQL),
    (tables.score_ready, tables.SCORE_READY_SQL),
    (tables.upsert_point_metrics, tables.UPSERT_POINT_METRICS_SQL),
    (tables.evaluate_latest, tables.EVALUATE_LATEST_SQL),
    (tables.append_period_metrics, tables.APPEND_PERIOD_METRICS_SQL),
    (tables.check_constraints, tables.CHECK_CONSTRAINTS_SQL),
    (tables.model_registry, tables.MODEL_REGISTRY_SQL),
    (tables.model_weights, tables.MODEL_WEIGHTS_SQL),
    (tables.load_or_fit_scaler, tables.LOAD_OR_FIT_SCALER_SQL),
    (tables.scale, tables.SCALE_SQL),
    (tables.hourly_rollup, tables.HOURLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), run_sql(folder, sql))
