"""Writing jobs rerun against the same store leave the tables as they were."""

from __future__ import annotations

import os
import tempfile

from gridcast.plans import forecasting, tables
from tests.conftest import rows_of


def snapshot(spark, store, name):
    from gridcast.sources.store import read_partitioned

    return sorted(rows_of(read_partitioned(spark, os.path.join(store, f"{name}.parquet"))), key=repr)


def test_score_ready_rerun_changes_nothing(spark, sf0001):
    store = tempfile.mkdtemp(prefix="gridcast-store-")
    first = sorted(rows_of(tables.score_ready(spark, sf0001, store=store)), key=repr)
    table = snapshot(spark, store, "metrics")
    again = sorted(rows_of(tables.score_ready(spark, sf0001, store=store)), key=repr)
    assert first == again and snapshot(spark, store, "metrics") == table


def test_pending_rows_are_added_once(spark, sf0001):
    store = tempfile.mkdtemp(prefix="gridcast-store-")
    assert tables.insert_pending_metrics(spark, sf0001, store=store).count() > 0
    assert tables.insert_pending_metrics(spark, sf0001, store=store).count() == 0


def test_upserts_are_idempotent(spark, sf0001):
    store = tempfile.mkdtemp(prefix="gridcast-store-")
    first = sorted(rows_of(tables.upsert_readings(spark, sf0001, store=store).drop("n_deliveries")), key=repr)
    again = sorted(rows_of(tables.upsert_readings(spark, sf0001, store=store).drop("n_deliveries")), key=repr)
    assert first == again


def test_backfill_resumes_only_missing_targets(spark, sf0001):
    store = tempfile.mkdtemp(prefix="gridcast-store-")
    made = forecasting.backfill_forecasts(spark, sf0001, store=store).count()
    assert made > 0
    assert forecasting.backfill_forecasts(spark, sf0001, only_missing=True, store=store).count() == 0
    metrics = snapshot(spark, store, "metrics")
    scored = [r for r in metrics if r[8] == 1 and r[2] == "v1"]
    assert scored, "backfill scored nothing"


def test_second_cycle_adds_nothing(spark, sf0001):
    from gridcast.plans import cycle

    store = tempfile.mkdtemp(prefix="gridcast-store-")
    first = {r["step"]: r["n_rows"] for r in cycle.forecast_cycle(spark, sf0001, store=store).collect()}
    assert first["backfill_forecasts"] > 0 and first["forecast_next"] > 0
    again = {r["step"]: r["n_rows"] for r in cycle.forecast_cycle(spark, sf0001, store=store, only_missing=True).collect()}
    assert again["fit_scalers"] == 0 and again["backfill_forecasts"] == 0 and again["insert_pending"] == 0
    assert again["score_ready"] == first["score_ready"]


def test_period_append_refuses_an_existing_key(spark, sf0001):
    import pytest

    store = tempfile.mkdtemp(prefix="gridcast-store-")
    assert tables.append_period_metrics(spark, sf0001, store=store).count() > 0
    with pytest.raises(ValueError):
        tables.append_period_metrics(spark, sf0001, store=store)
