"""Stored forecasts, weights and values survive the jobs that write beside them. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.functions import recurrent
from gridcast.operators import models
from gridcast.plans import forecasting, tables
from gridcast.plans.cycle import forecast_cycle
from gridcast.session import new_work_dir
from gridcast.sources.store import TableStore


def weight_table(spark, *versions):
    rows = [row for i, v in enumerate(versions) for row in models.weight_rows(v, recurrent.init_params(4, seed=i))]
    return spark.createDataFrame(rows, models.WEIGHTS_SCHEMA)


def test_new_weights_leave_other_versions(spark, sf0001):
    store = TableStore(spark, sf0001, new_work_dir(spark, "weights-test"))
    before = {r.model_version for r in store.read("weights").select("model_version").distinct().collect()}
    for _ in range(2):
        store.replace_version("weights", weight_table(spark, "new"), "new")
    found = {r.model_version: r["count"] for r in store.read("weights").groupBy("model_version").count().collect()}
    assert set(found) == before | {"new"} and set(found.values()) == {len(recurrent.TENSOR_NAMES)}


def test_cycle_refuses_a_version_without_weights(spark, sf0001):
    path = new_work_dir(spark, "cycle-test")
    store = TableStore(spark, sf0001, path)
    weight_table(spark, "other").write.parquet(store.path("weights"))
    with pytest.raises(ValueError, match="no weights stored"):
        forecast_cycle(spark, sf0001, "v1", store=path)
    assert not store.has("forecasts")


def test_incomplete_weights_are_reported(spark):
    with pytest.raises(ValueError, match="lack tensors"):
        models.load_params(weight_table(spark, "v").where("name <> 'fc.bias'"))


def test_second_merge_reads_only_touched_months(spark):
    store = TableStore(spark, new_work_dir(spark, "no-source"), new_work_dir(spark, "merge-test"))
    rows = [("a", dt.datetime(2024, month, 1), float(month)) for month in range(1, 7)]
    schema = "series_id string, ts timestamp, value double"
    store.merge("readings", spark.createDataFrame(rows, schema), lambda old, new: new)
    late = spark.createDataFrame([("a", dt.datetime(2024, 3, 1, 5), 9.0)], schema)
    plan = store.touched_rows("readings", late)._jdf.queryExecution().executedPlan().toString()
    assert "= 2024-03)" in plan and "2024-04" not in plan
    store.merge("readings", late, lambda old, new: old.unionByName(new))
    assert sorted(r.value for r in store.read("readings").collect()) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 9.0]


def test_jobs_see_series_added_to_the_store(spark, sf0001):
    """A series that only the store holds is forecast and scored by the jobs on that store."""
    store = TableStore(spark, sf0001, new_work_dir(spark, "added-series"))
    start = dt.datetime(2024, 12, 1)
    rows = [("added", start + dt.timedelta(hours=i), 100.0 + i % 24, start, start) for i in range(60)]
    new = spark.createDataFrame(rows, "series_id string, ts timestamp, value double, created_at timestamp_ntz, updated_at timestamp_ntz")
    store.merge("readings", new, lambda old, more: old.unionByName(more.select(old.columns)))
    assert forecasting.forecast_next(spark, sf0001, store=store.store).where("series_id = 'added'").count() == 1
    assert forecasting.backfill_forecasts(spark, sf0001, store=store.store).where("series_id = 'added'").count() == 36
    assert tables.score_ready(spark, sf0001, store=store.store).where("series_id = 'added'").count() == 36
