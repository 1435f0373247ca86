"""Replaying a stream epoch changes nothing. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from gridcast.sources.store import EpochStore
from gridcast.streaming import jobs

T0 = dt.datetime(2024, 5, 1)


def batch(spark, rows):
    return spark.createDataFrame(rows, jobs.READINGS_SCHEMA)


def table(store):
    return sorted(tuple(r) for r in jobs.current_of(store).select("series_id", "ts", "value").collect())


def counts(store):
    return {(r["series_id"], r["ts"]): r["n_deliveries"] for r in store.read(jobs.CURRENT).collect()}


def test_replayed_epoch_is_applied_once(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-epochs-")
    store = EpochStore(spark, folder, folder)
    first = batch(spark, [("a", T0, 1.0, T0, T0), ("a", T0 + dt.timedelta(hours=1), 2.0, T0, T0)])
    second = batch(spark, [("a", T0, 5.0, T0, T0 + dt.timedelta(hours=3))])
    jobs.merge_batch(store, first, 0)
    jobs.merge_batch(store, second, 1)
    after = (table(store), counts(store))
    jobs.merge_batch(store, second, 1)
    jobs.merge_batch(store, first, 0)
    assert (table(store), counts(store)) == after
    assert dict(((s, t), v) for s, t, v in after[0])[("a", T0)] == 5.0
    assert after[1][("a", T0)] == 2


def test_late_correction_in_a_later_epoch_wins(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-epochs-")
    store = EpochStore(spark, folder, folder)
    jobs.merge_batch(store, batch(spark, [("b", T0, 1.0, T0, T0 + dt.timedelta(days=2))]), 0)
    jobs.merge_batch(store, batch(spark, [("b", T0, 9.0, T0, T0 + dt.timedelta(days=1))]), 1)
    assert table(store) == [("b", T0, 1.0)]


def test_tied_deliveries_give_the_same_rows_in_any_split(spark):
    """Equal change times: readings go to the later arrival, scores to the greater value."""
    late = T0 + dt.timedelta(days=1)
    rows = [("c", T0, 5.0, T0, late), ("c", T0, 3.0, T0 + dt.timedelta(hours=2), late), ("c", T0, 4.0, T0 + dt.timedelta(hours=1), late)]
    for split in ([rows], [rows[:1], rows[1:]], [rows[1:2], rows[:1], rows[2:]], [rows[2:], rows[1:2], rows[:1]]):
        folder = tempfile.mkdtemp(prefix="gridcast-epochs-")
        store = EpochStore(spark, folder, folder)
        for epoch, part in enumerate(split):
            jobs.merge_batch(store, batch(spark, part), epoch)
        assert table(store) == [("c", T0, 3.0)]
        assert [r.value for r in jobs.actuals_of(store).collect()] == [5.0]


def test_a_month_left_without_actuals_loses_its_scores(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-epochs-")
    store = EpochStore(spark, folder, folder)
    forecasts = spark.createDataFrame([("d", T0, "v1", 2.0)], "series_id string, ts timestamp, model_version string, yhat double").selectExpr("*", "1 horizon")
    score, rolling = jobs.score_handler(store, forecasts), jobs.rolling_handler(store, forecasts)
    for epoch, value in enumerate((1.0, None, 4.0, None)):
        own = batch(spark, [("d", T0, value, T0, T0 + dt.timedelta(hours=epoch))])
        score(own, epoch)
        rolling(own, epoch)
        count = 0 if value is None else 1
        assert store.read("point_scores").where("n_points > 0").count() == count
        assert store.read("rolling_errors").where("n_in_window > 0").count() == count


def test_streams_keep_the_current_one_hour_forecasts(spark):
    from gridcast.streaming.jobs import one_hour_forecasts

    rows = [
        ("a", "2024-01-01 00:00:00", "v1", 1, 5.0, "2024-01-01 00:00:00"),
        ("a", "2024-01-01 00:00:00", "v1", 1, 4.0, "2024-01-02 00:00:00"),
        ("a", "2024-01-01 00:00:00", "v1", 3, 9.0, "2024-01-03 00:00:00"),
        ("b", "2024-01-01 00:00:00", "v2", 1, 7.0, None),
    ]
    writes = spark.createDataFrame(rows, "series_id string, ts string, model_version string, horizon int, yhat double, generated_at string").selectExpr(
        "series_id", "cast(ts AS timestamp) AS ts", "model_version", "horizon", "yhat", "cast(NULL AS decimal(3,2)) AS confidence", "cast(generated_at AS timestamp_ntz) AS generated_at"
    )
    kept = one_hour_forecasts(writes)
    try:
        assert kept.is_cached
        assert sorted((r.series_id, r.model_version, r.horizon, r.yhat) for r in kept.collect()) == [("a", "v1", 1, 4.0), ("b", "v2", 1, 7.0)]
    finally:
        kept.unpersist()


def test_newest_hours_keep_all_their_deliveries(spark):
    from gridcast.operators import series
    from tests.test_plans import plan_of

    rows = [("a", T0 + dt.timedelta(hours=k), float(k), T0, T0 + dt.timedelta(hours=k + late)) for k in range(40) for late in (1, 2)] + [("b", T0, 7.0, T0, T0)]
    recent = series.newest_hours(spark.createDataFrame(rows, jobs.READINGS_SCHEMA), 24)
    assert "WindowGroupLimit" in plan_of(recent)  # older hours are dropped before the shuffle
    found = sorted((r.series_id, r.value) for r in recent.collect())
    assert found == sorted([("a", float(k)) for k in range(16, 40)] * 2 + [("b", 7.0)])
