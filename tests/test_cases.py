"""Hand-built cases: windows, gates, scaling, errors, splits, merges and champion choice.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F

from gridcast.functions.current import current_forecasts, current_readings
from gridcast.operators import evaluation, merges, scaling, series, windows
from gridcast.plans.forecasting import champion, pooled_validation_loss

T0 = dt.datetime(2024, 1, 1, 0, 0)
READING_SCHEMA = "series_id string, ts timestamp, value double, created_at timestamp_ntz, updated_at timestamp_ntz"
FORECAST_SCHEMA = (
    "series_id string, ts timestamp, yhat double, model_version string, generated_at timestamp_ntz, "
    "confidence decimal(3,2), horizon int"
)


def hours(n, start=T0, step=1):
    return [start + dt.timedelta(hours=step * i) for i in range(n)]


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def series_rows(sid, values, start=T0, step=1):
    return [(sid, t, v, t, t) for t, v in zip(hours(len(values), start, step), values)]


def test_window_counts_and_gate(spark):
    rows = []
    for n in (23, 24, 25):
        rows += series_rows(f"s{n}", [float(i) for i in range(n)])
    cur = current_readings(readings(spark, rows))
    gate = {r["series_id"]: r["eligible"] for r in series.min_history_gate(cur.withColumn("created_at", F.lit(None))).collect()}
    assert gate == {"s23": False, "s24": True, "s25": True}
    made = {r["series_id"]: r["n_windows"] for r in windows.window_quality_gate(cur).collect()}
    assert made == {"s25": 1}
    lw = windows.lag_windows(cur, scaling.fit_scaler(cur)).collect()
    assert len(lw) == 1 and len(lw[0]["features"]) == 24
    assert lw[0]["features"][0] == 0.0 and lw[0]["label"] == 1.0


def test_missing_hour_kept_but_not_contiguous(spark):
    vals = [float(i) for i in range(26)]
    rows = series_rows("g", vals[:10]) + series_rows("g", vals[10:], T0 + dt.timedelta(hours=11))
    cur = current_readings(readings(spark, rows))
    out = windows.with_windows(cur).where("position >= 24").orderBy("ts").collect()
    assert [r["contiguous"] for r in out] == [False, False]


def test_null_and_nan_windows_skipped(spark):
    vals = [1.0] * 30
    vals[5] = None
    vals[27] = float("nan")
    cur = current_readings(readings(spark, series_rows("q", vals)))
    gate = windows.window_quality_gate(cur).first()
    # the NULL at position 5 lies in every window ending at positions 24..29
    assert gate["n_windows"] == 6 and gate["n_made"] == 0 and gate["n_skipped"] == 6
    w = windows.with_windows(cur).where("position = 24").first()
    assert w["features"][5] is None


def test_constant_and_stale_scalers(spark):
    rows = series_rows("flat", [5.0] * 3) + series_rows("grow", [10.0, 20.0, 40.0])
    cur = current_readings(readings(spark, rows))
    stored = spark.createDataFrame(
        [("grow", "v1", 10.0, 20.0, 2, T0)],
        "series_id string, model_version string, lo double, hi double, n_fitted bigint, fitted_at timestamp_ntz",
    )
    sc = scaling.load_or_fit_scaler(cur, stored, "v1")
    z = {(r["series_id"], r["ts"]): r["z"] for r in scaling.scale(cur, sc).collect()}
    assert all(v == 0.0 for (s, _), v in z.items() if s == "flat")
    assert max(v for (s, _), v in z.items() if s == "grow") == 3.0
    back = scaling.unscale(scaling.scale(cur, sc), sc).collect()
    orig = {(r["series_id"], r["ts"]): r["value"] for r in cur.collect()}
    for r in back:
        assert math.isclose(r["x"], orig[(r["series_id"], r["ts"])], rel_tol=1e-12)


def test_relative_error_floor(spark):
    ys = [0.0, 1e-6, 2e-6, -5.0]
    rows = [("a", t, y, t, t) for t, y in zip(hours(4), ys)]
    f = spark.createDataFrame([("a", t, 1.0, "v1", t, None, 1) for t in hours(4)], FORECAST_SCHEMA)
    e = evaluation.point_errors(evaluation.pairs(current_forecasts(f), current_readings(readings(spark, rows))))
    apes = [r["ape"] for r in e.orderBy("ts").collect()]
    assert apes[0] is None and apes[1] is None
    assert math.isclose(apes[2], (1.0 - 2e-6) / 2e-6) and apes[3] > 0


def test_cutoff_inclusive(spark):
    cutoff = dt.datetime(2024, 1, 1, 11, 30)
    pairs = spark.createDataFrame(
        [("a", cutoff, "v1", 1, 1.0, 1.0), ("a", cutoff + dt.timedelta(seconds=1), "v1", 1, 1.0, 1.0)],
        "series_id string, ts timestamp, model_version string, horizon int, yhat double, y double",
    )
    kept = evaluation.filter_mature(pairs, "2024-01-01 12:00:00", 30).collect()
    assert [r["ts"] for r in kept] == [cutoff]


def test_split_of_ninety(spark):
    cur = current_readings(readings(spark, series_rows("n", [float(i % 7) for i in range(114)])))
    split = windows.chronological_split(cur).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in split} == {"train": 62, "validation": 14, "test": 14}


def test_short_last_batch_weighs_as_much(spark):
    errs = spark.createDataFrame(
        [("m", "s", i, 1.0 if i < 32 else 3.0) for i in range(33)],
        "model_version string, series_id string, j bigint, se double",
    )
    loss = pooled_validation_loss(errs).first()["loss"]
    assert math.isclose(loss, (1.0 + 3.0) / 2)


def test_equal_peaks_take_earlier_hour(spark):
    vals = [1.0] * 24
    vals[3] = vals[9] = 5.0
    vals[4] = vals[8] = 0.5
    cur = current_readings(readings(spark, series_rows("p", vals, dt.datetime(2024, 1, 1, 21, 0))))
    day = series.daily_profile(cur).where("n_hours = 24").first()
    assert day["peak_hour"] == 3 and day["trough_hour"] == 4


def test_forecast_rewrite(spark):
    t = T0
    f = spark.createDataFrame(
        [("a", t, 1.0, "v1", T0, decimal.Decimal("0.50"), 1), ("a", t, 2.0, "v1", T0 + dt.timedelta(hours=1), None, 1)],
        FORECAST_SCHEMA,
    )
    out = merges.merge_forecasts(f).collect()
    assert len(out) == 1 and out[0]["yhat"] == 2.0 and out[0]["confidence"] is None and out[0]["n_writes"] == 2
    again = merges.merge_forecasts(merges.merge_forecasts(f).unionByName(f, allowMissingColumns=True))
    assert again.first()["yhat"] == 2.0


def test_pending_then_scored_keeps_created_at(spark):
    t = T0
    f = spark.createDataFrame([("a", t, 10.0, "v1", T0, None, 1)], FORECAST_SCHEMA)
    empty = spark.createDataFrame([], "series_id string, evaluation_ts timestamp, model_version string, mae double, "
                                  "rmse double, ape double, mape_pct double, r2_score double, n_points int, "
                                  "period_start timestamp, period_end timestamp, created_at timestamp_ntz")
    first = merges.pending_rows(f, empty, "2024-01-01 05:00:00")
    table = empty.unionByName(first)
    cur = current_readings(readings(spark, [("a", t, 12.0, t, t)]))
    scores = merges.point_metric_rows(current_forecasts(f), cur, "2024-01-02 00:00:00")
    table = merges.merge_point_metrics(table, scores, "2024-01-02 00:00:00")
    assert merges.pending_rows(f, table, "2024-01-03 00:00:00").count() == 0
    row = table.first()
    assert row["n_points"] == 1 and row["mae"] == 2.0 and row["created_at"] == dt.datetime(2024, 1, 1, 5, 0)


def test_two_horizons_one_key_fails(spark):
    t = T0
    f = spark.createDataFrame([("a", t, 1.0, "v1", T0, None, 1), ("a", t, 2.0, "v1", T0, None, 3)], FORECAST_SCHEMA)
    cur = current_readings(readings(spark, [("a", t, 1.5, t, t)]))
    with pytest.raises(Exception):
        merges.point_metric_rows(current_forecasts(f), cur, "2024-01-02 00:00:00", None, None).collect()


def test_champion_tie_keeps_incumbent(spark):
    losses = spark.createDataFrame([("old", 0.5), ("new", 0.5)], "model_version string, loss double")
    assert champion(losses, "old", "new").first()["winner"] == "old"
    better = spark.createDataFrame([("old", 0.5), ("new", 0.4)], "model_version string, loss double")
    row = champion(better, "old", "new").first()
    assert row["winner"] == "new" and math.isclose(row["improvement_pct"], 20.0)
    alone = spark.createDataFrame([("new", 0.4)], "model_version string, loss double")
    row = champion(alone, "old", "new").first()
    assert row["winner"] == "new" and row["incumbent_loss"] is None and row["improvement_pct"] is None


def test_current_reading_rules(spark):
    t = T0
    late = t + dt.timedelta(hours=2)
    rows = [
        ("a", t, 1.0, t, t),
        ("a", t, 1.0, t, t),
        ("a", t, 2.0, t, late),
        ("a", t, None, t, late),
        ("b", t, 3.0, t, t),
        ("b", t, float("nan"), t, t),
        ("c", t, 4.0, t, None),
    ]
    df = readings(spark, rows)
    cur = {r["series_id"]: r["value"] for r in current_readings(df).collect()}
    assert cur["a"] == 2.0 and math.isnan(cur["b"]) and cur["c"] == 4.0
    shuffled = {r["series_id"]: r["value"] for r in current_readings(df.orderBy(F.rand(7))).collect()}
    assert shuffled["a"] == 2.0
    merged = merges.merge_readings(df)
    again = merges.merge_readings(merged)
    assert sorted(map(str, merged.select("series_id", "value", "updated_at").collect())) == sorted(
        map(str, again.select("series_id", "value", "updated_at").collect())
    )
    assert {r["series_id"]: r["n_deliveries"] for r in merged.collect()} == {"a": 4, "b": 2, "c": 1}
