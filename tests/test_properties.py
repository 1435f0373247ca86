"""Window properties: no look-ahead, no leakage between series, max(n - L, 0) windows. Rows are made up."""

from __future__ import annotations

import datetime as dt

from gridcast.functions.current import current_readings
from gridcast.operators import windows

T0 = dt.datetime(2024, 3, 1)
SCHEMA = "series_id string, ts timestamp, value double, created_at timestamp_ntz, updated_at timestamp_ntz"


def frame(spark, sid, values):
    rows = [(sid, T0 + dt.timedelta(hours=i), v, T0, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def feats(df):
    out = windows.with_windows(current_readings(df)).where("position >= 24").collect()
    return {(r["series_id"], r["ts"]): list(r["features"]) for r in out}


def test_changes_at_or_after_t_leave_window_t_alone(spark):
    base = [float((i * 7) % 11) for i in range(60)]
    changed = list(base)
    for i in range(40, 60):
        changed[i] = -1.0
    a, b = feats(frame(spark, "s", base)), feats(frame(spark, "s", changed))
    t = T0 + dt.timedelta(hours=40)
    for key in a:
        if key[1] <= t:
            assert a[key] == b[key]


def test_series_do_not_affect_one_another(spark):
    alone = feats(frame(spark, "a", [float(i) for i in range(50)]))
    both = feats(frame(spark, "a", [float(i) for i in range(50)]).unionByName(frame(spark, "b", [5.0] * 70)))
    assert {k: v for k, v in both.items() if k[0] == "a"} == alone


def test_window_count_is_n_minus_length(spark):
    for n in (0, 1, 24, 25, 60):
        got = windows.with_windows(current_readings(frame(spark, "c", [1.0] * n))).where("position >= 24").count()
        assert got == max(n - 24, 0)
