"""Forecasts over a series' whole history. Readings are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridcast.functions import recurrent
from gridcast.operators import ordered
from gridcast.plans import forecasting, horizons
from tests.test_plans import plan_of

T0 = dt.datetime(2024, 5, 1)
SCALERS = "series_id string, model_version string, lo double, hi double"


def hour(k: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=k)


def test_history_forecasts_equal_single_windows(spark, monkeypatch):
    """Chunk edges, a gap, missing values, a series without any window, and two networks with one stored scaler."""
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 37)
    values = np.random.default_rng(5).uniform(10, 20, 130)
    values[60] = np.nan
    hours = [k + (9 if k >= 90 else 0) for k in range(130)]
    rows = [("a", hour(h), None if k == 101 else float(v)) for k, (h, v) in enumerate(zip(hours, values, strict=True))]
    values[101] = np.nan
    cur = spark.createDataFrame(rows + [("b", hour(k), 1.0) for k in range(24)], "series_id string, ts timestamp, value double")
    nets = {"v": recurrent.init_params(5, 1), "w": recurrent.init_params(3, 2)}
    scalers = spark.createDataFrame([("a", "w", 5.0, 25.0)], SCALERS)
    ranges = {"v": (np.nanmin(values), np.nanmax(values)), "w": (5.0, 25.0)}
    want = {}
    for k in range(24, 130):
        window = values[k - 24 : k]
        for version, (lo, hi) in ranges.items():
            if not np.isnan(window).any():
                want[hour(hours[k]), version] = recurrent.forward(nets[version], (window[None] - lo) / (hi - lo))[0] * (hi - lo) + lo

    def got(**targets):
        return {(r.ts, r.model_version): r.yhat for r in forecasting.history_forecasts(spark, cur, scalers, nets, **targets).collect()}

    assert got() == pytest.approx(want, rel=1e-9)
    some = spark.createDataFrame([("a", hour(hours[k])) for k in (3, 30, 70, 120)], "series_id string, ts timestamp")
    listed = {r.ts for r in some.collect()}
    assert got(only=some) == pytest.approx({k: v for k, v in want.items() if k[0] in listed}, rel=1e-9)
    assert got(but=some) == pytest.approx({k: v for k, v in want.items() if k[0] not in listed}, rel=1e-9)


def test_history_is_not_copied_into_windows_before_scoring(spark, sf0001):
    """Each reading goes to the tasks once per network, not once per window that holds it."""
    plan = plan_of(forecasting.lstm_score(spark, sf0001))
    assert "FlatMapGroupsInArrow" in plan and "lag(" not in plan


def test_day_ahead_plans_are_spread_over_all_cores(spark, sf0001):
    """The few bytes of the days must not draw all forecasts into one or two tasks."""
    plans = horizons.day_ahead_backtest(spark, sf0001)
    assert plans.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
