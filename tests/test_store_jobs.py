"""Jobs that change a store: repairs, several horizons, retraining, table setup. Small stores are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.functions import recurrent
from gridcast.operators import models
from gridcast.plans import blending, forecasting, gaps, horizons, lifecycle, profiles, tables
from gridcast.session import new_work_dir
from gridcast.sources import catalog
from gridcast.sources.store import TableStore
from tests.conftest import assert_same, rows_of, run_sql

START = dt.datetime(2024, 12, 1)
READING = "series_id string, ts timestamp, value double, created_at timestamp_ntz, updated_at timestamp_ntz"


def content(df) -> list:
    return sorted(rows_of(df.select(sorted(df.columns))), key=repr)


def network_step(params, window: list[float], lo: float, hi: float) -> float:
    """The next value after a window, by scalar arithmetic."""
    d = (hi - lo) or 1.0
    layer = [[(x - lo) / d] for x in window]
    for k in range(2):
        w_in, w_rec = params[f"lstm.weight_ih_l{k}"], params[f"lstm.weight_hh_l{k}"]
        bias = params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"]
        n = w_rec.shape[1]
        h, c, out = [0.0] * n, [0.0] * n, []
        for x in layer:
            gate = [bias[r] + sum(w_in[r][i] * v for i, v in enumerate(x)) + sum(w_rec[r][i] * v for i, v in enumerate(h)) for r in range(4 * n)]
            on = [1 / (1 + math.exp(-g)) for g in gate]
            c = [on[n + j] * c[j] + on[j] * math.tanh(gate[2 * n + j]) for j in range(n)]
            h = [on[3 * n + j] * math.tanh(c[j]) for j in range(n)]
            out.append(h)
        layer = out
    return float(params["fc.bias"][0] + sum(w * v for w, v in zip(params["fc.weight"][0], layer[-1], strict=True))) * d + lo


@pytest.fixture
def small(spark, sf0001):
    """A store with two series of readings and a small network called tiny."""
    ts = TableStore(spark, sf0001, new_work_dir(spark, "small-store"))
    rows = [(s, START + dt.timedelta(hours=i), 100.0 + i % 24 + 5 * (s == "b"), START, START) for s in "ab" for i in range(80)]
    spark.createDataFrame(rows, READING).withColumn("month", F.date_format("ts", "yyyy-MM")).write.partitionBy("month").parquet(ts.path("readings"))
    params = recurrent.init_params(3, seed=5)
    spark.createDataFrame(models.weight_rows("tiny", params), models.WEIGHTS_SCHEMA).write.parquet(ts.path("weights"))
    return ts, params


def test_horizons_equal_a_scalar_loop(spark, small):
    ts, params = small
    made = horizons.multi_horizon_forecast(spark, ts.source, "tiny", (1, 2, 3, 24), store=ts.store).collect()
    found = {(r.series_id, r.horizon): r for r in made}
    assert len(found) == 8
    for series, extra in (("a", 0.0), ("b", 5.0)):
        window = [100.0 + i % 24 + extra for i in range(56, 80)]
        for step in range(1, 25):
            window.append(network_step(params, window[-24:], 100.0 + extra, 123.0 + extra))
            if (row := found.get((series, step))) is not None:
                assert math.isclose(row.yhat, window[-1], rel_tol=1e-9) and row.ts == START + dt.timedelta(hours=79 + step)
    single = horizons.multi_horizon_forecast(spark, ts.source, "tiny", (3,), store=ts.store)
    assert {r.series_id: r.yhat for r in single.collect()} == {s: found[s, 3].yhat for s in "ab"}
    following = {r.series_id: r.yhat for r in forecasting.forecast_next(spark, ts.source, "tiny", store=ts.store).collect()}
    assert following == pytest.approx({s: found[s, 1].yhat for s in "ab"})
    stored = ts.read("forecasts").where("model_version = 'tiny'")
    assert stored.count() == 8 and stored.where("horizon = 3").count() == 2


def test_day_ahead_plans(spark, sf0001):
    """Each plan against the scalar loop, from the readings of the day before only."""
    from gridcast.functions.current import current_readings
    from gridcast.sources.tables import read_table

    current = current_readings(read_table(spark, sf0001, "readings")).collect()
    values = {(r.series_id, r.ts): r.value for r in current if r.value is not None and not math.isnan(r.value)}
    params = models.load_params(read_table(spark, sf0001, "weights"), ["lstm-202303-c02"])["lstm-202303-c02"]
    saved = {r.series_id: r for r in read_table(spark, sf0001, "scalers").where("model_version = 'lstm-202303-c02'").collect()}
    made = horizons.day_ahead_backtest(spark, sf0001, "lstm-202303-c02").collect()
    wanted = set()
    for series, ts in values:
        midnight = (ts + dt.timedelta(hours=3)).replace(hour=0) - dt.timedelta(hours=3)
        if all((series, midnight - dt.timedelta(hours=h)) in values for h in range(1, 25)):
            wanted.add((series, (midnight + dt.timedelta(hours=3)).date()))
    assert {(r.series_id, r.day) for r in made} == wanted and made
    for r in made[:3]:
        first = dt.datetime.combine(r.day, dt.time()) - dt.timedelta(hours=3)
        window = [values[r.series_id, first - dt.timedelta(hours=h)] for h in range(24, 0, -1)]
        own = [v for (s, _), v in values.items() if s == r.series_id]
        lo, hi = (saved[r.series_id].lo, saved[r.series_id].hi) if r.series_id in saved else (min(own), max(own))
        for _ in range(24):
            window.append(network_step(params, window[-24:], lo, hi))
        actual = {h: values[r.series_id, first + dt.timedelta(hours=h)] for h in range(24) if (r.series_id, first + dt.timedelta(hours=h)) in values}
        assert r.n_hours == len(actual) and r.actual_peak == max(actual.values())
        assert r.mae == pytest.approx(np.mean([abs(v - window[24 + h]) for h, v in actual.items()]))
        assert r.naive_mae == pytest.approx(np.mean([abs(v - window[h]) for h, v in actual.items()]))
        assert (r.plan_mwh, r.plan_peak) == pytest.approx((sum(window[24:]), max(window[24:])))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_are_set_up_loaded_and_dropped(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    database = f"setup_{folder.replace('.', '_')}"
    for _ in range(2):
        made = lifecycle.table_lifecycle(spark, source, database)
        assert_same(made, run_sql(source, lifecycle.TABLE_LIFECYCLE_SQL))
    for r in made.collect():
        assert spark.table(f"{database}.{r.table_name}").count() == r.n_stored
    store = catalog.database_folder(spark, database)
    assert tables.score_ready(spark, source, store=store).count() > 0
    assert len(catalog.drop_tables(spark, database)) == 4 and not TableStore(spark, source, store).has("readings")


def test_rejected_rows_are_set_aside_with_the_reason(spark):
    database = "setup_rejected"
    catalog.create_tables(spark, database, new_work_dir(spark, "setup"))
    ts = TableStore(spark, "none", catalog.database_folder(spark, database))
    given = [("a", START, 1.0, "v"), ("a", START, float("nan"), "v"), (None, START, None, "v"), ("a", START, 1.0, "v" * 51)]
    rows = spark.createDataFrame(given, "series_id string, ts timestamp, yhat double, model_version string")
    for _ in range(2):
        assert lifecycle.load(ts, "forecasts", rows) == (4, 2)
        stored = ts.read("forecasts").collect()
        assert len(stored) == 1 and stored[0].horizon == 1 and stored[0].generated_at is not None
        faults = spark.read.parquet(f"{ts.store}/_rejected/forecasts/*")
        assert sorted(r.fault for r in faults.collect()) == ["model_version is longer than 50 characters", "series_id is missing; yhat is missing"]


def test_second_upsert_leaves_counts(spark, sf0001):
    for job in (tables.upsert_readings, tables.upsert_forecasts):
        store = new_work_dir(spark, "upsert-twice")
        assert content(job(spark, sf0001, store=store)) == content(job(spark, sf0001, store=store))


@pytest.mark.parametrize("tables_in", ["sf0001", "odd"])
def test_blend_equals_sql_and_reruns_change_nothing(spark, request, tables_in):
    folder = request.getfixturevalue(tables_in)
    ts = TableStore(spark, folder, new_work_dir(spark, "blend"))
    assert_same(blending.blend_forecasts(spark, folder, store=ts.store), run_sql(folder, blending.BLEND_FORECASTS_SQL))
    stored = repr(content(ts.read("forecasts")))
    blending.blend_forecasts(spark, folder, store=ts.store)
    assert repr(content(ts.read("forecasts"))) == stored


def test_gap_fills_equal_a_scalar_loop(spark, small):
    """Holes close to each other, a long one, one too early to fill, a missing value, and a series without any value."""
    ts, params = small
    nan = float("nan")
    holes = {"c": {30, 31, 40, 90, 91, 92}, "d": {3, 50}, "e": set(range(40))}
    series = {s: [nan if i in gone else 50.0 + i % 24 for i in range(40 if s == "e" else 120)] for s, gone in holes.items()}
    rows = [(s, START + dt.timedelta(hours=i), v if i != 40 else None, START, START) for s, vs in series.items() for i, v in enumerate(vs) if v == v or i % 2 == 0]
    spark.createDataFrame(rows, READING).withColumn("month", F.date_format("ts", "yyyy-MM")).write.mode("append").partitionBy("month").parquet(ts.path("readings"))
    before = repr(content(ts.read("readings")))
    found = {(r.series_id, int((r.ts - START).total_seconds() // 3600)): (r.fill, r.gap_hour) for r in gaps.fill_gaps(spark, ts.source, "tiny", store=ts.store).collect()}
    expected = {}
    for s, values in series.items():
        known = [v for v in values if v == v]
        last = max(i for i in range(len(values)) if values[i] == values[i] or i % 2 == 0)
        run = 0
        for i in range(last + 1):
            run = run + 1 if values[i] != values[i] or (s == "d" and i == 40) else 0
            if run:
                window = values[i - 24 : i] if i >= 24 else [nan]
                values[i] = network_step(params, window, min(known), max(known)) if all(v == v for v in window) else nan
                expected[s, i] = (None if values[i] != values[i] else pytest.approx(values[i], rel=1e-9), run)
    assert found == expected
    assert repr(content(ts.read("readings"))) == before


def test_load_profiles_lie_nearest_to_their_days(spark, odd):
    ts = TableStore(spark, odd, new_work_dir(spark, "profiles"))
    found = profiles.load_profiles(spark, odd, store=ts.store).toPandas()
    shapes = profiles.day_shapes(profiles.current_readings(ts.read("readings"))).toPandas()
    days = found.merge(shapes, on=["series_id", "day"], validate="one_to_one")
    assert len(days) == len(found) == len(shapes)
    x, own = np.vstack(days["shape"]), days["profile"].to_numpy()
    assert np.allclose((x**2).mean(axis=1), 1)
    centres = np.array([x[own == p].mean(axis=0) for p in range(1, 7)])
    apart = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert np.allclose(apart[np.arange(len(x)), own - 1], days["distance"])
    assert (apart.argmin(axis=1) == own - 1).mean() >= 0.99
    sizes = np.bincount(own)[1:]
    assert len(sizes) == 6 and sizes.min() > 0 and list(sizes) == sorted(sizes, reverse=True)
    stored = {r.profile: (r.n_days, r.centre) for r in ts.read("load_profiles").collect()}
    assert all(stored[p + 1][0] == sizes[p] and np.allclose(stored[p + 1][1], centres[p]) for p in range(6))


def test_equal_shapes_share_a_load_profile(spark, sf0001):
    """Two shapes in several sizes, a day of zeros, one with a missing hour, and more profiles asked for than shapes."""
    ts = TableStore(spark, sf0001, new_work_dir(spark, "few-shapes"))
    day0 = dt.datetime(2024, 12, 1, 21)  # midnight in Istanbul
    days = [[3.0 * (d + 1) * (1 + h % (2 + d % 2)) for h in range(24)] for d in range(6)] + [[0.0] * 24, [1.0] * 23]
    rows = [("s", day0 + dt.timedelta(days=d, hours=h), v, START, START) for d, vs in enumerate(days) for h, v in enumerate(vs)]
    spark.createDataFrame(rows, READING).withColumn("month", F.date_format("ts", "yyyy-MM")).write.partitionBy("month").parquet(ts.path("readings"))
    found = {r.day.day - 2: (r.profile, r.distance) for r in profiles.load_profiles(spark, sf0001, store=ts.store).collect()}
    assert sorted(found) == list(range(6)) and {found[d][0] for d in (0, 2, 4)} | {found[d][0] for d in (1, 3, 5)} == {1, 2}
    assert len({found[d][0] for d in (0, 2, 4)}) == 1 and max(d for _, d in found.values()) < 1e-9
