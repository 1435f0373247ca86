"""Model registry upsert, weight save and load, and one-sided range scans. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from gridcast.functions import recurrent
from gridcast.operators import models, quality

MODELS_SCHEMA = (
    "model_version string, model_type string, target_variable string, training_start_date timestamp, "
    "training_end_date timestamp, feature_columns array<string>, hyperparameters string, training_mae double, "
    "validation_mae double, training_r2 double, validation_r2 double, is_active boolean, created_at timestamp_ntz, "
    "description string"
)


def test_registration_replaces_by_key_and_defaults_active(spark):
    t = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame(
        [("v1", "LSTM", "value", t, t, ["value"], '{"hidden_size": 50}', 1.0, 2.0, None, None, True, t, None),
         ("v2", "GRU", "value", t, t, ["value"], "{}", 1.0, 2.0, None, None, None, t, None)],
        MODELS_SCHEMA,
    )
    reg = spark.createDataFrame(
        [("v2", "lstm", '{"sequence_length": 24, "hidden_size": 32, "learning_rate": 0.001}', 0.5),
         ("v3", "LSTM", '{"sequence_length": "24"}', 0.7)],
        "model_version string, model_type string, hyperparameters string, validation_mae double",
    )
    merged = models.register_model(old, reg)
    rows = {r["model_version"]: r for r in merged.collect()}
    assert set(rows) == {"v1", "v2", "v3"} and rows["v2"]["model_type"] == "lstm" and rows["v3"]["is_active"]
    active = {r["model_version"]: r for r in models.active_models(merged).collect()}
    assert set(active) == {"v1", "v2", "v3"}
    assert active["v2"]["hidden_size"] == 32 and active["v2"]["learning_rate"] == 0.001
    assert active["v1"]["sequence_length"] is None
    flipped = {r["model_version"]: r["is_active"] for r in models.set_active(merged, "v3", "v1").collect()}
    assert flipped["v3"] is True and flipped["v1"] is False


def test_weights_round_trip(spark):
    p = recurrent.init_params(6, seed=4)
    table = spark.createDataFrame(models.weight_rows("v9", p), models.WEIGHTS_SCHEMA)
    back = models.load_params(table)["v9"]
    assert all(np.array_equal(back[k], p[k]) for k in recurrent.TENSOR_NAMES)


def test_one_bound_still_applies(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("a", t + dt.timedelta(hours=i)) for i in range(5)], "series_id string, ts timestamp")
    assert quality.time_range(df, "2024-01-01 02:00:00", None).count() == 3
    assert quality.time_range(df, None, "2024-01-01 02:00:00").count() == 3
    assert quality.time_range(df, None, None).count() == 5
