"""Stored networks: weight tables, their checks, scoring windows, and the model registry.

Weights are rows ``(model_version, name, shape, values)``. Scoring needs
every tensor of a version in each task, so the weights of the versions in
use are collected once (after checking their total size) and shipped as a
Spark broadcast variable; windows stay distributed and are scored in Arrow
batches by a pandas UDF, one matrix product per gate and step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.recurrent import TENSOR_NAMES, predict

# Largest total number of values that may be broadcast for scoring (about 400 MB as doubles).
MAX_BROADCAST_VALUES = 50_000_000


def weights_summary(weights: DataFrame) -> DataFrame:
    """Per version: tensors, parameters, hidden size, and whether shapes, names and gates agree."""
    prod = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, x: acc * x.cast("bigint"))
    rows = weights.select(
        "model_version",
        "name",
        "shape",
        F.size("values").cast("bigint").alias("n_values"),
        (prod == F.size("values")).alias("shape_ok"),
    )
    hidden = F.max(F.when(F.col("name") == "lstm.weight_hh_l0", F.element_at("shape", 2)))
    summary = rows.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum("n_values").cast("bigint").alias("n_params"),
        hidden.cast("int").alias("hidden_size"),
        F.min(F.col("shape_ok").cast("int")).alias("all_shapes_ok"),
        F.count_distinct(F.when(F.col("name").isin(list(TENSOR_NAMES)), F.col("name"))).alias("n_expected"),
        F.collect_list(
            F.when(F.col("name").startswith("lstm."), F.element_at("shape", 1))
        ).alias("gate_dims"),
    )
    gates_ok = F.forall("gate_dims", lambda x: x == F.col("hidden_size") * 4)
    consistent = (
        (F.col("all_shapes_ok") == 1)
        & (F.col("n_expected") == len(TENSOR_NAMES))
        & F.col("hidden_size").isNotNull()
        & gates_ok
    )
    return summary.select(
        "model_version", "n_tensors", "n_params", "hidden_size", F.coalesce(consistent, F.lit(False)).alias("consistent")
    )


def weight_rows(model_version: str, params: dict[str, np.ndarray]) -> list[tuple]:
    """Rows of the weights table for one version (row-major values)."""
    return [
        (model_version, name, [int(s) for s in params[name].shape], [float(x) for x in params[name].ravel()])
        for name in TENSOR_NAMES
    ]


WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


def load_params(weights: DataFrame, versions: list[str] | None = None) -> dict[str, dict[str, np.ndarray]]:
    """Tensors of the given versions (all when None), checked to be complete and small enough to broadcast.

    Versions without any stored tensor are left out; :func:`stored_params` insists on them.
    """
    chosen = weights if versions is None else weights.where(F.col("model_version").isin(list(versions)))
    total = chosen.agg(F.sum(F.size("values")).alias("n")).first()["n"] or 0
    if total > MAX_BROADCAST_VALUES:
        raise ValueError(f"weights of {total} values exceed the broadcast limit {MAX_BROADCAST_VALUES}")
    params: dict[str, dict[str, np.ndarray]] = {}
    for row in chosen.select("model_version", "name", "shape", "values").collect():
        arr = np.asarray(row["values"], dtype=np.float64).reshape([int(s) for s in row["shape"]])
        params.setdefault(row["model_version"], {})[row["name"]] = arr
    partial = sorted(v for v, p in params.items() if any(n not in p for n in TENSOR_NAMES))
    if partial:
        raise ValueError(f"stored weights of version(s) {partial} lack tensors")
    return params


def stored_params(weights: DataFrame, versions: list[str]) -> dict[str, dict[str, np.ndarray]]:
    """Tensors of the given versions; fails when one of them has none."""
    params = load_params(weights, versions)
    missing = [v for v in versions if v not in params]
    if missing:
        raise ValueError(f"no weights stored for version(s) {missing}")
    return params


def _run_networks(nets, lo, hi, version, x: np.ndarray, steps: int, unscale: bool = True) -> np.ndarray:
    """Forecasts of ``steps`` successive hours for raw windows ``x``; each scaled forecast enters the next window."""
    lo_v = lo.to_numpy(dtype=np.float64)
    hi_v = hi.to_numpy(dtype=np.float64)
    d = np.where(hi_v == lo_v, 1.0, hi_v - lo_v)
    z = (x - lo_v[:, None]) / d[:, None]
    out = np.full((len(x), steps), np.nan)
    ver = version.to_numpy()
    for v in pd.unique(ver):
        if v not in nets:
            raise ValueError(f"no weights given for version {v!r}")
        idx = np.nonzero(ver == v)[0]
        window = z[idx]
        for step in range(steps):
            pred = predict(nets[v], window)
            out[idx, step] = pred * d[idx] + lo_v[idx] if unscale else pred
            window = np.column_stack([window[:, 1:], pred])
    return out


def forecast_paths(
    spark: SparkSession, windows: DataFrame, params: dict[str, dict[str, np.ndarray]], steps: int, length: int = 24
) -> DataFrame:
    """Add ``path``, the forecasts of the next ``steps`` hours, to rows as :func:`score_windows` takes them.

    Each forecast enters the window for the next hour, neither rounded nor clipped.
    """
    shared = spark.sparkContext.broadcast(params)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(lo: pd.Series, hi: pd.Series, version: pd.Series, *values: pd.Series) -> pd.Series:
        if len(lo) == 0:
            return pd.Series([], dtype=object)
        x = np.column_stack([s.to_numpy(dtype=np.float64) for s in values])
        return pd.Series(list(_run_networks(shared.value, lo, hi, version, x, steps)))

    values = [F.col("features").getItem(i) for i in range(length)]
    return windows.withColumn("path", run(F.col("lo"), F.col("hi"), F.col("model_version"), *values))


def fill_missing(
    spark: SparkSession, stretches: DataFrame, params: dict[str, dict[str, np.ndarray]], length: int = 24
) -> DataFrame:
    """Add ``filled`` to rows with hourly ``values`` (NaN where missing), ``lo``, ``hi`` and ``model_version``.

    Each missing value from place ``length`` on is forecast from the ``length`` values before
    it, earlier fills included; ``filled`` holds these forecasts and NaN elsewhere. The stretches
    of a batch advance together: first the first missing value of each, then the second.
    """
    shared = spark.sparkContext.broadcast(params)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(lo: pd.Series, hi: pd.Series, version: pd.Series, values: pd.Series) -> pd.Series:
        if len(lo) == 0:
            return pd.Series([], dtype=object)
        sizes = np.array([len(v) for v in values])
        flat = np.concatenate([np.asarray(v, dtype=np.float64) for v in values])
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        holes = np.nonzero(np.isnan(flat) & (np.arange(len(flat)) - starts[owner] >= length))[0]
        first = np.searchsorted(owner[holes], owner[holes])  # place of the first hole of the same stretch
        turn = np.arange(len(holes)) - first
        fills = np.full(len(flat), np.nan)
        by_turn = holes[np.argsort(turn, kind="stable")]
        for at in np.split(by_turn, np.cumsum(np.bincount(turn))[:-1]) if len(holes) else []:
            before = flat[at[:, None] + np.arange(-length, 0)]
            whole = ~np.isnan(before).any(axis=1)
            at, before = at[whole], before[whole]
            if len(at):
                of = owner[at]
                flat[at] = fills[at] = _run_networks(shared.value, lo.iloc[of], hi.iloc[of], version.iloc[of], before, 1)[:, 0]
        return pd.Series(np.split(fills, starts[1:]))

    return stretches.withColumn("filled", run("lo", "hi", "model_version", "values"))


def score_windows(
    spark: SparkSession,
    windows: DataFrame,
    params: dict[str, dict[str, np.ndarray]],
    unscale: bool = True,
    length: int = 24,
) -> DataFrame:
    """Add ``yhat`` to rows with ``features`` (raw values), ``lo``, ``hi`` and ``model_version``.

    Features are scaled with ``(x - lo) / d``, run through the version's
    network, and unscaled with ``* d + lo`` unless ``unscale`` is false
    (then ``yhat`` is the scaled forecast). The window goes to Python as
    ``length`` plain double columns, which Arrow moves as flat vectors.
    """
    shared = spark.sparkContext.broadcast(params)

    @F.pandas_udf(T.DoubleType())
    def run(lo: pd.Series, hi: pd.Series, version: pd.Series, *steps: pd.Series) -> pd.Series:
        if len(lo) == 0:
            return pd.Series([], dtype=float)
        x = np.column_stack([s.to_numpy(dtype=np.float64) for s in steps])
        return pd.Series(_run_networks(shared.value, lo, hi, version, x, 1, unscale)[:, 0])

    steps = [F.col("features").getItem(i) for i in range(length)]
    return windows.withColumn("yhat", run(F.col("lo"), F.col("hi"), F.col("model_version"), *steps))


def score_chunks(
    spark: SparkSession, chunks: DataFrame, params: dict[str, dict[str, np.ndarray]], length: int = 24
) -> DataFrame:
    """Forecasts for the own rows of ``chunks`` that have a complete window before them.

    ``chunks`` are readings from :func:`gridcast.operators.ordered.with_chunks` with a halo of
    ``length`` rows, joined to ``lo``, ``hi`` and ``model_version``. The windows are cut out of each
    chunk in its task, so a reading is moved once and not with each window that holds it.
    Returns ``series_id, ts, value, model_version, yhat``.
    """
    shared = spark.sparkContext.broadcast(params)

    def run(chunk: pa.Table) -> pa.Table:
        chunk = chunk.take(np.argsort(chunk["position"].to_numpy()))
        values, own = chunk["value"].to_numpy(), chunk["own"].to_numpy()
        at = length + np.nonzero(own[length:])[0]
        before = values[at[:, None] + np.arange(-length, 0)]
        whole = ~np.isnan(before).any(axis=1)
        made = chunk.take(at[whole])
        of = (made[c].to_pandas() for c in ("lo", "hi", "model_version"))
        yhat = _run_networks(shared.value, *of, before[whole], 1)[:, 0]
        return made.select(["series_id", "ts", "value", "model_version"]).append_column("yhat", pa.array(yhat, pa.float64(), from_pandas=True))

    columns = ["series_id", "part", "model_version", "ts", "value", "position", "own", "lo", "hi"]
    schema = "series_id string, ts timestamp, value double, model_version string, yhat double"
    return chunks.select(*columns).groupBy("series_id", "part", "model_version").applyInArrow(run, schema)


def parse_hyperparameters(col: str = "hyperparameters") -> list:
    h = F.col(col)
    return [
        F.get_json_object(h, "$.sequence_length").try_cast("double").cast("int").alias("sequence_length"),
        F.get_json_object(h, "$.hidden_size").try_cast("double").cast("int").alias("hidden_size"),
        F.get_json_object(h, "$.num_layers").try_cast("double").cast("int").alias("num_layers"),
        F.get_json_object(h, "$.learning_rate").try_cast("double").alias("learning_rate"),
    ]


def active_models(models: DataFrame) -> DataFrame:
    """Active versions (``is_active`` true; NULL is not active) with parsed hyperparameters."""
    return models.where(F.col("is_active") == F.lit(True)).select(
        "model_version",
        "model_type",
        *parse_hyperparameters(),
        F.size("feature_columns").cast("int").alias("n_features"),
        "validation_mae",
        "created_at",
    )


def register_model(models: DataFrame, registration: DataFrame) -> DataFrame:
    """Keyed upsert of registration rows into the registry: a known version is replaced whole."""
    cols = models.columns
    reg = registration.select(*[F.col(c) if c in registration.columns else F.lit(None).alias(c) for c in cols])
    reg = reg.withColumn("is_active", F.coalesce(F.col("is_active"), F.lit(True)))
    kept = models.join(reg.select("model_version"), "model_version", "left_anti").select(*cols)
    return kept.unionByName(reg.select(*[F.col(c).cast(models.schema[c].dataType) for c in cols]))


def set_active(models: DataFrame, winner: str, loser: str | None) -> DataFrame:
    """Mark ``winner`` active and ``loser`` inactive; other rows unchanged."""
    cols = models.columns
    flag = (
        F.when(F.col("model_version") == F.lit(winner), F.lit(True))
        .when(F.col("model_version") == F.lit(loser), F.lit(False))
        .otherwise(F.col("is_active"))
    )
    return models.select(*[flag.alias(c) if c == "is_active" else F.col(c) for c in cols])
