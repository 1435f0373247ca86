"""Jobs that read, merge, score into, append to and check the job tables.

Inputs come from ``folder``; tables the job writes go to ``store`` (a
writable folder; by default a fresh folder under the session's shared
checkpoint folder). Writes are keyed merges or checked appends, so a rerun
leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.current import (
    CURRENT_FORECASTS_SQL,
    CURRENT_READINGS_SQL,
    current_forecasts,
    current_readings,
)
from gridcast.operators import merges, models, quality, scaling
from gridcast.session import new_work_dir, pin_utc
from gridcast.sources.store import EpochStore, TableStore, input_mark
from gridcast.sources.tables import JOB_TABLES, read_table, reader, table_exists

AS_OF = "2025-01-01 00:00:00"
PERIOD_AS_OF = "2025-01-01 00:30:00"
RANGE_START = "2024-03-01 00:00:00"
RANGE_END = "2024-03-31 23:00:00"


def open_store(spark: SparkSession, folder: str, store: str | None, job: str) -> TableStore:
    pin_utc(spark)
    return TableStore(spark, folder, store or new_work_dir(spark, job))


# --- scans and filters -------------------------------------------------------


def scan_readings(spark: SparkSession, folder: str, start: str | None = RANGE_START, end: str | None = RANGE_END) -> DataFrame:
    """Readings rows with ``start <= ts <= end``; an absent bound does not restrict."""
    return quality.time_range(read_table(spark, folder, "readings"), start, end).select("series_id", "ts", "value")


SCAN_READINGS_SQL = """
SELECT series_id, ts, value FROM readings
WHERE ts BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:00:00+00'
"""


def scan_forecasts(spark: SparkSession, folder: str, start: str | None = RANGE_START, end: str | None = RANGE_END) -> DataFrame:
    """Forecast rows whose target lies in ``[start, end]``, all versions and horizons."""
    return quality.time_range(read_table(spark, folder, "forecasts"), start, end).select(
        "series_id", "ts", "yhat", "model_version", "horizon", "generated_at"
    )


SCAN_FORECASTS_SQL = """
SELECT series_id, ts, yhat, model_version, horizon, generated_at FROM forecasts
WHERE ts BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:00:00+00'
"""


def filter_model_horizon(
    spark: SparkSession, folder: str, model_version: str | None = "v1", horizon: int | None = 1
) -> DataFrame:
    """Forecast rows of one version and horizon; a None argument keeps every value."""
    f = read_table(spark, folder, "forecasts")
    if model_version is not None:
        f = f.where(F.col("model_version") == F.lit(model_version))
    if horizon is not None:
        f = f.where(F.col("horizon") == F.lit(horizon))
    return f.select("series_id", "ts", "yhat", "model_version", "horizon", "generated_at")


FILTER_MODEL_HORIZON_SQL = """
SELECT series_id, ts, yhat, model_version, horizon, generated_at FROM forecasts
WHERE model_version = 'v1' AND horizon = 1
"""


# --- merges ------------------------------------------------------------------


def upsert_readings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge raw deliveries into the current readings table (latest change wins) and return it.

    Deliveries that were merged into ``store`` before, all of them together, are not counted again.
    """
    merged = _merge_once(spark, folder, store, "readings", merges.merge_readings)
    return merged.select("series_id", "ts", "value", "created_at", "updated_at", "n_deliveries")


def _merge_once(spark: SparkSession, folder: str, store: str | None, name: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the raw rows of a table into its current rows in the store, unless these rows were merged before."""
    raw = read_table(spark, folder, name)
    ts = EpochStore(spark, folder, store or new_work_dir(spark, f"upsert_{name}"))

    def merged() -> DataFrame:
        old = ts.touched_rows(f"{name}_current", raw)
        return merge(raw if old is None else old.unionByName(raw, allowMissingColumns=True))

    ts.apply(f"{name}_current", input_mark(raw), merged)
    return ts.read(f"{name}_current")


UPSERT_READINGS_SQL = """
SELECT series_id, ts, value, created_at, updated_at, n_deliveries FROM (
  SELECT series_id, ts, value, min(created_at) OVER k AS created_at, coalesce(updated_at, created_at) AS updated_at,
         (count(*) OVER k)::BIGINT AS n_deliveries,
         row_number() OVER (PARTITION BY series_id, ts ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST,
                            created_at DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM readings WINDOW k AS (PARTITION BY series_id, ts))
WHERE rn = 1
"""


def upsert_forecasts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge forecast writes into the forecasts table (latest write wins) and return it.

    Writes that were merged into ``store`` before, all of them together, are not counted again.
    """
    merged = _merge_once(spark, folder, store, "forecasts", merges.merge_forecasts)
    return merged.select(
        "series_id", "ts", "model_version", "horizon", "yhat", "confidence", "generated_at", "n_writes"
    )


UPSERT_FORECASTS_SQL = """
SELECT series_id, ts, model_version, horizon, yhat, confidence, generated_at, n_writes FROM (
  SELECT *, (count(*) OVER (PARTITION BY series_id, ts, model_version, horizon))::BIGINT AS n_writes,
         row_number() OVER (PARTITION BY series_id, ts, model_version, horizon
                            ORDER BY generated_at DESC NULLS LAST, yhat DESC NULLS LAST, confidence DESC NULLS LAST) AS rn
  FROM forecasts)
WHERE rn = 1
"""


def insert_pending_metrics(
    spark: SparkSession, folder: str, as_of: str = AS_OF, horizon: int = 1, store: str | None = None
) -> DataFrame:
    """Append a pending metrics row for each forecast target without a metrics row; return the rows added."""
    ts = open_store(spark, folder, store, "insert_pending_metrics")
    rows = merges.pending_rows(ts.read("forecasts"), ts.read("metrics"), as_of, horizon)
    rows = _stage(ts, "pending", rows)
    ts.append("metrics", rows, "evaluation_ts")
    return rows.select(
        "series_id", "evaluation_ts", "model_version", "mae", "n_points", "period_start", "period_end", "created_at"
    )


INSERT_PENDING_METRICS_SQL = """
SELECT DISTINCT f.series_id, f.ts AS evaluation_ts, f.model_version, NULL::DOUBLE AS mae, NULL::INTEGER AS n_points,
       f.ts AS period_start, f.ts AS period_end, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM forecasts f
WHERE f.horizon = 1 AND NOT EXISTS (
  SELECT 1 FROM metrics m WHERE m.series_id = f.series_id AND m.evaluation_ts = f.ts AND m.model_version = f.model_version)
"""


def _stage(ts: TableStore, name: str, df: DataFrame) -> DataFrame:
    from gridcast.sources.store import stage

    return stage(df, ts.staging(name))


def point_scores(
    spark: SparkSession,
    folder: str,
    as_of: str = AS_OF,
    model_version: str | None = None,
    horizon: int | None = 1,
    delay_minutes: int = 30,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Point scores of every mature current forecast that has a present actual (not written)."""
    pin_utc(spark)
    read = read or reader(spark, folder)
    return merges.point_metric_rows(
        current_forecasts(read("forecasts")),
        current_readings(read("readings")),
        as_of,
        model_version,
        horizon,
        delay_minutes,
    )


def score_ready(
    spark: SparkSession,
    folder: str,
    as_of: str = AS_OF,
    model_version: str | None = None,
    horizon: int | None = 1,
    delay_minutes: int = 30,
    store: str | None = None,
) -> DataFrame:
    """Score every mature forecast with an actual and upsert one point row per target and version.

    Fails when two horizons would write the same metrics key. Rerunning
    changes nothing; corrected actuals overwrite earlier scores.
    """
    ts = open_store(spark, folder, store, "score_ready")
    scores = _stage(ts, "scores", point_scores(spark, folder, as_of, model_version, horizon, delay_minutes, ts.read))
    ts.merge(
        "metrics",
        scores,
        lambda old, new: merges.merge_point_metrics(old, new, as_of),
        "evaluation_ts",
    )
    return scores


SCORE_READY_SQL = f"""
WITH cf AS ({CURRENT_FORECASTS_SQL}), cr AS ({CURRENT_READINGS_SQL})
SELECT cf.series_id, cf.ts AS evaluation_ts, cf.model_version, abs(cr.value - cf.yhat) AS mae,
       abs(cr.value - cf.yhat) AS rmse,
       CASE WHEN abs(cr.value) > 1e-6 THEN abs(cr.value - cf.yhat) / abs(cr.value) END AS ape,
       NULL::DOUBLE AS r2_score, 1::INTEGER AS n_points, cf.ts AS period_start, cf.ts AS period_end
FROM cf JOIN cr ON cf.series_id = cr.series_id AND cf.ts = cr.ts
WHERE cf.horizon = 1 AND cf.ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 MINUTE
  AND cr.value IS NOT NULL AND (isfinite(cr.value) OR isinf(cr.value))
  AND cf.yhat IS NOT NULL AND (isfinite(cf.yhat) OR isinf(cf.yhat))
"""


def upsert_point_metrics(spark: SparkSession, folder: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """The whole metrics table after upserting fresh point scores (all versions, horizon 1, 30-minute delay)."""
    ts = open_store(spark, folder, store, "upsert_point_metrics")
    scores = _stage(ts, "scores", point_scores(spark, folder, as_of, read=ts.read))
    ts.merge("metrics", scores, lambda old, new: merges.merge_point_metrics(old, new, as_of), "evaluation_ts")
    return ts.read("metrics").select(*merges.METRICS_COLUMNS)


UPSERT_POINT_METRICS_SQL = f"""
WITH s AS ({SCORE_READY_SQL})
SELECT coalesce(m.series_id, s.series_id) AS series_id, coalesce(m.evaluation_ts, s.evaluation_ts) AS evaluation_ts,
       coalesce(m.model_version, s.model_version) AS model_version,
       CASE WHEN s.series_id IS NOT NULL THEN s.mae ELSE m.mae END AS mae,
       CASE WHEN s.series_id IS NOT NULL THEN s.rmse ELSE m.rmse END AS rmse,
       CASE WHEN s.series_id IS NOT NULL THEN s.ape ELSE m.ape END AS ape,
       CASE WHEN s.series_id IS NOT NULL THEN NULL ELSE m.mape_pct END AS mape_pct,
       CASE WHEN s.series_id IS NOT NULL THEN NULL ELSE m.r2_score END AS r2_score,
       CASE WHEN s.series_id IS NOT NULL THEN 1 ELSE m.n_points END AS n_points,
       CASE WHEN s.series_id IS NOT NULL THEN s.evaluation_ts ELSE m.period_start END AS period_start,
       CASE WHEN s.series_id IS NOT NULL THEN s.evaluation_ts ELSE m.period_end END AS period_end,
       CASE WHEN m.series_id IS NOT NULL THEN m.created_at ELSE TIMESTAMP '2025-01-01 00:00:00' END AS created_at
FROM metrics m FULL OUTER JOIN s
  ON m.series_id = s.series_id AND m.evaluation_ts = s.evaluation_ts AND m.model_version = s.model_version
"""


def period_evaluation(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    as_of: str = PERIOD_AS_OF,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Per series: metrics over ``[T - h, T]`` where T, h belong to its most recently generated forecast."""
    from gridcast.operators import evaluation

    pin_utc(spark)
    read = read or reader(spark, folder)
    f = current_forecasts(read("forecasts").where(F.col("model_version") == F.lit(model_version)))
    r = current_readings(read("readings"))
    latest = f.groupBy("series_id").agg(
        F.max(F.struct(F.col("generated_at").alias("g"), F.col("ts").alias("t"), (-F.col("horizon")).alias("nh"))).alias("w")
    ).select(
        "series_id",
        F.col("w.t").alias("period_end"),
        (F.col("w.t") - F.make_dt_interval(F.lit(0), -F.col("w.nh"))).alias("period_start"),
    )
    pairs = evaluation.pairs(f, r).join(latest, "series_id").where(
        F.col("ts").between(F.col("period_start"), F.col("period_end"))
    )
    agg = evaluation.period_aggregates(pairs, ["series_id", "model_version", "period_start", "period_end"])
    return agg.select(
        "series_id",
        "model_version",
        F.lit(as_of).cast("timestamp").alias("evaluation_ts"),
        "period_start",
        "period_end",
        "mae",
        "rmse",
        "mape_pct",
        F.col("n_points").cast("int").alias("n_points"),
        F.col("n_zero").cast("int").alias("n_zero"),
    )


def evaluate_latest(
    spark: SparkSession, folder: str, model_version: str = "v1", as_of: str = PERIOD_AS_OF, store: str | None = None
) -> DataFrame:
    """Score each series over the period ending at its latest forecast and append a period row."""
    ts = open_store(spark, folder, store, "evaluate_latest")
    rows = _stage(ts, "period", period_evaluation(spark, folder, model_version, as_of, ts.read))
    _append_checked(ts, merges.period_metric_rows(rows, as_of))
    return rows


def _append_checked(ts: TableStore, rows: DataFrame) -> None:
    clashes = merges.clashing_keys(ts.read("metrics"), rows).limit(1).count()
    if clashes:
        raise ValueError("a period row with the same metrics key already exists; not overwriting it")
    ts.append("metrics", rows, "evaluation_ts")


EVALUATE_LATEST_SQL = f"""
WITH cf AS (SELECT * FROM ({CURRENT_FORECASTS_SQL}) WHERE model_version = 'v1'), cr AS ({CURRENT_READINGS_SQL}),
lt AS (SELECT series_id, ts AS period_end, ts - horizon * INTERVAL 1 HOUR AS period_start FROM (
         SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY generated_at DESC NULLS LAST, ts DESC, horizon ASC) AS rn
         FROM cf) WHERE rn = 1),
p AS (SELECT cf.series_id, cr.value AS y, cf.yhat, lt.period_start, lt.period_end
      FROM cf JOIN cr ON cf.series_id = cr.series_id AND cf.ts = cr.ts JOIN lt ON cf.series_id = lt.series_id
      WHERE cf.ts BETWEEN lt.period_start AND lt.period_end
        AND cr.value IS NOT NULL AND (isfinite(cr.value) OR isinf(cr.value))
        AND cf.yhat IS NOT NULL AND (isfinite(cf.yhat) OR isinf(cf.yhat)))
SELECT series_id, 'v1' AS model_version, TIMESTAMPTZ '2025-01-01 00:30:00+00' AS evaluation_ts, period_start, period_end,
       avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       100.0 * avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape_pct,
       count(*)::INTEGER AS n_points, (count(*) FILTER (WHERE y = 0))::INTEGER AS n_zero
FROM p GROUP BY series_id, period_start, period_end
"""


def append_period_metrics(
    spark: SparkSession, folder: str, model_version: str = "v1", as_of: str = PERIOD_AS_OF, store: str | None = None
) -> DataFrame:
    """Append one period-evaluation row per series to metrics, failing rather than overwrite a key."""
    ts = open_store(spark, folder, store, "append_period_metrics")
    rows = _stage(ts, "period", merges.period_metric_rows(period_evaluation(spark, folder, model_version, as_of, ts.read), as_of))
    _append_checked(ts, rows)
    return rows


APPEND_PERIOD_METRICS_SQL = f"""
SELECT series_id, evaluation_ts, model_version, mae, rmse, NULL::DOUBLE AS ape, mape_pct, NULL::DOUBLE AS r2_score,
       n_points, period_start, period_end, TIMESTAMP '2025-01-01 00:30:00' AS created_at
FROM ({EVALUATE_LATEST_SQL})
"""


# --- checks and registry -----------------------------------------------------


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the not-null and unique-key rules of readings, forecasts, metrics and models."""
    return quality.check_constraints({n: read_table(spark, folder, n) for n in JOB_TABLES})


CHECK_CONSTRAINTS_SQL = """
SELECT 'readings' AS table_name, 'duplicate_key' AS rule,
       coalesce(series_id, '') || '|' || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') AS key_text, count(*)::BIGINT AS n_rows
FROM readings GROUP BY series_id, ts HAVING count(*) > 1
UNION ALL
SELECT 'forecasts', 'duplicate_key',
       coalesce(series_id, '') || '|' || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(model_version, '')
       || '|' || coalesce(CAST(horizon AS VARCHAR), ''), count(*)::BIGINT
FROM forecasts GROUP BY series_id, ts, model_version, horizon HAVING count(*) > 1
UNION ALL
SELECT 'metrics', 'duplicate_key',
       coalesce(series_id, '') || '|' || coalesce(strftime(evaluation_ts, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(model_version, ''),
       count(*)::BIGINT
FROM metrics GROUP BY series_id, evaluation_ts, model_version HAVING count(*) > 1
UNION ALL
SELECT 'models', 'duplicate_key', coalesce(model_version, ''), count(*)::BIGINT FROM models GROUP BY model_version HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'readings' AS t, 'null_ts' AS r, NULL AS k, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS n FROM readings
  UNION ALL SELECT 'readings', 'null_value', NULL, count(*) FILTER (WHERE value IS NULL) FROM readings
  UNION ALL SELECT 'forecasts', 'null_ts', NULL, count(*) FILTER (WHERE ts IS NULL) FROM forecasts
  UNION ALL SELECT 'forecasts', 'null_yhat', NULL, count(*) FILTER (WHERE yhat IS NULL) FROM forecasts
  UNION ALL SELECT 'forecasts', 'null_model_version', NULL, count(*) FILTER (WHERE model_version IS NULL) FROM forecasts
  UNION ALL SELECT 'metrics', 'null_evaluation_ts', NULL, count(*) FILTER (WHERE evaluation_ts IS NULL) FROM metrics
  UNION ALL SELECT 'metrics', 'null_model_version', NULL, count(*) FILTER (WHERE model_version IS NULL) FROM metrics
  UNION ALL SELECT 'models', 'null_model_version', NULL, count(*) FILTER (WHERE model_version IS NULL) FROM models
  UNION ALL SELECT 'models', 'null_model_type', NULL, count(*) FILTER (WHERE model_type IS NULL) FROM models
) WHERE n > 0
"""


def table_census(spark: SparkSession, folder: str, names: tuple[str, ...] = JOB_TABLES) -> DataFrame:
    """Which job tables exist and, when all do, how many rows each holds."""
    present = {n: table_exists(spark, folder, n) for n in names}
    return quality.table_census(spark, {n: read_table(spark, folder, n) for n in names if present[n]}, names)


def model_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The active model versions with parsed hyperparameters."""
    return models.active_models(read_table(spark, folder, "models"))


MODEL_REGISTRY_SQL = """
SELECT model_version, model_type,
       TRY_CAST(TRY_CAST(json_extract_string(hyperparameters, '$.sequence_length') AS DOUBLE) AS INTEGER) AS sequence_length,
       TRY_CAST(TRY_CAST(json_extract_string(hyperparameters, '$.hidden_size') AS DOUBLE) AS INTEGER) AS hidden_size,
       TRY_CAST(TRY_CAST(json_extract_string(hyperparameters, '$.num_layers') AS DOUBLE) AS INTEGER) AS num_layers,
       TRY_CAST(json_extract_string(hyperparameters, '$.learning_rate') AS DOUBLE) AS learning_rate,
       len(feature_columns)::INTEGER AS n_features, validation_mae, created_at
FROM models WHERE is_active
"""


def register_model(spark: SparkSession, folder: str, registration: DataFrame, store: str | None = None) -> DataFrame:
    """Keyed upsert of registration rows into the model registry; returns the new registry."""
    ts = open_store(spark, folder, store, "register_model")
    updated = models.register_model(ts.read("models"), registration)
    from gridcast.sources.store import stage

    updated = stage(updated, ts.staging("models"))
    updated.write.mode("overwrite").parquet(ts.path("models"))
    return updated


def model_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored version: tensors, parameters, hidden size and shape consistency."""
    return models.weights_summary(read_table(spark, folder, "weights"))


MODEL_WEIGHTS_SQL = """
WITH r AS (
  SELECT model_version, name, shape, len("values") AS n_values,
         list_reduce(list_transform(shape, lambda x: x::BIGINT), lambda a, b: a * b) = len("values") AS ok
  FROM weights),
h AS (SELECT model_version, max(shape[2]) FILTER (WHERE name = 'lstm.weight_hh_l0') AS hidden FROM weights GROUP BY 1)
SELECT r.model_version, count(*)::INTEGER AS n_tensors, sum(n_values)::BIGINT AS n_params, any_value(h.hidden)::INTEGER AS hidden_size,
       coalesce(bool_and(ok)
         AND count(DISTINCT name) FILTER (WHERE name IN ('lstm.weight_ih_l0', 'lstm.weight_hh_l0', 'lstm.bias_ih_l0',
           'lstm.bias_hh_l0', 'lstm.weight_ih_l1', 'lstm.weight_hh_l1', 'lstm.bias_ih_l1', 'lstm.bias_hh_l1',
           'fc.weight', 'fc.bias')) = 10
         AND any_value(h.hidden) IS NOT NULL
         AND bool_and(CASE WHEN starts_with(name, 'lstm.') THEN shape[1] = 4 * h.hidden ELSE true END), false) AS consistent
FROM r JOIN h USING (model_version) GROUP BY r.model_version
"""


# --- scalers -----------------------------------------------------------------


def load_or_fit_scaler(
    spark: SparkSession, folder: str, model_version: str = "v1", fitted_at: str = AS_OF, store: str | None = None
) -> DataFrame:
    """Reuse each series' saved scaler for a version, fit and save one where none exists."""
    ts = open_store(spark, folder, store, "load_or_fit_scaler")
    cur = current_readings(ts.read("readings"))
    resolved = _stage(ts, "scalers-resolved", scaling.load_or_fit_scaler(cur, ts.read("scalers"), model_version))
    fitted = scaling.new_scaler_rows(resolved, cur, fitted_at)
    if not ts.has("scalers"):
        ts.read("scalers").write.mode("overwrite").parquet(ts.path("scalers"))
    fitted.write.mode("append").parquet(ts.path("scalers"))
    return resolved


LOAD_OR_FIT_SCALER_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
s AS (SELECT series_id, min(lo) AS lo, min(hi) AS hi FROM scalers WHERE model_version = 'v1' GROUP BY 1),
f AS (SELECT series_id, min(value) AS lo, max(value) AS hi FROM cur
      WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY 1)
SELECT series_id, 'v1' AS model_version, lo, hi, 'stored' AS source FROM s
UNION ALL
SELECT series_id, 'v1', lo, hi, 'fitted' FROM f WHERE series_id NOT IN (SELECT series_id FROM s)
"""


def _resolved_scaler(spark: SparkSession, folder: str, model_version: str) -> tuple[DataFrame, DataFrame]:
    cur = current_readings(read_table(spark, folder, "readings"))
    return cur, scaling.load_or_fit_scaler(cur, read_table(spark, folder, "scalers"), model_version)


def scale(spark: SparkSession, folder: str, model_version: str = "v1") -> DataFrame:
    """Every current reading scaled with its series' saved (else fitted) scaler."""
    cur, sc = _resolved_scaler(spark, folder, model_version)
    return scaling.scale(cur, sc)


SCALE_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}), sc AS ({LOAD_OR_FIT_SCALER_SQL})
SELECT cur.series_id, ts, (value - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS z
FROM cur JOIN sc ON cur.series_id = sc.series_id
"""


def unscale(spark: SparkSession, folder: str, model_version: str = "v1") -> DataFrame:
    """Scaled readings mapped back to original units: the inverse of :func:`scale`."""
    cur, sc = _resolved_scaler(spark, folder, model_version)
    return scaling.unscale(scaling.scale(cur, sc), sc)


# --- adapters ----------------------------------------------------------------


def hourly_rollup(spark: SparkSession, folder: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Raw events rolled up to hourly readings per event type, appended to readings at ``as_of``."""
    ts = open_store(spark, folder, store, "hourly_rollup")
    rows = _stage(ts, "rollup", quality.hourly_rollup(read_table(spark, folder, "events")))
    ts.append(
        "readings",
        rows.select(
            "series_id",
            "ts",
            "value",
            F.lit(as_of).cast(T.TimestampNTZType()).alias("created_at"),
            F.lit(as_of).cast(T.TimestampNTZType()).alias("updated_at"),
        ),
    )
    return rows


HOURLY_ROLLUP_SQL = """
SELECT event_type AS series_id, date_trunc('hour', ts)::TIMESTAMPTZ AS ts,
       sum(CAST(value AS DECIMAL(18, 6)))::DOUBLE AS value, count(*)::BIGINT AS n_events
FROM events GROUP BY 1, 2
"""
