"""Accuracy report jobs: forecasts against actuals.

Pairs are current forecasts (latest write per key) beside current readings,
joined on the exact series and hour, with both values present. Each job
takes ``(spark, folder)`` and keyword parameters and returns a lazy
DataFrame; ``*_SQL`` constants give the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.current import (
    CURRENT_FORECASTS_SQL,
    CURRENT_READINGS_SQL,
    current_forecasts,
    current_readings,
)
from gridcast.operators import evaluation, windows
from gridcast.sources.tables import read_table

PERIOD_START = "2024-06-01 00:00:00"
PERIOD_END = "2024-06-07 23:00:00"


def _inputs(spark: SparkSession, folder: str):
    return (
        current_forecasts(read_table(spark, folder, "forecasts")),
        current_readings(read_table(spark, folder, "readings")),
    )


def _errors(spark: SparkSession, folder: str, horizon: int | None = 1) -> DataFrame:
    f, r = _inputs(spark, folder)
    if horizon is not None:
        f = f.where(F.col("horizon") == horizon)
    return evaluation.point_errors(evaluation.pairs(f, r))


# Pairs of current forecasts and current readings, both present, with absolute and relative error.
PAIRS_SQL = f"""
WITH cf AS ({CURRENT_FORECASTS_SQL}), cr AS ({CURRENT_READINGS_SQL})
SELECT cf.series_id, cf.ts, cf.model_version, cf.horizon, cr.value AS y, cf.yhat,
       abs(cr.value - cf.yhat) AS ae,
       CASE WHEN abs(cr.value) > 1e-6 THEN abs(cr.value - cf.yhat) / abs(cr.value) END AS ape
FROM cf JOIN cr ON cf.series_id = cr.series_id AND cf.ts = cr.ts
WHERE cr.value IS NOT NULL AND (isfinite(cr.value) OR isinf(cr.value)) AND cf.yhat IS NOT NULL AND (isfinite(cf.yhat) OR isinf(cf.yhat))
"""


def join_forecast_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast row beside every reading row of its target instant (predicted-versus-actual view)."""
    return evaluation.join_forecast_actual(
        read_table(spark, folder, "forecasts"), read_table(spark, folder, "readings")
    )


JOIN_FORECAST_ACTUAL_SQL = """
SELECT f.series_id, f.ts, f.model_version, f.horizon, f.yhat, r.value AS y, f.generated_at, r.updated_at
FROM forecasts f JOIN readings r ON f.series_id = r.series_id AND f.ts = r.ts
"""


def filter_mature(
    spark: SparkSession, folder: str, as_of: str = "2024-12-31 12:00:00", delay_minutes: int = 30
) -> DataFrame:
    """Forecast-actual pairs old enough to score at ``as_of`` with the given delay."""
    return evaluation.filter_mature(join_forecast_actual(spark, folder), as_of, delay_minutes).select(
        "series_id", "ts", "model_version", "horizon", "yhat", "y"
    )


FILTER_MATURE_SQL = """
SELECT f.series_id, f.ts, f.model_version, f.horizon, f.yhat, r.value AS y
FROM forecasts f JOIN readings r ON f.series_id = r.series_id AND f.ts = r.ts
WHERE f.ts <= TIMESTAMPTZ '2024-12-31 12:00:00+00' - INTERVAL 30 MINUTE
"""


def align_period(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, model_version: str = "v1"
) -> DataFrame:
    """Actuals and one version's forecasts inside a period, matched on the exact hour."""
    f, r = _inputs(spark, folder)
    return evaluation.align_period(f, r, start, end, model_version)


ALIGN_PERIOD_SQL = f"""
WITH cf AS ({CURRENT_FORECASTS_SQL}), cr AS ({CURRENT_READINGS_SQL})
SELECT cf.series_id, cf.ts, cf.horizon, cr.value AS y, cf.yhat
FROM cf JOIN cr ON cf.series_id = cr.series_id AND cf.ts = cr.ts
WHERE cf.model_version = 'v1'
  AND cf.ts BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-07 23:00:00+00'
"""


def period_metrics(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, model_version: str = "v1"
) -> DataFrame:
    """MAE, RMSE, mean actual and MAPE of aligned pairs over a period, per series."""
    aligned = align_period(spark, folder, start, end, model_version)
    present = F.col("y").isNotNull() & ~F.isnan("y") & F.col("yhat").isNotNull() & ~F.isnan("yhat")
    return evaluation.period_aggregates(aligned.where(present), ["series_id"]).select(
        "series_id", "n_points", "mae", "rmse", "mean_actual", "mape_pct", "n_zero"
    )


PERIOD_METRICS_SQL = f"""
WITH a AS ({ALIGN_PERIOD_SQL})
SELECT series_id, count(*)::BIGINT AS n_points, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(y) AS mean_actual, 100.0 * avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape_pct,
       count(*) FILTER (WHERE y = 0)::BIGINT AS n_zero
FROM a WHERE y IS NOT NULL AND (isfinite(y) OR isinf(y)) AND yhat IS NOT NULL AND (isfinite(yhat) OR isinf(yhat))
GROUP BY series_id
"""


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination of each version's one-hour forecasts, per series."""
    f, r = _inputs(spark, folder)
    return evaluation.r2_by_version(evaluation.pairs(f.where(F.col("horizon") == 1), r))


R2_SCORE_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT series_id, model_version, count(*)::BIGINT AS n_points,
       CASE WHEN var_pop(y) <> 0 THEN 1 - avg(ae * ae) / var_pop(y) END AS r2
FROM p WHERE horizon = 1 GROUP BY series_id, model_version
"""


def point_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute and relative error of every current forecast that has an actual."""
    return _errors(spark, folder, horizon=None)


POINT_ERRORS_SQL = PAIRS_SQL


def rolling_errors(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Trailing 24-hour MAE and MAPE of each version's one-hour forecasts."""
    return evaluation.rolling_errors(_errors(spark, folder), hours)


ROLLING_ERRORS_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT series_id, model_version, ts, (count(*) OVER w)::INTEGER AS n_in_window, avg(ae) OVER w AS rolling_mae,
       100.0 * avg(ape) OVER w AS rolling_mape_pct
FROM p WHERE horizon = 1
WINDOW w AS (PARTITION BY series_id, model_version ORDER BY ts RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""


def version_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each series ranked by one-hour MAE."""
    return evaluation.version_leaderboard(_errors(spark, folder)).select(
        "series_id", "model_version", "n_points", "mae", "rmse", "mape_pct", "rank"
    )


VERSION_LEADERBOARD_SQL = f"""
WITH p AS ({PAIRS_SQL}),
a AS (SELECT series_id, model_version, count(*)::BIGINT AS n_points, avg(ae) AS mae, sqrt(avg(ae * ae)) AS rmse,
             100.0 * avg(ape) AS mape_pct FROM p WHERE horizon = 1 GROUP BY 1, 2)
SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY mae, model_version COLLATE "binary"))::INTEGER AS rank FROM a
"""


def error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled one-hour error of each version by local hour of day."""
    return evaluation.error_by_hour(_errors(spark, folder))


ERROR_BY_HOUR_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT model_version, hour(timezone('Europe/Istanbul', ts))::INTEGER AS hour, count(*)::BIGINT AS n_points,
       avg(ae) AS mae, CASE WHEN sum(abs(y)) <> 0 THEN 100.0 * sum(ae) / sum(abs(y)) END AS wape_pct
FROM p WHERE horizon = 1 GROUP BY 1, 2
"""


def error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled error of each version by horizon."""
    return evaluation.error_by_horizon(_errors(spark, folder, horizon=None))


ERROR_BY_HORIZON_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT model_version, horizon, count(*)::BIGINT AS n_points, avg(ae) AS mae, sqrt(avg(ae * ae)) AS rmse,
       100.0 * avg(ape) AS mape_pct
FROM p GROUP BY 1, 2
"""


def skill_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Skill of each version against the last-value forecast on the same hours."""
    f, r = _inputs(spark, folder)
    return evaluation.skill_vs_baseline(f.where(F.col("horizon") == 1), r).select(
        "series_id", "model_version", "n_points", "mae_model", "mae_last", "skill"
    )


SKILL_VS_BASELINE_SQL = f"""
WITH cf AS ({CURRENT_FORECASTS_SQL}), cr AS ({CURRENT_READINGS_SQL}),
pr AS (SELECT series_id, ts, value AS y, lag(value) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM cr),
j AS (SELECT cf.series_id, cf.model_version, y, yhat, prev FROM cf JOIN pr ON cf.series_id = pr.series_id AND cf.ts = pr.ts
      WHERE cf.horizon = 1 AND y IS NOT NULL AND (isfinite(y) OR isinf(y)) AND yhat IS NOT NULL AND (isfinite(yhat) OR isinf(yhat))
        AND prev IS NOT NULL AND (isfinite(prev) OR isinf(prev))),
a AS (SELECT series_id, model_version, count(*)::BIGINT AS n_points, avg(abs(y - yhat)) AS mae_model,
             avg(abs(y - prev)) AS mae_last FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN mae_last <> 0 THEN 1 - mae_model / mae_last END AS skill FROM a
"""


def approx_ape_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of relative error per version."""
    return evaluation.approx_ape_quantiles(_errors(spark, folder))


def point_accuracy(spark: SparkSession, folder: str, model_version: str = "v1") -> DataFrame:
    """Per-hour percentage error and accuracy of one version's one-hour forecasts."""
    f, r = _inputs(spark, folder)
    f = f.where((F.col("model_version") == model_version) & (F.col("horizon") == 1))
    return evaluation.point_accuracy(evaluation.pairs(f, r))


POINT_ACCURACY_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT series_id, ts, y, yhat, CASE WHEN y <> 0 THEN 100.0 * ae / y END AS pct_error,
       100.0 - CASE WHEN y <> 0 THEN 100.0 * ae / y END AS accuracy_pct
FROM p WHERE model_version = 'v1' AND horizon = 1
"""


def expected_band(spark: SparkSession, folder: str, rate: float = 0.0114) -> DataFrame:
    """Actuals inside or outside a fixed-rate band around each one-hour forecast."""
    f, r = _inputs(spark, folder)
    return evaluation.expected_band(evaluation.pairs(f.where(F.col("horizon") == 1), r), rate)


EXPECTED_BAND_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT series_id, ts, model_version, y, yhat, yhat - yhat * 0.0114 AS lower, yhat + yhat * 0.0114 AS upper,
       y >= yhat - yhat * 0.0114 AND y <= yhat + yhat * 0.0114 AS inside
FROM p WHERE horizon = 1
"""


def last_value_baseline(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Accuracy of the previous-value forecast per series: the yardstick for every model."""
    cur = current_readings(read_table(spark, folder, "readings"))
    return evaluation.last_value_metrics(windows.last_value_pairs(cur, length))


LAST_VALUE_BASELINE_SQL = f"""
WITH cr AS ({CURRENT_READINGS_SQL}),
w AS (
  SELECT series_id, ts, value AS y, lag(value) OVER win AS yhat, row_number() OVER win - 1 AS pos,
         sum(CASE WHEN value IS NOT NULL AND (isfinite(value) OR isinf(value)) THEN 1 ELSE 0 END)
           OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS np
  FROM cr WINDOW win AS (PARTITION BY series_id ORDER BY ts)),
p AS (SELECT * FROM w WHERE pos >= 24 AND np = 24 AND y IS NOT NULL AND (isfinite(y) OR isinf(y)))
SELECT series_id, count(*)::BIGINT AS n_points, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       100.0 * avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape_pct,
       count(*) FILTER (WHERE y = 0)::BIGINT AS n_zero,
       CASE WHEN avg(y) <> 0 THEN 100.0 * avg(abs(y - yhat)) / avg(y) END AS wape_pct
FROM p GROUP BY series_id
"""


def pending_backlog(
    spark: SparkSession, folder: str, as_of: str = "2025-01-01 00:00:00", delay_minutes: int = 30
) -> DataFrame:
    """Pending evaluation rows per series and version: waiting, ready, oldest and stale."""
    cur = current_readings(read_table(spark, folder, "readings"))
    return evaluation.pending_backlog(read_table(spark, folder, "metrics"), cur, as_of, delay_minutes)


PENDING_BACKLOG_SQL = f"""
WITH cr AS ({CURRENT_READINGS_SQL}),
p AS (SELECT m.series_id, m.model_version, m.evaluation_ts,
             cr.value IS NOT NULL AND (isfinite(cr.value) OR isinf(cr.value)) AS has_actual
      FROM metrics m LEFT JOIN cr ON m.series_id = cr.series_id AND m.evaluation_ts = cr.ts
      WHERE m.n_points IS NULL)
SELECT series_id, model_version, count(*)::BIGINT AS n_pending,
       count(*) FILTER (WHERE has_actual AND evaluation_ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 MINUTE)::BIGINT AS n_ready,
       min(evaluation_ts) AS oldest_pending,
       count(*) FILTER (WHERE evaluation_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY)::BIGINT AS n_stale
FROM p GROUP BY 1, 2
"""


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour targets per series and version: with actual, in the future, or in a gap."""
    return evaluation.forecast_coverage(read_table(spark, folder, "forecasts"), read_table(spark, folder, "readings"))


FORECAST_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT series_id, model_version, ts FROM forecasts WHERE horizon = 1),
p AS (SELECT DISTINCT series_id, ts FROM readings),
l AS (SELECT series_id, max(ts) AS last_ts FROM readings GROUP BY 1),
j AS (SELECT t.*, p.ts IS NOT NULL AS has, l.last_ts FROM t
      LEFT JOIN p ON t.series_id = p.series_id AND t.ts = p.ts LEFT JOIN l ON t.series_id = l.series_id)
SELECT series_id, model_version, count(*)::BIGINT AS n_targets, min(ts) AS first_target, max(ts) AS last_target,
       count(*) FILTER (WHERE has)::BIGINT AS n_with_actual,
       count(*) FILTER (WHERE NOT has AND (last_ts IS NULL OR ts > last_ts))::BIGINT AS n_future,
       count(*) FILTER (WHERE NOT has AND ts <= last_ts)::BIGINT AS n_in_gap
FROM j GROUP BY 1, 2
"""


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently generated forecast of each series and version."""
    return evaluation.latest_forecast(read_table(spark, folder, "forecasts"))


LATEST_FORECAST_SQL = """
SELECT series_id, model_version, ts, horizon, yhat, generated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, model_version
    ORDER BY generated_at DESC NULLS LAST, ts DESC, horizon ASC NULLS LAST, yhat DESC NULLS LAST) AS rn
  FROM forecasts) WHERE rn = 1
"""


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Signed one-hour error per series and version: does a model run high or low?

    ``mean_error`` is ``mean(y - yhat)`` (positive when forecasts run low),
    ``bias_pct`` is ``100 * sum(y - yhat) / sum(|y|)`` (NULL when the actuals
    sum to zero), and ``share_over`` the fraction of hours forecast above the actual.
    """
    errors = _errors(spark, folder)
    e = F.col("y") - F.col("yhat")
    agg = errors.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(e).alias("mean_error"),
        F.sum(e).alias("sum_error"),
        F.sum(F.abs("y")).alias("sum_abs_y"),
        F.avg((F.col("yhat") > F.col("y")).cast("double")).alias("share_over"),
    )
    return agg.select(
        "series_id",
        "model_version",
        "n_points",
        "mean_error",
        F.when(F.col("sum_abs_y") != 0, 100.0 * F.col("sum_error") / F.col("sum_abs_y")).alias("bias_pct"),
        "share_over",
    )


FORECAST_BIAS_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT series_id, model_version, count(*)::BIGINT AS n_points, avg(y - yhat) AS mean_error,
       CASE WHEN sum(abs(y)) <> 0 THEN 100.0 * sum(y - yhat) / sum(abs(y)) END AS bias_pct,
       avg(CASE WHEN yhat > y THEN 1.0 ELSE 0.0 END) AS share_over
FROM p WHERE horizon = 1 GROUP BY 1, 2
"""


def weekly_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly one-hour error per series and version, and its change from the previous week with data.

    Weeks start on Monday 00:00 UTC. ``mae_change_pct`` is
    ``100 * (mae - previous mae) / previous mae`` (NULL for the first week or
    a previous MAE of 0). The ranking window runs over one row per week.
    """
    from pyspark.sql import Window

    errors = _errors(spark, folder)
    weekly = errors.groupBy("series_id", "model_version", F.date_trunc("week", "ts").alias("week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg("ae").alias("mae"),
        (100.0 * F.avg("ape")).alias("mape_pct"),
    )
    prev = F.lag("mae").over(Window.partitionBy("series_id", "model_version").orderBy("week"))
    return weekly.select(
        "series_id",
        "model_version",
        "week",
        "n_points",
        "mae",
        "mape_pct",
        F.when(prev != 0, 100.0 * (F.col("mae") - prev) / prev).alias("mae_change_pct"),
    )


WEEKLY_ERROR_TREND_SQL = f"""
WITH p AS ({PAIRS_SQL}),
w AS (SELECT series_id, model_version, date_trunc('week', ts) AS week, count(*)::BIGINT AS n_points,
             avg(ae) AS mae, 100.0 * avg(ape) AS mape_pct
      FROM p WHERE horizon = 1 GROUP BY 1, 2, 3)
SELECT series_id, model_version, week, n_points, mae, mape_pct,
       CASE WHEN lag(mae) OVER (PARTITION BY series_id, model_version ORDER BY week) <> 0
            THEN 100.0 * (mae - lag(mae) OVER (PARTITION BY series_id, model_version ORDER BY week))
                 / lag(mae) OVER (PARTITION BY series_id, model_version ORDER BY week) END AS mae_change_pct
FROM w
"""


def total_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's one-hour forecast of all series added up, beside the total actual of the same series.

    ``n_left_out`` counts series with an actual in that hour but no forecast; they are in neither sum.
    """
    return evaluation.total_load(_errors(spark, folder), current_readings(read_table(spark, folder, "readings")))


TOTAL_LOAD_SQL = f"""
WITH p AS ({PAIRS_SQL}), cur AS ({CURRENT_READINGS_SQL})
SELECT ts, model_version, count(*)::BIGINT AS n_series,
       (SELECT count(*) FROM cur WHERE cur.ts = p.ts AND value IS NOT NULL AND (isfinite(value) OR isinf(value))
          AND NOT EXISTS (SELECT 1 FROM p AS q WHERE q.series_id = cur.series_id AND q.ts = cur.ts AND q.horizon = 1
                          AND q.model_version IS NOT DISTINCT FROM p.model_version))::BIGINT AS n_left_out,
       sum(y) AS actual, sum(yhat) AS forecast, sum(ae) AS abs_error
FROM p WHERE horizon = 1 GROUP BY ts, model_version
"""


def forecast_ranges(spark: SparkSession, folder: str, coverage: float = 0.9) -> DataFrame:
    """A range around every forecast that still waits for its actual, as wide as ``coverage`` of the model's past errors."""
    readings = read_table(spark, folder, "readings")
    return evaluation.forecast_ranges(current_forecasts(read_table(spark, folder, "forecasts")), readings, _errors(spark, folder, horizon=None), coverage)


FORECAST_RANGES_SQL = f"""
WITH p AS ({PAIRS_SQL}), f AS ({CURRENT_FORECASTS_SQL}),
waiting AS (
  SELECT * FROM f WHERE (yhat IS NULL OR isfinite(yhat) OR isinf(yhat))
    AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.series_id = f.series_id AND r.ts >= f.ts)),
past AS (
  SELECT series_id, model_version, horizon, count(*) AS n, list_sort(list(ae)) AS errors
  FROM p GROUP BY series_id, model_version, horizon)
SELECT w.series_id, w.ts, w.model_version, w.horizon, w.yhat, coalesce(n, 0)::BIGINT AS n_errors,
       w.yhat - errors[(9 * n + 9) // 10] AS lower, w.yhat + errors[(9 * n + 9) // 10] AS upper
FROM waiting w LEFT JOIN past ON w.series_id = past.series_id
  AND w.model_version IS NOT DISTINCT FROM past.model_version AND w.horizon IS NOT DISTINCT FROM past.horizon
"""


def error_incidents(spark: SparkSession, folder: str, limit: float = 0.2) -> DataFrame:
    """Stretches in which one-hour forecasts went badly wrong, and whether all versions missed or only one."""
    return evaluation.error_incidents(_errors(spark, folder), limit)


ERROR_INCIDENTS_SQL = f"""
WITH p AS (SELECT * FROM ({PAIRS_SQL}) WHERE horizon = 1),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w <> INTERVAL 1 HOUR, true) AS opens
  FROM p WHERE ape > 0.2 WINDOW w AS (PARTITION BY series_id, model_version ORDER BY ts)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY series_id, model_version ORDER BY ts) AS run FROM marked),
found AS (
  SELECT series_id, model_version, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS n_hours,
         max(ape) AS max_ape, sum(ae) AS abs_error
  FROM runs GROUP BY series_id, model_version, run)
SELECT f.*, count(DISTINCT p.model_version)::BIGINT AS n_versions,
       count(DISTINCT p.model_version) FILTER (WHERE p.ape > 0.2)::BIGINT AS n_versions_bad
FROM found f JOIN p ON p.series_id = f.series_id AND p.ts BETWEEN f.start_ts AND f.end_ts GROUP BY ALL
"""
