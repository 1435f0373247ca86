"""Keyed merges of the job tables: readings, forecasts and metrics.

Parquet has no ``MERGE``, so every upsert is a relational rewrite: an
aggregate (or full outer join) on the key computes the merged rows, and the
storage layer overwrites only the partitions they touch. All merges are
idempotent: merging the same input again yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.current import FORECAST_KEY, READING_KEY, changed_at

METRICS_KEY = ("series_id", "evaluation_ts", "model_version")
METRICS_COLUMNS = (
    "series_id",
    "evaluation_ts",
    "model_version",
    "mae",
    "rmse",
    "ape",
    "mape_pct",
    "r2_score",
    "n_points",
    "period_start",
    "period_end",
    "created_at",
)


def merge_readings(deliveries: DataFrame) -> DataFrame:
    """One row per ``(series_id, ts)`` from raw deliveries and/or an earlier merged table.

    The winner has the greatest change time, then the greater
    ``created_at``, then the greater value (NaN above numbers, NULL below).
    ``created_at`` is the earliest seen; ``n_deliveries`` sums an existing
    count or counts raw rows as one each. ``won_at`` is the winner's own
    ``created_at``, and ``top_value`` the value that wins when ties on the change
    time go to the greater value at once; a merged table keeps both, so merging
    in several steps gives the same rows as merging at once.
    """
    merged = "n_deliveries" in deliveries.columns
    n = F.coalesce(F.col("n_deliveries"), F.lit(1)) if merged else F.lit(1)
    own_time, own_value = F.col("created_at"), F.col("value")
    if "won_at" in deliveries.columns:
        known = F.col("n_deliveries").isNotNull()
        own_time = F.when(known, F.col("won_at")).otherwise(own_time)
        own_value = F.when(known, F.col("top_value")).otherwise(own_value)
    order = F.struct(changed_at().alias("c"), own_time.alias("k"), F.col("value").alias("v"))
    return (
        deliveries.groupBy(*READING_KEY)
        .agg(
            F.max(order).alias("w"),
            F.max(F.struct(changed_at().alias("c"), own_value.alias("v"))).alias("t"),
            F.min("created_at").alias("created_at"),
            F.sum(n).cast("bigint").alias("n_deliveries"),
        )
        .select(
            *READING_KEY,
            F.col("w.v").alias("value"),
            "created_at",
            F.col("w.c").alias("updated_at"),
            "n_deliveries",
            F.col("w.k").alias("won_at"),
            F.col("t.v").alias("top_value"),
        )
    )


def merge_forecasts(writes: DataFrame) -> DataFrame:
    """One row per forecast key, taken whole from the latest write (then greater ``yhat``)."""
    n = F.coalesce(F.col("n_writes"), F.lit(1)) if "n_writes" in writes.columns else F.lit(1)
    order = F.struct(
        F.col("generated_at").alias("g"), F.col("yhat").alias("y"), F.col("confidence").alias("c")
    )
    return (
        writes.groupBy(*FORECAST_KEY)
        .agg(F.max(order).alias("w"), F.sum(n).cast("bigint").alias("n_writes"))
        .select(
            *FORECAST_KEY,
            F.col("w.y").alias("yhat"),
            F.col("w.c").alias("confidence"),
            F.col("w.g").alias("generated_at"),
            "n_writes",
        )
    )


def replace_forecasts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The forecasts table with ``new`` in place of stored forecasts of the same series, target, version and horizon.

    Other rows stay as they are, so putting the same forecasts in again changes nothing.
    """
    kept = old.join(new.select(*FORECAST_KEY), list(FORECAST_KEY), "left_anti").select(*old.columns)
    return kept.unionByName(new, allowMissingColumns=True)


def forecast_rows(df: DataFrame, model_version: str, generated_at, horizon: int = 1) -> DataFrame:
    """Shape forecasts ``(series_id, ts, yhat)`` as rows of the forecasts table."""
    return df.select(
        "series_id",
        "ts",
        "yhat",
        F.lit(model_version).alias("model_version"),
        F.lit(horizon).cast("int").alias("horizon"),
        F.lit(None).cast(T.DecimalType(3, 2)).alias("confidence"),
        F.lit(generated_at).cast("timestamp_ntz").alias("generated_at"),
    )


def pending_rows(forecasts: DataFrame, metrics: DataFrame, as_of, horizon: int = 1) -> DataFrame:
    """Pending metric rows for forecast targets whose metrics key does not exist yet."""
    candidates = (
        forecasts.where(F.col("horizon") == horizon)
        .select("series_id", F.col("ts").alias("evaluation_ts"), "model_version")
        .distinct()
    )
    fresh = candidates.join(metrics.select(*METRICS_KEY), list(METRICS_KEY), "left_anti")
    return fresh.select(
        *METRICS_KEY,
        F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("rmse"),
        F.lit(None).cast("double").alias("ape"),
        F.lit(None).cast("double").alias("mape_pct"),
        F.lit(None).cast("double").alias("r2_score"),
        F.lit(None).cast("int").alias("n_points"),
        F.col("evaluation_ts").alias("period_start"),
        F.col("evaluation_ts").alias("period_end"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def point_metric_rows(
    current_forecasts: DataFrame,
    current: DataFrame,
    as_of,
    model_version: str | None = None,
    horizon: int | None = 1,
    delay_minutes: int = 30,
) -> DataFrame:
    """Point scores of every mature forecast with an actual.

    Optional filters on version and horizon (None keeps all). Fails at run
    time if two horizons would write the same metrics key.
    """
    f = current_forecasts
    if model_version is not None:
        f = f.where(F.col("model_version") == F.lit(model_version))
    if horizon is not None:
        f = f.where(F.col("horizon") == F.lit(horizon))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
    r = current.where(F.col("ts") <= cutoff).select("series_id", "ts", F.col("value").alias("y"))
    joined = (
        f.where(F.col("ts") <= cutoff)
        .join(r, ["series_id", "ts"], "inner")
        .where(F.col("y").isNotNull() & ~F.isnan("y") & F.col("yhat").isNotNull() & ~F.isnan("yhat"))
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("series_id", "ts", "model_version"))
    e = F.abs(F.col("y") - F.col("yhat"))
    return joined.select(
        "series_id",
        F.col("ts").alias("evaluation_ts"),
        "model_version",
        e.alias("mae"),
        e.alias("rmse"),
        F.when(F.abs("y") > 1e-6, e / F.abs("y")).alias("ape"),
        F.lit(None).cast("double").alias("r2_score"),
        F.when(
            dup > 1, F.raise_error(F.lit("several horizons score the same metrics key"))
        ).otherwise(F.lit(1)).cast("int").alias("n_points"),
        F.col("ts").alias("period_start"),
        F.col("ts").alias("period_end"),
    )


def merge_point_metrics(metrics: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """The metrics table after upserting point scores; matched rows keep their ``created_at``."""
    old = metrics.select(*METRICS_COLUMNS, F.lit(True).alias("is_old"))
    new = scores.select(
        *METRICS_KEY,
        *[F.col(c).alias(f"new_{c}") for c in ("mae", "rmse", "ape", "n_points")],
        F.lit(True).alias("is_new"),
    )
    j = old.join(new, list(METRICS_KEY), "full_outer")
    matched = F.coalesce(F.col("is_new"), F.lit(False))

    def pick(c, new_value):
        return F.when(matched, new_value).otherwise(F.col(c)).alias(c)

    return j.select(
        *METRICS_KEY,
        pick("mae", F.col("new_mae")),
        pick("rmse", F.col("new_rmse")),
        pick("ape", F.col("new_ape")),
        pick("mape_pct", F.lit(None).cast("double")),
        pick("r2_score", F.lit(None).cast("double")),
        pick("n_points", F.col("new_n_points")),
        pick("period_start", F.col("evaluation_ts")),
        pick("period_end", F.col("evaluation_ts")),
        F.when(F.col("is_old"), F.col("created_at"))
        .otherwise(F.lit(as_of).cast("timestamp_ntz"))
        .alias("created_at"),
    )


def period_metric_rows(evaluated: DataFrame, as_of) -> DataFrame:
    """Shape period evaluations as metrics rows stamped with the run time."""
    return evaluated.select(
        "series_id",
        "evaluation_ts",
        "model_version",
        "mae",
        "rmse",
        F.lit(None).cast("double").alias("ape"),
        "mape_pct",
        F.lit(None).cast("double").alias("r2_score"),
        F.col("n_points").cast("int").alias("n_points"),
        "period_start",
        "period_end",
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def clashing_keys(metrics: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose metrics key already exists (an append must not overwrite them)."""
    return rows.join(metrics.select(*METRICS_KEY).distinct(), list(METRICS_KEY), "left_semi")
