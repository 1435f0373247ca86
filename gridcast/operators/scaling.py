"""Min-max scalers per series: fit, reuse a saved one, scale and unscale.

A scaler is a row ``(series_id, lo, hi)``. ``d = hi - lo``, or 1 when the
range is zero, so a constant series scales to 0 rather than dividing by
zero. Values are never clipped: a stale scaler gives values outside 0..1.
Scaler tables have one row per series (and version); the scoring jobs join
them through :func:`join_scalers`, which broadcasts only after counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.current import is_present


# Largest scaler table (rows) that is broadcast to the tasks scoring windows.
MAX_BROADCAST_SCALERS = 2_000_000


def join_scalers(rows: DataFrame, scalers: DataFrame, on="series_id") -> DataFrame:
    """Join rows to their scalers, broadcasting the scaler table only when its size is checked small.

    The scaler table has one row per series (and version). It is
    checkpointed to the shared checkpoint folder, counted, and broadcast when
    under ``MAX_BROADCAST_SCALERS`` rows, so the large side keeps its
    partitioning and no task waits on a shuffle of windows; beyond that the
    join is a plain shuffle join.
    """
    from gridcast.session import shared_dir

    shared_dir(scalers.sparkSession)
    fixed = scalers.checkpoint(eager=True)
    if fixed.count() <= MAX_BROADCAST_SCALERS:
        return rows.join(F.broadcast(fixed), on)
    return rows.join(fixed, on)


def scale_range(lo: Column | str = "lo", hi: Column | str = "hi") -> Column:
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def fit_scaler(current: DataFrame) -> DataFrame:
    """Min and max of each series' present values (NULL and NaN left out)."""
    v = F.col("value")
    return (
        current.where(is_present(v))
        .groupBy("series_id")
        .agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).cast("bigint").alias("n_values"))
    )


def stored_scalers(scalers: DataFrame, model_version: str) -> DataFrame:
    """Saved scalers of one version, one row per series."""
    return (
        scalers.where(F.col("model_version") == F.lit(model_version))
        .groupBy("series_id")
        .agg(F.max(F.struct("lo", "hi")).alias("s"))
        .select("series_id", F.col("s.lo").alias("lo"), F.col("s.hi").alias("hi"))
    )


def load_or_fit_scaler(current: DataFrame, scalers: DataFrame, model_version: str = "v1") -> DataFrame:
    """Reuse the saved scaler of a series for ``model_version``; fit one only where none is saved.

    Returns ``series_id, model_version, lo, hi, source`` with source
    ``stored`` or ``fitted``. A saved scaler is never refitted, even when
    current values fall outside it.
    """
    stored = stored_scalers(scalers, model_version)
    fitted = fit_scaler(current).join(stored.select("series_id"), "series_id", "left_anti")
    return stored.select(
        "series_id", F.lit(model_version).alias("model_version"), "lo", "hi", F.lit("stored").alias("source")
    ).unionByName(
        fitted.select(
            "series_id", F.lit(model_version).alias("model_version"), "lo", "hi", F.lit("fitted").alias("source")
        )
    )


def new_scaler_rows(resolved: DataFrame, current: DataFrame, fitted_at) -> DataFrame:
    """Rows to append to the scalers table for the series that were just fitted."""
    counts = fit_scaler(current).select("series_id", F.col("n_values").alias("n_fitted"))
    return (
        resolved.where(F.col("source") == "fitted")
        .join(counts, "series_id")
        .select(
            "series_id",
            "model_version",
            "lo",
            "hi",
            "n_fitted",
            F.lit(fitted_at).cast("timestamp_ntz").alias("fitted_at"),
        )
    )


def scalers_for_versions(current: DataFrame, scalers: DataFrame, versions: list[str]) -> DataFrame:
    """``(series_id, model_version, lo, hi)`` for every series and each listed version.

    The saved scaler of the version is used where it exists, otherwise the
    fit over all present values. ``versions`` is a short list taken from the
    model registry, so the expansion is by a bounded factor.
    """
    fitted = fit_scaler(current).select("series_id", F.col("lo").alias("fit_lo"), F.col("hi").alias("fit_hi"))
    fitted = fitted.select(
        "*", F.explode(F.array(*[F.lit(v) for v in versions])).alias("model_version")
    )
    saved = (
        scalers.where(F.col("model_version").isin(list(versions)))
        .groupBy("series_id", "model_version")
        .agg(F.max(F.struct("lo", "hi")).alias("s"))
        .select("series_id", "model_version", F.col("s.lo").alias("lo"), F.col("s.hi").alias("hi"))
    )
    keys = fitted.select("series_id", "model_version").unionByName(
        saved.select("series_id", "model_version")
    ).distinct()
    return (
        keys.join(saved, ["series_id", "model_version"], "left")
        .join(fitted, ["series_id", "model_version"], "left")
        .select(
            "series_id",
            "model_version",
            F.when(F.col("lo").isNotNull(), F.col("lo")).otherwise(F.col("fit_lo")).alias("lo"),
            F.when(F.col("lo").isNotNull(), F.col("hi")).otherwise(F.col("fit_hi")).alias("hi"),
        )
        .where(F.col("lo").isNotNull())
    )


def scale(current: DataFrame, scaler: DataFrame) -> DataFrame:
    """``z = (value - lo) / d`` for every current reading of a series that has a scaler."""
    return current.join(scaler.select("series_id", "lo", "hi"), "series_id").select(
        "series_id", "ts", ((F.col("value") - F.col("lo")) / scale_range()).alias("z")
    )


def unscale(scaled: DataFrame, scaler: DataFrame) -> DataFrame:
    """``x = z * d + lo``, the inverse of :func:`scale`."""
    return scaled.join(scaler.select("series_id", "lo", "hi"), "series_id").select(
        "series_id", "ts", "z", (F.col("z") * scale_range() + F.col("lo")).alias("x")
    )
