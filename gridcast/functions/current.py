"""The current row of each key, from raw deliveries and forecast writes.

Readings arrive more than once per ``(series_id, ts)``: exact repeats and
corrections with a later ``updated_at``. Forecasts are rewritten per
``(series_id, ts, model_version, horizon)``. The current row is the greatest
by a tuple of ordering columns; comparing Spark structs gives exactly the
rule needed: a NULL field is the least, NaN is above every number.

The choice is one aggregate per key, so Spark combines repeats map-side
before the shuffle (a hot key with many deliveries is reduced where it is
read) and the shuffle is on the full key, not on ``series_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_KEY = ("series_id", "ts")
FORECAST_KEY = ("series_id", "ts", "model_version", "horizon")


def changed_at() -> Column:
    """When a delivery last changed: ``updated_at``, else ``created_at``."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def current_readings(readings: DataFrame, created_tiebreak: bool = False) -> DataFrame:
    """One row per ``(series_id, ts)``: the latest change, then the greater value.

    Returns ``series_id, ts, value, updated_at`` where ``updated_at`` is the
    winner's change time. With ``created_tiebreak`` a tie on the change time
    goes to the later ``created_at`` before the value is compared.
    """
    order = [changed_at().alias("changed_at")]
    if created_tiebreak:
        order.append(F.col("created_at").alias("created_at"))
    order.append(F.col("value").alias("value"))
    return (
        readings.groupBy(*READING_KEY)
        .agg(F.max(F.struct(*order)).alias("w"))
        .select(
            "series_id",
            "ts",
            F.col("w.value").alias("value"),
            F.col("w.changed_at").alias("updated_at"),
        )
    )


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast key: the latest ``generated_at`` (NULL loses), then the greater ``yhat``.

    Returns the key, ``yhat``, ``confidence`` and ``generated_at``; the
    winner's confidence replaces earlier ones even when NULL.
    """
    return (
        forecasts.groupBy(*FORECAST_KEY)
        .agg(
            F.max(
                F.struct(
                    F.col("generated_at").alias("generated_at"),
                    F.col("yhat").alias("yhat"),
                    F.col("confidence").alias("confidence"),
                )
            ).alias("w")
        )
        .select(
            *FORECAST_KEY,
            F.col("w.yhat").alias("yhat"),
            F.col("w.confidence").alias("confidence"),
            F.col("w.generated_at").alias("generated_at"),
        )
    )


def is_present(c: Column | str) -> Column:
    """A value that is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


# The same rules in DuckDB SQL, for the tests that check queries against an
# independent engine. NaN sorts above numbers in DuckDB too.
CURRENT_READINGS_SQL = """
SELECT series_id, ts, value, coalesce(updated_at, created_at) AS updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series_id, ts
    ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM readings)
WHERE rn = 1
"""

CURRENT_FORECASTS_SQL = """
SELECT series_id, ts, model_version, horizon, yhat, confidence, generated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series_id, ts, model_version, horizon
    ORDER BY generated_at DESC NULLS LAST, yhat DESC NULLS LAST) AS rn
  FROM forecasts)
WHERE rn = 1
"""
