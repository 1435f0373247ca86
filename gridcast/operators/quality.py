"""Table checks and adapters: time-range scans, constraint violations, table census, event rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key columns and required (not-null) columns of each job table.
TABLE_RULES = {
    "readings": (("series_id", "ts"), ("ts", "value")),
    "forecasts": (("series_id", "ts", "model_version", "horizon"), ("ts", "yhat", "model_version")),
    "metrics": (("series_id", "evaluation_ts", "model_version"), ("evaluation_ts", "model_version")),
    "models": (("model_version",), ("model_version", "model_type")),
}


def time_range(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Rows with ``start <= col <= end``; a None bound does not restrict. Pushed into the scan."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("timestamp"))
    return df


def key_text(df: DataFrame, cols) -> Column:
    """Key values joined by ``|``: text as is, integers in decimal, instants as UTC ``yyyy-MM-dd HH:mm:ss``."""
    parts = []
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            v = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            v = F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws("|", *parts)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per duplicated key and per (table, column) with NULLs in a required column."""
    out = None
    for name, (key, required) in TABLE_RULES.items():
        if name not in tables:
            continue
        df = tables[name]
        dups = (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )
        dups = dups.select(
            F.lit(name).alias("table_name"),
            F.lit("duplicate_key").alias("rule"),
            key_text(dups, key).alias("key_text"),
            "n_rows",
        )
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in required])
        nulls = nulls.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"null_{c}").alias("rule"), F.col(c).alias("n_rows")) for c in required])
            ).alias("r")
        ).select(
            F.lit(name).alias("table_name"),
            F.col("r.rule").alias("rule"),
            F.lit(None).cast("string").alias("key_text"),
            F.col("r.n_rows").alias("n_rows"),
        ).where(F.col("n_rows") > 0)
        part = dups.unionByName(nulls)
        out = part if out is None else out.unionByName(part)
    return out


def table_census(spark: SparkSession, present: dict[str, DataFrame], expected) -> DataFrame:
    """Existence of each expected table and, when all exist, its row count (NULL otherwise)."""
    schema = "table_name string, exists boolean, n_rows bigint"
    if all(n in present for n in expected):
        parts = [
            present[n].agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
                F.lit(n).alias("table_name"), F.lit(True).alias("exists"), "n_rows"
            )
            for n in expected
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return spark.createDataFrame([(n, n in present, None) for n in expected], schema)


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Hourly readings per event type: decimal sum of values and event count per UTC hour."""
    hour = F.date_trunc("hour", F.col("ts").cast("timestamp"))
    return events.groupBy(F.col("event_type").alias("series_id"), hour.alias("ts")).agg(
        F.sum(F.col("value").cast(T.DecimalType(18, 6))).cast("double").alias("value"),
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
    )
