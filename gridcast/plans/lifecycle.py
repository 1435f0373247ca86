"""Setting up the job tables as tables of a Spark database and loading rows under their rules.

The database lies in a folder that jobs take as their ``store``: they read and
write the same files that ``SELECT`` sees. :func:`gridcast.sources.catalog.drop_tables`
drops the tables with their rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.current import FORECAST_KEY, READING_KEY, changed_at
from gridcast.operators.merges import METRICS_KEY
from gridcast.session import new_work_dir, pin_utc
from gridcast.sources import catalog
from gridcast.sources.store import TableStore, input_mark, stage
from gridcast.sources.tables import JOB_TABLES, read_table

REQUIRED = {
    "readings": ("series_id", "ts", "value"),
    "forecasts": ("series_id", "ts", "yhat", "model_version"),
    "metrics": METRICS_KEY,
    "models": ("model_version", "model_type"),
}
SHORT_TEXTS = ("model_version", "model_type", "target_variable")
MOST_CHARS = 50


def fault(table: str, columns: list[str]) -> Column:
    """Why a row can't be stored in a job table: missing values and too long names; NULL if it can."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in REQUIRED[table]]
    long = [F.when(F.length(c) > MOST_CHARS, F.lit(f"{c} is longer than {MOST_CHARS} characters")) for c in SHORT_TEXTS if c in columns]
    return F.nullif(F.concat_ws("; ", *missing, *long), F.lit(""))


def one_per_key(table: str, rows: DataFrame) -> DataFrame:
    """The row that stands for each key: the latest change or write, then the greater values."""
    key, order = {
        "readings": (READING_KEY, [changed_at(), F.col("created_at"), F.col("value")]),
        "forecasts": (FORECAST_KEY, [F.col(c) for c in ("generated_at", "yhat", "confidence")]),
        "metrics": (METRICS_KEY, [F.col("created_at")]),
        "models": (("model_version",), [F.col("created_at")]),
    }[table]
    rest = F.struct(*[c for c in rows.columns if c not in key])
    best = F.max(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], rest.alias("row")))
    return rows.groupBy(*key).agg(best.alias("best")).select(*key, "best.row.*").select(rows.columns)


def load(ts: TableStore, table: str, rows: DataFrame) -> tuple[int, int]:
    """Merge given rows into a job table of the store and set aside those that break its rules; returns both counts.

    Columns that ``rows`` doesn't have get their defaults; a given NULL stays.
    Rejected rows lie with their ``fault`` below ``_rejected``, once for each input.
    """
    full = catalog.with_defaults(rows, table).withColumn("fault", fault(table, rows.columns))
    full = stage(full, ts.staging(f"{table}-given"))
    full.where("fault is not null").write.mode("overwrite").parquet(f"{ts.store}/_rejected/{table}/{input_mark(rows)}")
    good = full.where("fault is null").drop("fault")
    if table == "models":
        merged = stage(one_per_key(table, ts.read(table).select(good.columns).unionByName(good)), ts.staging(table))
        merged.write.mode("overwrite").parquet(ts.path(table))
    else:
        ts.merge(table, good, lambda old, new: one_per_key(table, old.select(new.columns).unionByName(new)), "evaluation_ts" if table == "metrics" else "ts")
    count, rejected = full.agg(F.count(F.lit(1)), F.count("fault")).first()
    return count, rejected


def table_lifecycle(spark: SparkSession, folder: str, database: str | None = None, location: str | None = None) -> DataFrame:
    """Create the job tables that are missing, load the rows given in ``folder`` and count what each table holds.

    Without a ``database``, a new one is made. Running again on the same one keeps its tables and rows.
    """
    pin_utc(spark)
    database = database or f"gridcast_{uuid.uuid4().hex[:12]}"
    catalog.create_tables(spark, database, location or new_work_dir(spark, "tables"))
    ts = TableStore(spark, folder, catalog.database_folder(spark, database))
    counts = [(name, *load(ts, name, read_table(spark, folder, name)), ts.read(name).count()) for name in JOB_TABLES]
    catalog.refresh_tables(spark, database)
    return spark.createDataFrame(counts, "table_name string, n_input long, n_rejected long, n_stored long")


TABLE_LIFECYCLE_SQL = """
WITH r AS (SELECT *, series_id IS NULL OR ts IS NULL OR value IS NULL AS bad FROM readings),
f AS (SELECT *, series_id IS NULL OR ts IS NULL OR yhat IS NULL OR model_version IS NULL OR length(model_version) > 50 AS bad FROM forecasts),
m AS (SELECT *, series_id IS NULL OR evaluation_ts IS NULL OR model_version IS NULL OR length(model_version) > 50 AS bad FROM metrics),
v AS (SELECT *, model_version IS NULL OR model_type IS NULL OR length(model_version) > 50 OR length(model_type) > 50
             OR coalesce(length(target_variable), 0) > 50 AS bad FROM models)
SELECT 'readings' AS table_name, count(*)::BIGINT AS n_input, (count(*) FILTER (WHERE bad))::BIGINT AS n_rejected,
       (SELECT count(*) FROM (SELECT DISTINCT series_id, ts FROM r WHERE NOT bad))::BIGINT AS n_stored FROM r
UNION ALL SELECT 'forecasts', count(*), count(*) FILTER (WHERE bad),
       (SELECT count(*) FROM (SELECT DISTINCT series_id, ts, model_version, horizon FROM f WHERE NOT bad)) FROM f
UNION ALL SELECT 'metrics', count(*), count(*) FILTER (WHERE bad),
       (SELECT count(*) FROM (SELECT DISTINCT series_id, evaluation_ts, model_version FROM m WHERE NOT bad)) FROM m
UNION ALL SELECT 'models', count(*), count(*) FILTER (WHERE bad),
       (SELECT count(*) FROM (SELECT DISTINCT model_version FROM v WHERE NOT bad)) FROM v
"""
