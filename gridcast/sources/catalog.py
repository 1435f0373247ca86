"""Creating and dropping the job tables in the Spark catalog.

The four job tables are Parquet tables of one database, each partitioned
by month of its time column and created idempotently with column defaults
(audit times default to the current time, horizon to 1, the target
variable to ``value``, new models to active). Parquet tables cannot declare
primary keys and do not enforce NOT NULL, so key and not-null rules are
checked by :func:`gridcast.operators.quality.check_constraints` instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.tables import JOB_TABLES

# Column definitions of the job tables, in table order.
TABLE_DDL = {
    "readings": """
        series_id STRING,
        ts TIMESTAMP,
        value DOUBLE,
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        updated_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        month STRING""",
    "forecasts": """
        series_id STRING,
        ts TIMESTAMP,
        yhat DOUBLE,
        model_version VARCHAR(50),
        generated_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        confidence DECIMAL(3,2),
        horizon INT DEFAULT 1,
        month STRING""",
    "metrics": """
        series_id STRING,
        evaluation_ts TIMESTAMP,
        model_version VARCHAR(50),
        mae DOUBLE,
        rmse DOUBLE,
        ape DOUBLE,
        mape_pct DOUBLE,
        r2_score DOUBLE,
        n_points INT,
        period_start TIMESTAMP,
        period_end TIMESTAMP,
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        month STRING""",
    "models": """
        model_version VARCHAR(50),
        model_type VARCHAR(50),
        target_variable VARCHAR(50) DEFAULT 'value',
        training_start_date TIMESTAMP,
        training_end_date TIMESTAMP,
        feature_columns ARRAY<STRING>,
        hyperparameters STRING,
        training_mae DOUBLE,
        validation_mae DOUBLE,
        training_r2 DOUBLE,
        validation_r2 DOUBLE,
        is_active BOOLEAN DEFAULT true,
        created_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
        description STRING""",
}


def table_schema(name: str) -> T.StructType:
    """The columns of a job table's files, its ``month`` included."""
    return T.StructType.fromDDL(re.sub(r" DEFAULT [^,\n]+", "", TABLE_DDL[name]).replace("VARCHAR(50)", "STRING"))


def with_defaults(rows: DataFrame, name: str) -> DataFrame:
    """All columns of a job table but ``month``; those that ``rows`` lacks get their default, else NULL."""
    defaults = dict(re.findall(r"(\w+) \S+ DEFAULT ([^,\n]+)", TABLE_DDL[name]))
    columns = [c for c in table_schema(name) if c.name != "month"]
    return rows.select(*[(F.col(c.name) if c.name in rows.columns else F.expr(defaults.get(c.name, "NULL"))).cast(c.dataType).alias(c.name) for c in columns])


def database_folder(spark: SparkSession, database: str) -> str:
    """Where the tables of a database lie; jobs take this folder as their store."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def refresh_tables(spark: SparkSession, database: str) -> None:
    """Let queries on the tables see rows that jobs wrote into their folders."""
    for name in JOB_TABLES:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            if name != "models":
                spark.catalog.recoverPartitions(table)
            spark.catalog.refreshTable(table)


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and any missing job table under ``location``; returns the tables created."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/{database}.db'")
    created = []
    for name in JOB_TABLES:
        if spark.catalog.tableExists(f"{database}.{name}"):
            continue
        partition = "" if name == "models" else "PARTITIONED BY (month)"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({TABLE_DDL[name]}) USING parquet {partition}"
        )
        created.append(name)
    return created


def drop_tables(spark: SparkSession, database: str) -> list[str]:
    """Drop every job table that exists; returns the tables dropped."""
    dropped = []
    for name in JOB_TABLES:
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            dropped.append(name)
    return dropped


def catalog_census(spark: SparkSession, database: str) -> DataFrame:
    """Existence of each job table in the catalog and, when all exist, their row counts."""
    from gridcast.operators.quality import table_census

    present = {n: spark.table(f"{database}.{n}") for n in JOB_TABLES if spark.catalog.tableExists(f"{database}.{n}")}
    return table_census(spark, present, JOB_TABLES)
