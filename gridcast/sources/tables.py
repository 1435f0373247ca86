"""Loading the job tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import pin_utc

JOB_TABLES = ("readings", "forecasts", "metrics", "models")
ALL_TABLES = JOB_TABLES + ("scalers", "weights", "json_lines", "export_lines", "events")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the session zone is pinned to UTC first."""
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def reader(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """Reads tables of ``folder`` by name, as a store's ``read`` does for the tables of a store."""
    return lambda name: read_table(spark, folder, name)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a table's files exist, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def register_views(spark: SparkSession, folder: str, names=ALL_TABLES) -> list[str]:
    """Register the tables found in ``folder`` as temporary views; returns the names registered."""
    found = []
    for name in names:
        if table_exists(spark, folder, name):
            read_table(spark, folder, name).createOrReplaceTempView(name)
            found.append(name)
    return found
