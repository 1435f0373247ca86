"""Session helpers: time zone, shared work folders and a local builder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make timestamp_ntz audit columns and instants agree: both are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that stage tables or stream checkpoints write below it, so every
    executor sees the same files and a lost executor loses nothing.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for staged tables"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/gridcast/{job}-{uuid.uuid4().hex[:12]}"


def _package_root() -> str:
    import os

    import gridcast

    root = os.path.dirname(os.path.dirname(os.path.abspath(gridcast.__file__)))
    current = os.environ.get("PYTHONPATH", "")
    return root if not current else f"{root}{os.pathsep}{current}"


def local_session(
    app: str = "gridcast",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session configured like the cluster one (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.PYTHONPATH", _package_root())
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
