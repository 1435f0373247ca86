"""Writing job tables: staged partition overwrites and appends on Parquet.

Spark cannot safely overwrite a path it is reading from. A merge therefore
first writes its result to a staging folder of the same run, then replaces
only the partitions present in the staged rows of the target
(``partitionOverwriteMode=dynamic``). This is single-writer and not atomic
across partitions: if the final commit is interrupted, the staged result of
the run still holds every merged row of the touched months and restores them.
Stream sinks use :class:`EpochStore`, whose staged result per epoch and
commit marker make a replay re-apply the same rows exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "month"


def with_month(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the ``month`` partition column (``yyyy-MM`` of the instant in UTC)."""
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.col(ts_col), "yyyy-MM"))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back: a lineage cut on shared storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, and marked for broadcast if it has at most ``most_rows`` rows."""
    from gridcast.session import shared_dir

    shared_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    return F.broadcast(fixed) if fixed.count() <= most_rows else fixed


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, ts_col: str = "ts") -> None:
    """Replace the month partitions of ``path`` that ``df`` has rows for; others stay."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        with_month(df, ts_col).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def append(df: DataFrame, path: str, ts_col: str = "ts") -> None:
    with_month(df, ts_col).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(PARTITION_COLUMN)


class TableStore:
    """Job tables of one deployment: read from the store when present, else from a source folder.

    ``source`` is a folder of ``<name>.parquet`` inputs (read-only is fine);
    ``store`` is the writable folder where merged tables live, partitioned
    by month of their time column. Merges rewrite only touched months. A store
    can also be the folder of a Spark database with the job tables.
    """

    def __init__(self, spark: SparkSession, source: str, store: str):
        self.spark = spark
        self.source = source.rstrip("/")
        self.store = store.rstrip("/")

    def path(self, name: str) -> str:
        created = f"{self.store}/{name}"
        return created if _exists(self.spark, created) else f"{created}.parquet"

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def _stored(self, name: str) -> DataFrame:
        from gridcast.sources.catalog import table_schema

        path = self.path(name)
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        return self.spark.read.schema(table_schema(name)).parquet(path)  # it may have no rows yet

    def read(self, name: str) -> DataFrame:
        from gridcast.sources.tables import read_table

        if self.has(name):
            return self._stored(name).drop(PARTITION_COLUMN)
        return read_table(self.spark, self.source, name)

    def in_source(self, name: str) -> bool:
        from gridcast.sources.tables import table_exists

        return table_exists(self.spark, self.source, name)

    def staging(self, name: str) -> str:
        import uuid

        return f"{self.store}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def merge(self, name: str, new_rows: DataFrame, merge_fn, ts_col: str = "ts") -> DataFrame:
        """Merge ``new_rows`` into table ``name`` with ``merge_fn(existing, new) -> merged``.

        Only months that ``new_rows`` touch are read back and rewritten once
        the table is in the store; the first write materialises the whole table.
        """
        new_rows = stage(new_rows, self.staging(f"{name}-input"))
        if self.has(name):
            touched = self.touched_rows(name, new_rows, ts_col)
        elif self.in_source(name):
            touched = self.read(name)
        else:
            touched = new_rows.limit(0)
        merged = merge_fn(touched, new_rows)
        merged = stage(merged, self.staging(name))
        overwrite_partitions(self.spark, merged, self.path(name), ts_col)
        return merged

    def touched_rows(self, name: str, keys: DataFrame, ts_col: str = "ts") -> DataFrame | None:
        """Rows of table ``name`` in the months that ``keys`` (with a ``ts_col``) touch, or None if absent.

        The months are listed first, so the scan reads only their partitions.
        """
        if not self.has(name):
            return None
        months = [r[0] for r in with_month(keys, ts_col).select(PARTITION_COLUMN).distinct().collect()]
        existing = self._stored(name)
        return existing.where(F.col(PARTITION_COLUMN).isin(months)).drop(PARTITION_COLUMN)

    def replace_version(self, name: str, rows: DataFrame, model_version: str) -> None:
        """Put ``rows`` in place of a model version's rows in a table without months; other versions stay."""
        if self.has(name) or self.in_source(name):
            others = self.read(name).where(~F.col("model_version").eqNullSafe(model_version))
            rows = others.unionByName(rows.select(others.columns))
        stage(rows, self.staging(name)).write.mode("overwrite").parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, ts_col: str = "ts") -> None:
        if not self.has(name):
            base = self.read(name)
            overwrite_partitions(self.spark, stage(base, self.staging(f"{name}-base")), self.path(name), ts_col)
        append(rows, self.path(name), ts_col)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def input_mark(df: DataFrame) -> str:
    """A name for the rows of ``df``, whatever their order: their number and the sum of their hashes."""
    count, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"input-{count}-{total or 0}"


class EpochStore(TableStore):
    """A table store whose writes are applied exactly once per stream epoch.

    For epoch ``e`` the merged rows are staged at a path named by the table
    and ``e``; a commit marker is written after the partitions are replaced.
    A replayed epoch with a marker does nothing; one without a marker but
    with a complete staged copy re-applies that copy instead of merging again.
    Batch jobs use :func:`input_mark` of their input as the epoch: input that was
    applied before is then left out.
    """

    def _marker(self, name: str, epoch: int | str) -> str:
        return f"{self.store}/_commits/{name}-{epoch}"

    def _staged(self, name: str, epoch: int | str) -> str:
        return f"{self.store}/_staging/{name}-epoch-{epoch}"

    def committed(self, name: str, epoch: int | str) -> bool:
        return _exists(self.spark, self._marker(name, epoch))

    def apply(self, name: str, epoch: int | str, compute, ts_col: str = "ts", whole: bool = False) -> None:
        """Run ``compute() -> DataFrame`` once for ``epoch`` and write its rows.

        ``whole`` replaces the table; otherwise only the months present in the
        rows are replaced.
        """
        if self.committed(name, epoch):
            return
        staged = self._staged(name, epoch)
        if _exists(self.spark, staged + "/_SUCCESS"):
            rows = self.spark.read.parquet(staged)
        else:
            rows = stage(compute(), staged)
        if whole:
            rows.write.mode("overwrite").parquet(self.path(name))
        else:
            overwrite_partitions(self.spark, rows, self.path(name), ts_col)
        _touch(self.spark, self._marker(name, epoch))
