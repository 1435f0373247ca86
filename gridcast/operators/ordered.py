"""Row order within very long series, without putting a series in one task.

A plain ``Window.partitionBy(series_id).orderBy(ts)`` sends a whole series
to one task. Here a series is cut twice:

1. **Positions.** Rows are grouped into fixed time buckets per series; a
   small table of bucket counts gives each bucket its offset (a running sum
   over one row per bucket), and a row's position is its bucket offset plus
   its rank inside the bucket. Only ``(series, bucket)`` is ever a partition.
2. **Chunks with a halo.** Positions are cut into chunks of ``chunk_rows``
   rows; the last ``halo`` rows of each chunk are also copied into the next
   chunk, so a window over ``(series, chunk)`` ordered by position sees every
   row's ``halo`` predecessors. The copies are dropped afterwards.

Every task therefore holds at most ``chunk_rows + halo`` rows of a series,
however long the series is, and the results equal those of the plain window.
Time-range windows (trailing hours) use the same idea with time buckets and
a halo of the window's length in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HOURS = 720
CHUNK_ROWS = 4096

PART = "part"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    key: str = "series_id",
    order: str = "ts",
    bucket_hours: int | None = None,
) -> DataFrame:
    """Add ``position``: the 0-based rank of ``order`` within ``key``.

    Rows are bucketed by time (``bucket_hours``). Ties in
    ``order`` get distinct, arbitrary positions.
    """
    bucket = F.floor(F.unix_seconds(order) / ((bucket_hours or BUCKET_HOURS) * 3600))
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = staged.join(offsets, [key, "_bucket"])
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    return ranked.withColumn(
        "position", (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint")
    ).drop("_bucket", "_offset")


def with_chunks(df: DataFrame, halo: int, key: str = "series_id", chunk_rows: int | None = None) -> DataFrame:
    """Rows tagged with ``part``; each part is one chunk plus copies of the ``halo`` rows before it.

    The result is hash-partitioned by ``(key, part)`` into the shuffle
    partition count, which is the distribution the chunk windows need; the
    explicit count keeps adaptive execution from merging CPU-heavy stages
    into a few tasks. Own rows have ``own`` true.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    if halo >= chunk_rows:
        raise ValueError("the halo must be shorter than a chunk")
    chunk = F.floor(F.col("position") / chunk_rows)
    copy = (F.col("position") % chunk_rows) >= chunk_rows - halo
    parts = F.when(copy, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    tagged = df.select("*", F.explode(parts).alias(PART)).withColumn("own", F.col(PART) == chunk)
    return tagged.repartition(_partitions(df), key, PART)


def chunk_window(key: str = "series_id") -> Window:
    return Window.partitionBy(key, PART).orderBy("position")


def prefix_counts(rows: DataFrame, flag: Column, name: str, key: str = "series_id") -> DataFrame:
    """Add ``name``: how many earlier rows of the key have ``flag`` true, and ``name + '_total'``.

    ``rows`` must carry ``position`` and ``part`` from :func:`with_chunks`
    (own rows only). Counts per chunk go through a small table of one row
    per chunk; the large side keeps its ``(key, part)`` partitioning.
    """
    marked = rows.withColumn("_flag", flag.cast("int"))
    per_chunk = marked.groupBy(key, PART).agg(F.sum("_flag").alias("_c"))
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        key,
        PART,
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(key)).alias(name + "_total"),
    )
    running = F.sum("_flag").over(chunk_window(key).rowsBetween(Window.unboundedPreceding, -1))
    return (
        marked.join(offsets, [key, PART])
        .withColumn(name, (F.col("_offset") + F.coalesce(running, F.lit(0))).cast("bigint"))
        .withColumn(name + "_total", F.col(name + "_total").cast("bigint"))
        .drop("_flag", "_offset")
    )


def with_time_halo(
    df: DataFrame, keys: list[str], reach_seconds: int, order: str = "ts", bucket_hours: int | None = None
) -> DataFrame:
    """Rows tagged with a time ``part``; rows within ``reach_seconds`` of the next bucket are copied there.

    A range window over ``keys + [part]`` ordered by time then sees, for
    every own row, all rows up to ``reach_seconds`` earlier.
    """
    width = (bucket_hours or BUCKET_HOURS) * 3600
    if reach_seconds >= width:
        raise ValueError("the reach must be shorter than a bucket")
    secs = F.unix_seconds(order)
    bucket = F.floor(secs / width)
    copy = secs >= (bucket + 1) * width - reach_seconds
    parts = F.when(copy, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))
    tagged = df.select("*", F.explode(parts).alias(PART)).withColumn("own", F.col(PART) == bucket)
    return tagged.repartition(_partitions(df), *keys, PART)
