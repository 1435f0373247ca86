"""Lag windows and training examples over current readings.

A window is the ``length`` rows before a row, oldest first: rows, not hours,
so a gap in the series does not shorten it (``contiguous`` says whether the
rows are consecutive hours). One window operator computes every lag at
once, over chunks of a series with a halo of preceding rows, so a very long
series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.current import is_present
from gridcast.operators import ordered
from gridcast.operators.scaling import scale_range

SEQ_LEN = 24
TRAIN_RATIO = 0.7
VAL_RATIO = 0.15


def with_windows(current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Add ``position``, raw ``features`` (the previous ``length`` values), ``complete`` and ``contiguous``.

    Keeps every row; rows at ``position < length`` have an incomplete
    features array and ``complete`` false. NULL and NaN stay as elements.
    Series are cut into chunks with a halo of ``length`` rows (see
    :mod:`gridcast.operators.ordered`), so no task holds a whole series;
    ``part`` names the chunk of each row.
    """
    chunks = ordered.with_chunks(ordered.with_positions(current), length)
    w = ordered.chunk_window()
    lags = [F.lag("value", k).over(w) for k in range(length, 0, -1)]
    n_present = F.sum(is_present("value").cast("int")).over(w.rowsBetween(-length, -1))
    first_ts = F.lag("ts", length).over(w)
    return chunks.select(
        "series_id",
        "ts",
        "value",
        "position",
        ordered.PART,
        "own",
        F.array(*lags).alias("features"),
        F.coalesce(n_present == length, F.lit(False)).alias("complete"),
        F.coalesce(
            (F.unix_seconds("ts") - F.unix_seconds(first_ts)) == length * 3600, F.lit(False)
        ).alias("contiguous"),
    ).where("own").drop("own")


def lag_windows(current: DataFrame, scaler: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Scaled training examples: each row at position >= ``length`` with its previous ``length`` values."""
    d = scale_range()
    return (
        with_windows(current, length)
        .where(F.col("position") >= length)
        .join(scaler.select("series_id", "lo", "hi"), "series_id")
        .select(
            "series_id",
            "ts",
            F.transform("features", lambda x: (x - F.col("lo")) / d).alias("features"),
            ((F.col("value") - F.col("lo")) / d).alias("label"),
            "contiguous",
        )
    )


def window_quality_gate(current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Per series: windows possible, complete windows made, and windows skipped for NULL or NaN."""
    return (
        with_windows(current, length)
        .where(F.col("position") >= length)
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_windows"),
            F.count_if("complete").cast("bigint").alias("n_made"),
        )
        .select("series_id", "n_windows", "n_made", (F.col("n_windows") - F.col("n_made")).alias("n_skipped"))
    )


def split_label(j, n) -> F.Column:
    """Split name of example ``j`` of ``n``; cut points are floors of double products."""
    return (
        F.when(j < F.floor(n * F.lit(TRAIN_RATIO)), F.lit("train"))
        .when(j < F.floor(n * F.lit(TRAIN_RATIO + VAL_RATIO)), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def examples(current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Complete examples (window and label present), numbered per series, with their split.

    Returns ``series_id, ts, value, features, position`` (0-based example
    index), ``n_examples`` and ``split``.
    """
    kept = with_windows(current, length).where(
        (F.col("position") >= length) & F.col("complete") & is_present("value")
    )
    numbered = ordered.prefix_counts(kept, F.lit(True), "j").select(
        "series_id",
        "ts",
        "value",
        "features",
        ordered.PART,
        F.col("j").alias("position"),
        F.col("j_total").alias("n_examples"),
    )
    return numbered.withColumn("split", split_label(F.col("position"), F.col("n_examples")))


def chronological_split(current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Train, validation and test membership of every complete example, in time order."""
    return examples(current, length).select("series_id", "ts", "position", "split", "n_examples")


def last_value_pairs(current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """Pairs (y, previous value) for rows whose window and own value are complete."""
    return (
        with_windows(current, length)
        .where((F.col("position") >= length) & F.col("complete") & is_present("value"))
        .select("series_id", "ts", F.col("value").alias("y"), F.element_at("features", -1).alias("yhat"))
    )
