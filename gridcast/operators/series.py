"""Per-series statistics over readings: extent, summary, order, gaps, lateness, quality.

All functions take DataFrames and return DataFrames. Aggregates are grouped
by ``series_id`` (partial aggregation runs before the shuffle, so a hot
series is combined where it is read). Operators that need time order use
the chunked positions of :mod:`gridcast.operators.ordered`, so no task
holds a whole series; top-k per series uses a group limit that is also
applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.current import changed_at, is_present
from gridcast.operators import ordered
from gridcast.sources.store import broadcast_if_small

LOCAL_ZONE = "Europe/Istanbul"
HOUR_S = 3600


def series_window() -> Window:
    return Window.partitionBy("series_id").orderBy("ts")


def epoch_s(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_seconds(c)


def series_extent(readings: DataFrame) -> DataFrame:
    """Distinct hours, first and last hour, and raw delivery count per series."""
    return readings.groupBy("series_id").agg(
        F.count_distinct("ts").cast("bigint").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
    )


#: Each series' values are cut into about so many ranges with equally many readings.
VALUE_RANGES = 32
#: Largest table of cuts (one row per series, about 250 bytes each) that is broadcast.
MAX_BROADCAST_CUTS = 100_000


def describe_series(current: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of present values.

    Quartiles are order statistics at ``p * (n - 1)`` with linear
    interpolation. Equal values are counted together first. The ranks of the
    distinct values come from running counts within ranges cut at approximate
    quantiles, so a spike of equal or close values doesn't put a series into one
    task; which cuts are used has no effect on the result.
    """
    v = F.col("value")
    present = current.where(is_present(v)).select("series_id", "value")
    stats = present.groupBy("series_id").agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = present.groupBy("series_id").agg(F.percentile_approx(v, shares, 2000).alias("cuts"), F.count(v).alias("n"))
    distinct = present.groupBy("series_id", "value").agg(F.count(F.lit(1)).alias("times"))
    placed = distinct.join(broadcast_if_small(cuts, MAX_BROADCAST_CUTS), "series_id").select(
        "series_id", "value", "times", "n", F.size(F.filter("cuts", lambda c: c < v)).alias("range")
    )
    before = Window.partitionBy("series_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("series_id", "range").agg(F.sum("times").alias("held"))
    offsets = counts.select("series_id", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    up_to = F.sum("times").over(Window.partitionBy("series_id", "range").orderBy("value"))
    ranked = placed.withColumn("up_to", up_to).join(offsets, ["series_id", "range"]).withColumn("end", F.col("offset") + F.col("up_to"))

    def holds(rank: Column) -> Column:
        return (F.col("end") - F.col("times") <= rank) & (rank < F.col("end"))

    last = F.col("n").cast("double") - 1.0
    cols, need = [], F.lit(False)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        rank = last * p
        need = need | holds(F.floor(rank)) | holds(F.ceil(rank))
        lo, hi = F.max(F.when(holds(F.floor(rank)), v)), F.max(F.when(holds(F.ceil(rank)), v))
        cols.append((lo + F.max(rank - F.floor(rank)) * (hi - lo)).alias(name))
    quartiles = ranked.where(need).groupBy("series_id").agg(*cols)
    return stats.join(quartiles, "series_id").select(
        "series_id", "n", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def order_series(current: DataFrame) -> DataFrame:
    """Zero-based position of each current reading in its series' time order."""
    return ordered.with_positions(current).select("series_id", "ts", "value", "position")


def latest_readings(current: DataFrame, length: int = 24) -> DataFrame:
    """The newest ``length`` rows of each series (rows, not hours), numbered oldest first.

    The descending ``row_number <= length`` filter plans as a group limit
    that is applied before the shuffle as well, so only ``length`` rows per
    series and input partition move.
    """
    newest = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    kept = current.withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= length)
    return kept.select(
        "series_id",
        "ts",
        "value",
        (F.row_number().over(series_window()) - 1).cast("int").alias("rank_asc"),
    )


def newest_hours(deliveries: DataFrame, length: int = 24) -> DataFrame:
    """All deliveries for the newest ``length`` distinct hours of each series.

    Like :func:`latest_readings`, but before repeats and corrections are merged:
    only these deliveries move, not those of older hours.
    """
    rank = F.dense_rank().over(Window.partitionBy("series_id").orderBy(F.col("ts").desc()))
    return deliveries.where(F.col("ts").isNotNull()).withColumn("rank", rank).where(F.col("rank") <= length).drop("rank")


def head_tail(current: DataFrame, head: int = 5, tail: int = 24) -> DataFrame:
    """The first ``head`` and last ``tail`` rows per series, each marked; a row in both appears twice."""
    series = Window.partitionBy("series_id")

    def nearest(order: Column, count: int, part: str) -> DataFrame:
        # A filter on the rank alone lets Spark keep only ``count`` rows per series before the shuffle.
        ranked = current.withColumn("rank", F.row_number().over(series.orderBy(order)))
        return ranked.where(F.col("rank") <= count).select("series_id", "ts", "value", F.lit(part).alias("part"))

    return nearest(F.col("ts").asc(), head, "head").unionByName(nearest(F.col("ts").desc(), tail, "tail"))


def forecast_times(readings: DataFrame, horizon: int = 1) -> DataFrame:
    """Next target hour after each series' last reading, and the evaluation period ending there."""
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1))
    back = F.make_dt_interval(F.lit(0), F.lit(horizon))
    last = readings.groupBy("series_id").agg(F.max("ts").alias("last_ts"))
    target = F.col("last_ts") + one_hour
    return last.select(
        "series_id",
        "last_ts",
        target.alias("target_ts"),
        (target - back).alias("period_start"),
        target.alias("period_end"),
    )


def min_history_gate(readings: DataFrame, length: int = 24) -> DataFrame:
    """Series with at least ``length`` distinct hours are eligible to forecast."""
    return (
        readings.groupBy("series_id")
        .agg(F.count_distinct("ts").cast("bigint").alias("n_rows"))
        .withColumn("eligible", F.col("n_rows") >= length)
    )


def gap_report(readings: DataFrame, length: int = 24) -> DataFrame:
    """Missing hours per series: count, runs, longest run, and gap-free windows of ``length`` + 1 rows."""
    present = readings.select("series_id", "ts").distinct()
    chunks = ordered.with_chunks(ordered.with_positions(present), length)
    w = ordered.chunk_window()
    step = (epoch_s("ts") - epoch_s(F.lag("ts", 1).over(w))) / HOUR_S - 1
    span = (epoch_s("ts") - epoch_s(F.lag("ts", length).over(w))) == length * HOUR_S
    flagged = chunks.select(
        "series_id", "ts", "own", step.alias("missing_before"), span.alias("contiguous")
    ).where("own")
    return flagged.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_present"),
        ((epoch_s(F.max("ts")) - epoch_s(F.min("ts"))) / HOUR_S + 1).cast("bigint").alias("span_hours"),
        (
            (epoch_s(F.max("ts")) - epoch_s(F.min("ts"))) / HOUR_S + 1 - F.count(F.lit(1))
        ).cast("bigint").alias("n_missing"),
        F.count_if(F.col("missing_before") > 0).cast("bigint").alias("n_gaps"),
        F.coalesce(F.max("missing_before"), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
        F.count_if(F.col("contiguous")).cast("bigint").alias("n_contiguous_windows"),
    )


def late_arrivals(readings: DataFrame, late_after_minutes: int = 120) -> DataFrame:
    """Delivery lag (arrival minus hour start) per series; sets the scoring delay."""
    lag_us = F.unix_micros(F.col("created_at").cast("timestamp")) - F.unix_micros("ts")
    staged = readings.select("series_id", lag_us.alias("lag_us"))
    return staged.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("lag_us") > late_after_minutes * 60 * 1_000_000).cast("bigint").alias("n_late"),
        F.expr("max(lag_us) div 1000000").cast("bigint").alias("max_lag_s"),
        (F.avg("lag_us") / 1e6).alias("mean_lag_s"),
        F.count_if(F.col("lag_us") < HOUR_S * 1_000_000).cast("bigint").alias("n_before_close"),
    )


def reading_quality(readings: DataFrame) -> DataFrame:
    """Per-series counts of repeats, corrections, missing, non-positive and tiny values.

    Three aggregation levels: distinct whole rows (repeats collapse map-side),
    then keys, then series. The current value of a key is taken from its
    distinct rows, which gives the same winner as all rows.
    """
    rows = readings.groupBy("series_id", "ts", "value", "created_at", "updated_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    keys = rows.groupBy("series_id", "ts").agg(
        F.sum("copies").alias("n_del"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"),
        F.max(F.struct(changed_at().alias("c"), F.col("value").alias("v"))).getField("v").alias("value"),
    )
    v = F.col("value")
    return keys.groupBy("series_id").agg(
        F.sum("n_del").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        (F.sum("n_del") - F.sum("n_distinct_rows")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("n_values") >= 2).cast("bigint").alias("n_corrected_keys"),
        F.count_if(v.isNull()).cast("bigint").alias("n_null"),
        F.count_if(F.isnan(v)).cast("bigint").alias("n_nan"),
        F.count_if(v <= 0).cast("bigint").alias("n_nonpositive"),
        F.count_if((F.abs(v) > 0) & (F.abs(v) <= 1e-6)).cast("bigint").alias("n_tiny"),
    )


def missing_value_rows(current: DataFrame) -> DataFrame:
    """Current readings whose value is NULL or NaN: the rows set aside from modelling."""
    return current.where(~is_present("value"))


def restated_actuals(readings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Keys whose deliveries disagree, first and current value, and point scores they make stale."""
    order = F.struct(
        changed_at().alias("c"), F.col("created_at").alias("k"), F.col("value").alias("v")
    )
    keys = (
        readings.groupBy("series_id", "ts")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"),
            F.min(order).getField("v").alias("first_value"),
            F.max(order).getField("v").alias("current_value"),
        )
        .where(F.col("n_values") >= 2)
    )
    scored = (
        metrics.where(F.col("n_points") == 1)
        .groupBy("series_id", F.col("evaluation_ts").alias("ts"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_versions_scored"))
    )
    first, cur = F.col("first_value"), F.col("current_value")
    change = F.when(
        is_present(first) & is_present(cur) & (first != 0),
        100.0 * (cur - first) / F.abs(first),
    )
    return keys.join(scored, ["series_id", "ts"], "left").select(
        "series_id",
        "ts",
        "n_deliveries",
        "first_value",
        "current_value",
        change.alias("change_pct"),
        F.coalesce("n_versions_scored", F.lit(0)).cast("bigint").alias("n_versions_scored"),
    )


def approx_reporting_series(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct series with a usable reading per hour, by an HLL sketch per hour.

    The sketch keeps exact lists for small counts, so hours with few series
    are counted exactly; large counts carry a relative error near
    ``1.04 / sqrt(2**lg_config_k)``. Sketches merge map-side, so no
    ``(hour, series)`` pairs are shuffled.
    """
    reporting = F.when(is_present("value"), F.col("series_id"))
    return (
        readings.groupBy("ts")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.hll_sketch_agg(reporting, lg_config_k).alias("sketch"),
            F.max(is_present("value")).alias("any_reporting"),
        )
        .where(F.col("any_reporting"))
        .select("ts", "n_rows", F.hll_sketch_estimate("sketch").cast("bigint").alias("n_series_approx"))
    )


def daily_profile(current: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per series and local day: mean, peak and trough with hours, population deviation, trend."""
    local = F.from_utc_timestamp("ts", zone)
    v = F.col("value")
    staged = current.where(is_present(v)).select(
        "series_id",
        "ts",
        "value",
        F.to_date(local).alias("day"),
        F.hour(local).alias("hour"),
    )
    first = F.min(F.struct(F.col("ts").alias("t"), v.alias("v"))).getField("v")
    last = F.max(F.struct(F.col("ts").alias("t"), v.alias("v"))).getField("v")
    daily = staged.groupBy("series_id", "day").agg(
        F.count(v).cast("int").alias("n_hours"),
        F.avg(v).alias("mean"),
        F.max(v).alias("peak"),
        F.min(F.struct((-v).alias("nv"), F.col("ts").alias("t"), F.col("hour").alias("h"))).getField("h").cast("int").alias("peak_hour"),
        F.min(v).alias("trough"),
        F.min(F.struct(v.alias("v"), F.col("ts").alias("t"), F.col("hour").alias("h"))).getField("h").cast("int").alias("trough_hour"),
        F.stddev_pop(v).alias("std_pop"),
        first.alias("first_value"),
        last.alias("last_value"),
    )
    trend = F.when(
        F.col("first_value") != 0,
        100.0 * (F.col("last_value") - F.col("first_value")) / F.col("first_value"),
    )
    return daily.select(
        "series_id", "day", "n_hours", "mean", "peak", "peak_hour", "trough", "trough_hour", "std_pop",
        trend.alias("trend_pct"),
    )
