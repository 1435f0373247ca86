"""Forecast-versus-actual joins and the error aggregates built on them.

Three relative errors live here and are kept apart on purpose:

- ``ape``: ``|y - yhat| / |y|`` as a fraction, NULL unless ``|y| > 1e-6``
  (stored on point-metric rows);
- ``mape_pct``: ``100 * mean(|e| / |y|)`` over pairs with ``y != 0`` (period
  rows), with the excluded zero actuals counted in ``n_zero``;
- ``wape_pct``: ``100 * MAE / mean(y)``, the holdout figure.

Pairs come from an equi-join on ``(series_id, ts)`` of current forecasts and
current readings; both sides are already aggregated on keys that start with
``(series_id, ts)``, so the join shuffles each side once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.current import is_present
from gridcast.operators import ordered

APE_FLOOR = 1e-6
LOCAL_ZONE = "Europe/Istanbul"


def abs_error() -> Column:
    return F.abs(F.col("y") - F.col("yhat"))


def ape() -> Column:
    """Fractional relative error, NULL when the actual is within 1e-6 of zero."""
    return F.when(F.abs(F.col("y")) > APE_FLOOR, abs_error() / F.abs(F.col("y")))


def join_forecast_actual(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Every forecast row beside every reading row of its exact target instant."""
    r = readings.select("series_id", "ts", F.col("value").alias("y"), "updated_at")
    return forecasts.join(r, ["series_id", "ts"], "inner").select(
        "series_id", "ts", "model_version", "horizon", "yhat", "y", "generated_at", "updated_at"
    )


def filter_mature(pairs: DataFrame, as_of, delay_minutes: int = 30) -> DataFrame:
    """Pairs whose target is at or before ``as_of - delay``."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
    return pairs.where(F.col("ts") <= cutoff)


def pairs(current_forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Current forecasts beside current actuals, both present (neither NULL nor NaN)."""
    r = current.select("series_id", "ts", F.col("value").alias("y"))
    return (
        current_forecasts.join(r, ["series_id", "ts"], "inner")
        .where(is_present("y") & is_present("yhat"))
    )


def point_errors(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        "series_id", "ts", "model_version", "horizon", "y", "yhat", abs_error().alias("ae"), ape().alias("ape")
    )


def period_aggregates(pairs_df: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, RMSE, mean actual, ``mape_pct`` over non-zero actuals, zero count and pair count."""
    e = abs_error()
    y = F.col("y")
    return pairs_df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(y).alias("mean_actual"),
        (100.0 * F.avg(F.when(y != 0, e / F.abs(y)))).alias("mape_pct"),
        F.count_if(y == 0).cast("bigint").alias("n_zero"),
    )


def align_period(current_forecasts: DataFrame, current: DataFrame, start, end, model_version: str) -> DataFrame:
    """Forecasts of one version and actuals inside ``[start, end]``, matched on the exact hour."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    f = current_forecasts.where(
        (F.col("model_version") == F.lit(model_version)) & F.col("ts").between(lo, hi)
    )
    r = current.where(F.col("ts").between(lo, hi)).select("series_id", "ts", F.col("value").alias("y"))
    return f.join(r, ["series_id", "ts"], "inner").select("series_id", "ts", "horizon", "y", "yhat")


def r2_by_version(pairs_df: DataFrame) -> DataFrame:
    """``1 - mean(e^2) / var_pop(y)`` per series and version; NULL when the actual is constant."""
    e = abs_error()
    agg = pairs_df.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(e * e).alias("mse"),
        F.var_pop("y").alias("var_y"),
    )
    return agg.select(
        "series_id",
        "model_version",
        "n_points",
        F.when(F.col("var_y") != 0, 1.0 - F.col("mse") / F.col("var_y")).alias("r2"),
    )


def rolling_errors(errors: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing ``hours``-hour MAE and MAPE at every scored hour (a time range, so gaps shorten it)."""
    reach = (hours - 1) * 3600
    tagged = ordered.with_time_halo(errors, ["series_id", "model_version"], reach)
    w = (
        Window.partitionBy("series_id", "model_version", ordered.PART)
        .orderBy(F.unix_seconds("ts"))
        .rangeBetween(-reach, 0)
    )
    return tagged.select(
        "series_id",
        "model_version",
        "ts",
        "own",
        F.count(F.lit(1)).over(w).cast("int").alias("n_in_window"),
        F.avg("ae").over(w).alias("rolling_mae"),
        (100.0 * F.avg("ape").over(w)).alias("rolling_mape_pct"),
    ).where("own").drop("own")


def version_leaderboard(errors: DataFrame) -> DataFrame:
    """Versions of each series ranked by MAE on their own hours; ties broken by version text."""
    agg = errors.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg("ae").alias("mae"),
        F.sqrt(F.avg(F.col("ae") * F.col("ae"))).alias("rmse"),
        (100.0 * F.avg("ape")).alias("mape_pct"),
    )
    w = Window.partitionBy("series_id").orderBy("mae", "model_version")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def error_by_hour(errors: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Pooled error of each version by local hour of day."""
    hour = F.hour(F.from_utc_timestamp("ts", zone)).cast("int")
    agg = errors.groupBy("model_version", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg("ae").alias("mae"),
        F.sum("ae").alias("sum_ae"),
        F.sum(F.abs("y")).alias("sum_abs_y"),
    )
    return agg.select(
        "model_version",
        "hour",
        "n_points",
        "mae",
        F.when(F.col("sum_abs_y") != 0, 100.0 * F.col("sum_ae") / F.col("sum_abs_y")).alias("wape_pct"),
    )


def error_by_horizon(errors: DataFrame) -> DataFrame:
    """Pooled error of each version by lead time."""
    return errors.groupBy("model_version", "horizon").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg("ae").alias("mae"),
        F.sqrt(F.avg(F.col("ae") * F.col("ae"))).alias("rmse"),
        (100.0 * F.avg("ape")).alias("mape_pct"),
    )


def skill_vs_baseline(current_forecasts_h1: DataFrame, current: DataFrame) -> DataFrame:
    """Model MAE against last-value MAE on the same target hours: ``1 - mae_model / mae_last``."""
    from gridcast.operators.windows import with_windows

    prev = with_windows(current, 1).select(
        "series_id", "ts", F.col("value").alias("y"), F.element_at("features", 1).alias("prev")
    )
    joined = current_forecasts_h1.join(prev, ["series_id", "ts"], "inner").where(
        is_present("y") & is_present("yhat") & is_present("prev")
    )
    agg = joined.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(abs_error()).alias("mae_model"),
        F.avg(F.abs(F.col("y") - F.col("prev"))).alias("mae_last"),
    )
    return agg.withColumn(
        "skill", F.when(F.col("mae_last") != 0, 1.0 - F.col("mae_model") / F.col("mae_last"))
    )


def approx_ape_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ``ape`` per version (rank error ``n / accuracy``)."""
    q = F.percentile_approx("ape", [0.5, 0.9, 0.99], accuracy)
    return (
        errors.where(F.col("ape").isNotNull())
        .groupBy("model_version")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_points"), q.alias("q"))
        .select(
            "model_version",
            "n_points",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def point_accuracy(pairs_df: DataFrame) -> DataFrame:
    """Percentage error over the actual itself (sign kept) and ``100 - error``, unfloored."""
    pct = F.when(F.col("y") != 0, 100.0 * abs_error() / F.col("y"))
    return pairs_df.select(
        "series_id", "ts", "y", "yhat", pct.alias("pct_error"), (100.0 - pct).alias("accuracy_pct")
    )


def expected_band(pairs_df: DataFrame, rate: float = 0.0114) -> DataFrame:
    """A fixed-rate band around each forecast and whether the actual falls inside it."""
    lower = F.col("yhat") - F.col("yhat") * rate
    upper = F.col("yhat") + F.col("yhat") * rate
    return pairs_df.select(
        "series_id",
        "ts",
        "model_version",
        "y",
        "yhat",
        lower.alias("lower"),
        upper.alias("upper"),
        ((F.col("y") >= lower) & (F.col("y") <= upper)).alias("inside"),
    )


def holdout_aggregates(pairs_df: DataFrame) -> DataFrame:
    """MAE, MSE, RMSE, mean actual and MAE over mean actual (``wape_pct``) per series."""
    e = abs_error()
    agg = pairs_df.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(e).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg("y").alias("mean_actual"),
    )
    return agg.select(
        "series_id",
        "n_points",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mean_actual",
        F.when(F.col("mean_actual") != 0, 100.0 * F.col("mae") / F.col("mean_actual")).alias("wape_pct"),
    )


def last_value_metrics(lv_pairs: DataFrame) -> DataFrame:
    """Accuracy of the previous-value forecast per series."""
    e = abs_error()
    y = F.col("y")
    agg = lv_pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100.0 * F.avg(F.when(y != 0, e / F.abs(y)))).alias("mape_pct"),
        F.count_if(y == 0).cast("bigint").alias("n_zero"),
        F.avg(y).alias("mean_y"),
    )
    return agg.select(
        "series_id",
        "n_points",
        "mae",
        "rmse",
        "mape_pct",
        "n_zero",
        F.when(F.col("mean_y") != 0, 100.0 * F.col("mae") / F.col("mean_y")).alias("wape_pct"),
    )


def pending_backlog(metrics: DataFrame, current: DataFrame, as_of, delay_minutes: int = 30, stale_days: int = 7) -> DataFrame:
    """Pending metric rows per series and version: waiting, ready now, oldest, and stale."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    cutoff = as_of_ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
    stale = as_of_ts - F.make_dt_interval(F.lit(stale_days))
    pending = metrics.where(F.col("n_points").isNull()).select("series_id", "evaluation_ts", "model_version")
    actual = current.where(is_present("value")).select(
        "series_id", F.col("ts").alias("evaluation_ts"), F.lit(True).alias("has_actual")
    )
    joined = pending.join(actual, ["series_id", "evaluation_ts"], "left")
    return joined.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pending"),
        F.count_if(F.col("has_actual") & (F.col("evaluation_ts") <= cutoff)).cast("bigint").alias("n_ready"),
        F.min("evaluation_ts").alias("oldest_pending"),
        F.count_if(F.col("evaluation_ts") < stale).cast("bigint").alias("n_stale"),
    )


def forecast_coverage(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Horizon-1 targets per series and version split into: with actual, future, and in a gap."""
    targets = (
        forecasts.where(F.col("horizon") == 1).select("series_id", "model_version", "ts").distinct()
    )
    present = readings.select("series_id", "ts").distinct().withColumn("present", F.lit(True))
    last = readings.groupBy("series_id").agg(F.max("ts").alias("last_ts"))
    flagged = targets.join(present, ["series_id", "ts"], "left").join(last, "series_id", "left")
    has = F.coalesce(F.col("present"), F.lit(False))
    future = ~has & (F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")))
    return flagged.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_targets"),
        F.min("ts").alias("first_target"),
        F.max("ts").alias("last_target"),
        F.count_if(has).cast("bigint").alias("n_with_actual"),
        F.count_if(future).cast("bigint").alias("n_future"),
        F.count_if(~has & ~future).cast("bigint").alias("n_in_gap"),
    )


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """The most recently generated forecast per series and version (later target, then smaller horizon win ties)."""
    order = F.struct(
        F.col("generated_at").alias("g"),
        F.col("ts").alias("t"),
        (-F.col("horizon")).alias("nh"),
        F.col("yhat").alias("y"),
        F.col("horizon").alias("h"),
    )
    return (
        forecasts.groupBy("series_id", "model_version")
        .agg(F.max(order).alias("w"))
        .select(
            "series_id",
            "model_version",
            F.col("w.t").alias("ts"),
            F.col("w.h").alias("horizon"),
            F.col("w.y").alias("yhat"),
            F.col("w.g").alias("generated_at"),
        )
    )


def total_load(errors: DataFrame, current: DataFrame) -> DataFrame:
    """Sums over all series per hour and version; series with an actual but no forecast are only counted."""
    sums = errors.groupBy("ts", "model_version").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("y").alias("actual"),
        F.sum("yhat").alias("forecast"),
        F.sum("ae").alias("abs_error"),
    )
    present = current.where(is_present("value")).groupBy("ts").agg(F.count(F.lit(1)).alias("n_present"))
    # Every scored series has a present reading, so the difference is the number of series without a forecast.
    return sums.join(present, "ts").select(
        "ts", "model_version", "n_series", (F.col("n_present") - F.col("n_series")).alias("n_left_out"), "actual", "forecast", "abs_error"
    )


def forecast_ranges(current_forecasts: DataFrame, readings: DataFrame, errors: DataFrame, coverage: float) -> DataFrame:
    """Forecasts later than all readings of their series, with the range that ``coverage`` of past errors stayed within.

    Past errors are those of the same series, version and horizon; without any, the bounds are NULL.
    """
    newest = readings.groupBy(F.col("series_id").alias("read_id")).agg(F.max("ts").alias("newest"))
    waiting = current_forecasts.join(newest, F.col("series_id") == F.col("read_id"), "left").where(
        (F.col("newest").isNull() | (F.col("ts") > F.col("newest"))) & (F.col("yhat").isNull() | ~F.isnan("yhat"))
    )
    model = ["series_id", "model_version", "horizon"]
    group = Window.partitionBy(*model)
    # An exact decimal share: 0.9 of 10 errors is the ninth, not the tenth.
    rank = F.ceil(F.lit(str(coverage)).cast("decimal(10,9)") * F.col("n_errors").cast("decimal(18,0)"))
    widths = (
        errors.select(*model, "ae", F.row_number().over(group.orderBy("ae")).alias("place"), F.count(F.lit(1)).over(group).alias("n_errors"))
        .where(F.col("place") == F.greatest(rank, F.lit(1)))
        .select(*(F.col(c).alias(f"past_{c}") for c in model), "n_errors", F.col("ae").alias("width"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"past_{c}")) for c in model]
    return waiting.join(widths, same, "left").select(
        "series_id", "ts", "model_version", "horizon", "yhat",
        F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
        (F.col("yhat") - F.col("width")).alias("lower"),
        (F.col("yhat") + F.col("width")).alias("upper"),
    )


def error_incidents(errors: DataFrame, limit: float) -> DataFrame:
    """Unbroken runs of hours with a relative error above ``limit``, and how many versions missed during each."""
    scored = errors.select("series_id", "ts", "model_version", "ae", "ape", F.coalesce(F.col("ape") > limit, F.lit(False)).alias("bad"))
    in_time = Window.partitionBy("series_id", "model_version").orderBy("ts")
    # Hours of one run keep the same distance to their rank among the bad hours.
    run = F.unix_timestamp("ts") - 3600 * F.row_number().over(in_time)
    bad = scored.where("bad").select("series_id", "ts", "model_version", "ae", "ape", run.alias("run"))
    others = scored.select("series_id", "ts", F.col("model_version").alias("other"), F.col("bad").alias("other_bad"))
    own = F.col("other").eqNullSafe(F.col("model_version"))
    return (
        bad.join(others, ["series_id", "ts"])
        .groupBy("series_id", "model_version", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count_if(own).alias("n_hours"),
            F.max("ape").alias("max_ape"),
            F.sum(F.when(own, F.col("ae"))).alias("abs_error"),
            F.count_distinct("other").alias("n_versions"),
            F.count_distinct(F.when(F.col("other_bad"), F.col("other"))).alias("n_versions_bad"),
        )
        .drop("run")
    )
