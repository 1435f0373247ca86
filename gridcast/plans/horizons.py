"""Forecasts several hours ahead: one-hour forecasts fed back into the window, and day-ahead plans made that way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.current import current_readings, is_present
from gridcast.operators import merges, models, scaling, series, windows
from gridcast.plans.tables import AS_OF, open_store
from gridcast.session import pin_utc
from gridcast.sources.files import LOCAL_ZONE
from gridcast.sources.store import stage
from gridcast.sources.tables import reader

HORIZONS = (3, 6, 24)
DAY = 24


def _with_paths(spark: SparkSession, rows: DataFrame, current: DataFrame, read, model_version: str, steps: int) -> DataFrame:
    """Add ``path``, the forecasts of the next ``steps`` hours, to rows with a window in ``features``."""
    params = models.stored_params(read("weights"), [model_version])
    scalers = scaling.scalers_for_versions(current, read("scalers"), [model_version])
    return models.forecast_paths(spark, scaling.join_scalers(rows, scalers), params, steps)


def multi_horizon_forecast(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    horizons: tuple[int, ...] = HORIZONS,
    as_of: str = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Forecast each series several hours ahead from its newest readings and upsert the forecasts.

    The forecast of each hour enters the window for the next. Series with fewer
    than a full window of readings, or with a missing value among them, get none.
    """
    ts = open_store(spark, folder, store, "multi_horizon")
    current = current_readings(ts.read("readings")).where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    newest = series.latest_readings(current, windows.SEQ_LEN).groupBy("series_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "value"))), lambda r: r["value"]).alias("features"), F.max("ts").alias("last_ts")
    )
    full = newest.where((F.size("features") == windows.SEQ_LEN) & F.forall("features", is_present))
    paths = _with_paths(spark, full, current, ts.read, model_version, max(horizons))
    chosen = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col("path")[h - 1].alias("yhat")) for h in sorted(set(horizons))]))
    rows = paths.select("series_id", "last_ts", chosen.alias("at")).select(
        "series_id",
        (F.col("last_ts") + F.make_dt_interval(F.lit(0), F.col("at.horizon"))).alias("ts"),
        "at.yhat",
        F.lit(model_version).alias("model_version"),
        "at.horizon",
        F.lit(None).cast("decimal(3,2)").alias("confidence"),
        F.lit(as_of).cast("timestamp_ntz").alias("generated_at"),
    )
    rows = stage(rows, ts.staging("horizons"))
    ts.merge("forecasts", rows, merges.replace_forecasts)
    return rows


def day_ahead_backtest(spark: SparkSession, folder: str, model_version: str = "v1", zone: str = LOCAL_ZONE) -> DataFrame:
    """Plan every past local day from the whole day before it, and compare the plan with what was consumed.

    A day is planned when all 24 hours of the day before have a reading that is a
    number; its own readings serve for comparison only. ``naive_mae`` is the error of
    repeating the day before. Days without any actual give no row.
    """
    pin_utc(spark)
    read = reader(spark, folder)
    current = current_readings(read("readings"))
    local = F.from_utc_timestamp("ts", zone)
    hourly = current.where(is_present("value") & (F.date_trunc("hour", "ts") == F.col("ts")))
    days = hourly.groupBy("series_id", F.to_date(local).alias("day")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.hour(local).alias("hour"), "value"))).alias("actual")
    )
    days = stage(days, open_store(spark, folder, None, "day_ahead").staging("days"))
    hours = [F.col("actual")[F.lit(h)] for h in range(DAY)]
    before = days.where(F.size("actual") == DAY).select("series_id", F.date_add("day", 1).alias("day"), F.array(*hours).alias("features"))
    # Days are few bytes but much work: an explicit partition count keeps them spread over all cores.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    planned = before.join(days, ["series_id", "day"]).repartition(parts, "series_id", "day")
    paths = _with_paths(spark, planned, current, read, model_version, DAY)
    known = F.map_entries("actual")

    def mean_error(forecast: str) -> Column:
        errors = F.transform(known, lambda e: F.abs(e["value"] - F.col(forecast)[e["key"]]))
        return F.aggregate(errors, F.lit(0.0), lambda a, b: a + b) / F.size(errors)

    return paths.select(
        "series_id",
        "day",
        F.size("actual").alias("n_hours"),
        mean_error("path").alias("mae"),
        mean_error("features").alias("naive_mae"),
        F.aggregate("path", F.lit(0.0), lambda a, b: a + b).alias("plan_mwh"),
        F.array_max("path").alias("plan_peak"),
        F.array_max(F.map_values("actual")).alias("actual_peak"),
    )
