"""Filling the holes of hourly series with a model's forecasts, stored apart from the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.current import current_readings, is_present
from gridcast.operators import models, scaling
from gridcast.operators.windows import SEQ_LEN
from gridcast.plans.tables import open_store
from gridcast.sources.store import stage

FILLS = "gap_fills"


def missing_hours(current: DataFrame) -> DataFrame:
    """``(series_id, ts, gap_hour)`` of every hour without a value from a series' first reading to its last.

    ``gap_hour`` counts from 1 within a run of missing hours. Only missing hours are
    ordered per series, so a task holds as many rows as the series has holes.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    extent = current.groupBy("series_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    hours = extent.select("series_id", F.explode(F.sequence("first", "last", hour)).alias("ts"))
    missing = hours.join(current.where(is_present("value")).select("series_id", "ts"), ["series_id", "ts"], "left_anti")
    in_order = Window.partitionBy("series_id").orderBy("ts")
    opens = F.when(F.coalesce(F.lag("ts").over(in_order) + hour != F.col("ts"), F.lit(True)), F.col("ts"))
    opened = missing.withColumn("opens", opens).withColumn("opens", F.last("opens", ignorenulls=True).over(in_order))
    return opened.select("series_id", "ts", ((F.unix_seconds("ts") - F.unix_seconds("opens")) / 3600 + 1).cast("int").alias("gap_hour"))


def stretches(missing: DataFrame, current: DataFrame, length: int = SEQ_LEN) -> DataFrame:
    """``(series_id, first, values)``: the hours that fills depend on, cut where no fill depends on one before the cut.

    A stretch starts ``length`` hours before a missing hour and ends at the last missing
    hour that can be reached in steps of up to ``length`` hours. NaN stands for a missing value.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    reach = F.sequence(F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(length)), "ts", hour)
    needed = missing.select("series_id", F.explode(reach).alias("ts")).distinct()
    place = F.row_number().over(Window.partitionBy("series_id").orderBy("ts"))
    tagged = needed.withColumn("stretch", F.unix_seconds("ts") / 3600 - place)
    valued = tagged.join(current.where(is_present("value")).select("series_id", "ts", "value"), ["series_id", "ts"], "left")
    rows = F.array_sort(F.collect_list(F.struct("ts", F.coalesce("value", F.lit(float("nan"))).alias("value"))))
    return valued.groupBy("series_id", "stretch").agg(F.min("ts").alias("first"), F.transform(rows, lambda r: r["value"]).alias("values"))


def fill_gaps(spark: SparkSession, folder: str, model_version: str = "v1", store: str | None = None) -> DataFrame:
    """Forecast every missing hour from the 24 hours before it, read or filled, and store the fills beside the readings.

    Hours whose window is incomplete get a NULL fill and stay missing for the hours
    after them. Readings off the full hour take no part. The readings table is not changed.
    """
    ts = open_store(spark, folder, store, "fill_gaps")
    readings = current_readings(ts.read("readings"))
    current = stage(readings.where(F.date_trunc("hour", "ts") == F.col("ts")), ts.staging("current"))
    missing = stage(missing_hours(current), ts.staging("missing"))
    params = models.stored_params(ts.read("weights"), [model_version])
    scalers = scaling.scalers_for_versions(readings, ts.read("scalers"), [model_version])
    filled = models.fill_missing(spark, scaling.join_scalers(stretches(missing, current), scalers), params)
    hours = filled.select("series_id", "first", F.posexplode("filled").alias("place", "fill")).where(is_present("fill"))
    fills = hours.select("series_id", (F.col("first") + F.make_dt_interval(F.lit(0), F.col("place"))).alias("ts"), "fill")
    rows = missing.join(fills, ["series_id", "ts"], "left").select("series_id", "ts", "fill", "gap_hour")
    return stage(rows, ts.path(FILLS))
