"""One forecast per hour from all model versions, each trusted as far as it was right in the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.current import CURRENT_FORECASTS_SQL, CURRENT_READINGS_SQL, current_forecasts, current_readings, is_present
from gridcast.operators import merges, ordered
from gridcast.operators.evaluation import abs_error
from gridcast.plans.tables import AS_OF, open_store
from gridcast.sources.store import stage

BLEND = "blend"
RECENT_HOURS = 168


def with_recent_error(sources: DataFrame, current: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Add ``error``, the version's mean absolute error on the series from ``hours`` hours to one hour before ``ts``."""
    actual = current.where(is_present("value")).select("series_id", "ts", F.col("value").alias("y"))
    scored = sources.join(actual, ["series_id", "ts"], "left").withColumn("ae", abs_error())
    tagged = ordered.with_time_halo(scored, ["series_id", "model_version"], hours * 3600)
    week = Window.partitionBy("series_id", "model_version", ordered.PART).orderBy(F.unix_micros("ts"))
    recent = F.avg("ae").over(week.rangeBetween(-hours * 3_600_000_000, -3_600_000_000))
    return tagged.withColumn("error", recent).where("own").select("series_id", "ts", "model_version", "yhat", "error")


def blended(sources: DataFrame) -> DataFrame:
    """The mean of all versions' forecasts of an hour, weighted by 1 / recent error.

    Versions without a recent error are left out, unless none has one; if some made
    no error at all, only they count. Weights are taken relative to the smallest
    error, so that tiny errors don't overflow.
    """
    least = F.min("error").over(Window.partitionBy("series_id", "ts"))
    counts = F.when(F.col("least").isNull(), True).when(F.col("least") == 0, F.col("error") == 0).otherwise(F.col("error").isNotNull())
    weight = F.when(F.coalesce("least", F.lit(0.0)) == 0, 1.0).otherwise(F.col("least") / F.col("error"))
    used = sources.withColumn("least", least).where(F.coalesce(counts, F.lit(False))).withColumn("weight", weight)
    mean = F.sum(F.col("weight") * F.col("yhat")) / F.sum("weight")
    return used.groupBy("series_id", "ts").agg(
        F.greatest(F.min("yhat"), F.least(F.max("yhat"), mean)).alias("yhat"), F.count(F.lit(1)).cast("int").alias("n_versions")
    )


def blend_forecasts(spark: SparkSession, folder: str, model_version: str = BLEND, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Blend the one-hour forecasts of all versions and upsert the result under the blend's own name.

    Every hour that some version forecast gets a row, whether or not its actual is
    known. The blend itself is never a source, so a second run changes nothing.
    """
    ts = open_store(spark, folder, store, "blend_forecasts")
    others = ts.read("forecasts").where((F.col("horizon") == 1) & (F.col("model_version") != model_version))
    sources = current_forecasts(others).where(is_present("yhat")).select("series_id", "ts", "model_version", "yhat")
    rows = stage(blended(with_recent_error(sources, current_readings(ts.read("readings")))), ts.staging("blend"))
    ts.merge("forecasts", merges.forecast_rows(rows, model_version, as_of), merges.replace_forecasts)
    return rows


BLEND_FORECASTS_SQL = f"""
WITH f AS (SELECT * FROM ({CURRENT_FORECASTS_SQL}) WHERE horizon = 1 AND model_version <> 'blend' AND (isfinite(yhat) OR isinf(yhat))),
r AS (SELECT * FROM ({CURRENT_READINGS_SQL}) WHERE isfinite(value) OR isinf(value)),
s AS (SELECT f.series_id, f.ts, f.yhat,
        avg(abs(r.value - f.yhat)) OVER (PARTITION BY f.series_id, f.model_version ORDER BY f.ts
          RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS e
      FROM f LEFT JOIN r ON f.series_id = r.series_id AND f.ts = r.ts),
g AS (SELECT series_id, ts, count(*) AS n, avg(yhat) AS plain, count(e) AS n_known, sum(yhat / e) FILTER (e > 0) / sum(1 / e) FILTER (e > 0) AS weighted,
        count(*) FILTER (e = 0) AS n_exact, avg(yhat) FILTER (e = 0) AS exact
      FROM s GROUP BY 1, 2)
SELECT series_id, ts, CASE WHEN n_exact > 0 THEN exact WHEN n_known > 0 THEN weighted ELSE plain END AS yhat,
       (CASE WHEN n_exact > 0 THEN n_exact WHEN n_known > 0 THEN n_known ELSE n END)::INTEGER AS n_versions
FROM g
"""
