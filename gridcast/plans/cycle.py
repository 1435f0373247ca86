"""The hourly run: scalers, backfill, next-hour forecast, pending rows and scoring under one ``as_of``.

Every step reads the tables as the previous step left them in the store,
so a cycle is one consistent pass. Steps are keyed merges or checked
appends; rerunning a cycle with the same ``as_of`` leaves the tables as they
were. ``only_missing`` restricts the backfill to targets without a stored
forecast, so an interrupted cycle resumes instead of redoing history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.current import current_forecasts, current_readings
from gridcast.operators import merges, models, scaling
from gridcast.plans.forecasting import history_forecasts, newest_window_forecasts, stored_targets
from gridcast.plans.tables import AS_OF, open_store
from gridcast.sources.store import stage


def forecast_cycle(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    as_of: str = AS_OF,
    delay_minutes: int = 30,
    only_missing: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Run one hourly cycle and return the number of rows each step wrote."""
    ts = open_store(spark, folder, store, "forecast_cycle")
    cutoff = F.lit(as_of).cast("timestamp")
    cur = stage(current_readings(ts.read("readings")).where(F.col("ts") <= cutoff), ts.staging("current"))
    counts = []

    resolved = scaling.load_or_fit_scaler(cur, ts.read("scalers"), model_version)
    fitted = stage(scaling.new_scaler_rows(resolved, cur, as_of), ts.staging("fitted-scalers"))
    if not ts.has("scalers"):
        ts.read("scalers").write.mode("overwrite").parquet(ts.path("scalers"))
    fitted.write.mode("append").parquet(ts.path("scalers"))
    counts.append(("fit_scalers", fitted.count()))
    scalers = ts.read("scalers")
    params = models.stored_params(ts.read("weights"), [model_version])

    done = stored_targets(ts.read("forecasts"), model_version) if only_missing else None
    scored = history_forecasts(spark, cur, scalers, params, but=done)
    backfill = stage(merges.forecast_rows(scored.select("series_id", "ts", "yhat"), model_version, as_of), ts.staging("backfill"))
    ts.merge("forecasts", backfill, merges.replace_forecasts)
    counts.append(("backfill_forecasts", backfill.count()))

    def score(delay: int, step: str) -> None:
        rows = stage(
            merges.point_metric_rows(current_forecasts(ts.read("forecasts")), cur, as_of, model_version, 1, delay),
            ts.staging(step),
        )
        ts.merge("metrics", rows, lambda old, new: merges.merge_point_metrics(old, new, as_of), "evaluation_ts")
        counts.append((step, rows.count()))

    score(0, "score_backfill")

    nxt = newest_window_forecasts(spark, cur, scalers, params).where(F.col("model_version") == model_version)
    nxt = stage(merges.forecast_rows(nxt.select("series_id", "ts", "yhat"), model_version, as_of), ts.staging("next"))
    ts.merge("forecasts", nxt, merges.replace_forecasts)
    counts.append(("forecast_next", nxt.count()))

    pending = stage(merges.pending_rows(nxt, ts.read("metrics"), as_of), ts.staging("pending"))
    ts.append("metrics", pending, "evaluation_ts")
    counts.append(("insert_pending", pending.count()))

    score(delay_minutes, "score_ready")
    return spark.createDataFrame(counts, "step string, n_rows bigint")
