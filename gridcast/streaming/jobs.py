"""Structured Streaming jobs over arriving reading deliveries.

Every job reads delivery files as a stream (``readStream`` on Parquet, in
file order) and handles each micro-batch in ``foreachBatch``:

1. the batch is merged into the keyed current-readings table, exactly once
   per epoch (see :class:`gridcast.sources.store.EpochStore`);
2. only what the batch touches is recomputed: the forecasts of touched
   series, the scores of touched keys, or the rolling windows around touched
   hours.

No event-time watermark is used: a reading can arrive or be corrected
however late, and it replaces what it affects. The stream's checkpoint plus
the per-epoch commit markers make a restart resume where it stopped and a
replayed batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.current import current_forecasts, current_readings
from gridcast.operators import evaluation, merges, models
from gridcast.session import pin_utc
from gridcast.sources.store import EpochStore

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CURRENT = "readings_current"


def deliveries(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Reading deliveries as a stream, ``files_per_batch`` delivery files per micro-batch."""
    pin_utc(spark)
    return (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every delivery available now, then stop (the checkpoint remembers where)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_batch(store: EpochStore, batch: DataFrame, epoch: int) -> None:
    """Merge one micro-batch of deliveries into the current readings, once per epoch."""

    def compute():
        old = store.touched_rows(CURRENT, batch)
        rows = batch if old is None else old.unionByName(batch, allowMissingColumns=True)
        return merges.merge_readings(rows)

    store.apply(CURRENT, epoch, compute)


def current_of(store: EpochStore) -> DataFrame:
    return store.read(CURRENT).select("series_id", "ts", "value", "created_at", "updated_at")


def actuals_of(store: EpochStore) -> DataFrame:
    """Current readings as forecasting and scoring take them: ties on the change time go to the greater value."""
    return store.read(CURRENT).select("series_id", "ts", F.col("top_value").alias("value"), "created_at", "updated_at")


def ingest_handler(store: EpochStore):
    """``foreachBatch`` handler that keeps the current readings table."""

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(store, batch, epoch)

    return handle


def forecast_handler(store: EpochStore, scalers: DataFrame, params, model_version: str, length: int = 24):
    """Handler that keeps each series' newest ``length`` current readings and re-forecasts touched series.

    State lives in two keyed tables of the store, both written once per
    epoch: the current readings, and ``newest`` with at most ``length`` rows
    per series (the newest current readings). A late reading older than a
    series' newest ``length`` rows can never enter them again, so the small
    table is enough to build every forecast window. The full history of a
    series is read only when it has no stored scaler for the version (its
    fallback scaler spans all of its values). The forecast table holds one
    row per series; a touched series' row is replaced by its new forecast,
    or removed when its newest window is not complete.
    """
    from gridcast.operators import scaling, series
    from gridcast.plans.forecasting import newest_window_forecasts

    spark = store.spark
    stored = scaling.stored_scalers(scalers, model_version)

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(store, batch, epoch)
        touched = batch.select("series_id").distinct()

        def newest():
            rows = batch.select("series_id", "ts", "value", "created_at", "updated_at")
            if store.has("newest"):
                old = store.read("newest").join(touched, "series_id", "left_semi")
                rows = old.select(*rows.columns).unionByName(rows)
            fresh = current_readings(series.newest_hours(rows, length)).select(
                "series_id", "ts", "value", F.col("updated_at").alias("created_at"), "updated_at"
            )
            if store.has("newest"):
                fresh = store.read("newest").join(touched, "series_id", "left_anti").unionByName(fresh)
            return fresh

        store.apply("newest", epoch, newest, whole=True)

        def compute():
            window_rows = current_readings(store.read("newest").join(touched, "series_id", "left_semi"))
            unscaled = touched.join(stored.select("series_id"), "series_id", "left_anti")
            history = actuals_of(store).join(unscaled, "series_id", "left_semi")  # one row per hour already
            fitted = scaling.fit_scaler(history).select("series_id", "lo", "hi")
            sc = stored.join(touched, "series_id", "left_semi").unionByName(fitted)
            sc = sc.select("series_id", F.lit(model_version).alias("model_version"), "lo", "hi")
            fresh = newest_window_forecasts(spark, window_rows, None, params, length, scalers_resolved=sc)
            if store.has("forecasts_live"):
                kept = store.read("forecasts_live").join(touched, "series_id", "left_anti")
                fresh = kept.unionByName(fresh)
            return fresh

        store.apply("forecasts_live", epoch, compute, whole=True)

    return handle


def one_hour_forecasts(forecasts: DataFrame) -> DataFrame:
    """Current one-hour forecasts, kept by the executors and laid out by series and hour.

    Every micro-batch is joined to them by series and hour; kept like this, they are
    shuffled once for the whole run.
    """
    parts = int(forecasts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return current_forecasts(forecasts.where(F.col("horizon") == 1).repartition(parts, "series_id", "ts")).persist()


def score_handler(store: EpochStore, forecasts_h1: DataFrame):
    """Handler that keeps the current readings and rescores every touched key, all versions.

    Scores of a touched key are replaced as a whole, so a corrected actual
    replaces its score. Where an actual became missing, a row without points
    marks the score as removed, so that its month is rewritten even if no other
    score is left in it.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(store, batch, epoch)
        keys = batch.select("series_id", "ts").distinct()

        def compute():
            cur = current_readings(actuals_of(store).join(keys, ["series_id", "ts"], "left_semi"))
            f = forecasts_h1.join(keys, ["series_id", "ts"], "left_semi")
            fresh = evaluation.point_errors(evaluation.pairs(f, cur)).select(
                "series_id",
                F.col("ts").alias("evaluation_ts"),
                "model_version",
                F.col("ae").alias("mae"),
                F.col("ae").alias("rmse"),
                "ape",
                F.lit(1).cast("int").alias("n_points"),
            )
            old = store.touched_rows("point_scores", keys.withColumnRenamed("ts", "evaluation_ts"), "evaluation_ts")
            if old is None:
                return fresh
            touched = keys.withColumnRenamed("ts", "evaluation_ts")
            key = ["series_id", "evaluation_ts", "model_version"]
            gone = old.join(touched, key[:2], "left_semi").join(fresh, key, "left_anti")
            marks = gone.select(*key, *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "ape")], F.lit(0).cast("int").alias("n_points"))
            return old.join(touched, key[:2], "left_anti").unionByName(fresh).unionByName(marks)

        store.apply("point_scores", epoch, compute, "evaluation_ts")

    return handle


def rolling_handler(store: EpochStore, forecasts_h1: DataFrame, hours: int = 24):
    """Handler that recomputes trailing-window errors around every touched hour.

    A reading at hour t can change the windows ending at t .. t + hours - 1,
    which need pairs from t - hours + 1 on. Per touched series, the rows of
    that span are replaced.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(hours - 1))

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(store, batch, epoch)
        ranges = batch.groupBy("series_id").agg(F.min("ts").alias("lo"), (F.max("ts") + span).alias("hi"))

        def compute():
            cur = current_readings(actuals_of(store).join(ranges.select("series_id"), "series_id", "left_semi"))
            near = cur.join(ranges, "series_id").where(
                (F.col("ts") >= F.col("lo") - span) & (F.col("ts") <= F.col("hi"))
            ).select("series_id", "ts", "value")
            errors = evaluation.point_errors(evaluation.pairs(forecasts_h1, near))
            fresh = (
                evaluation.rolling_errors(errors, hours)
                .join(ranges, "series_id")
                .where(F.col("ts").between(F.col("lo"), F.col("hi")))
                .drop("lo", "hi")
            )
            months = ranges.select(
                F.explode(F.sequence(F.date_trunc("month", "lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("ts")
            ).unionByName(ranges.select(F.col("hi").alias("ts")))
            old = store.touched_rows("rolling_errors", months)
            if old is None:
                return fresh
            stale = old.join(ranges, "series_id", "left").where(
                F.col("lo").isNotNull() & F.col("ts").between(F.col("lo"), F.col("hi"))
            ).select("series_id", "model_version", "ts")
            key = ["series_id", "model_version", "ts"]
            kept = old.join(stale, key, "left_anti")
            marks = stale.join(fresh, key, "left_anti").withColumn("n_in_window", F.lit(0))  # removed errors, so that their months are rewritten
            return kept.unionByName(fresh).unionByName(marks, allowMissingColumns=True)

        store.apply("rolling_errors", epoch, compute)

    return handle


def stream_ingest_readings(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Merge arriving deliveries into the current readings table; returns the table."""
    st = EpochStore(spark, store, store)
    run_available(deliveries(spark, source, files_per_batch), ingest_handler(st), checkpoint)
    return current_of(st).select("series_id", "ts", "value", "updated_at")


def stream_forecast(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    weights: DataFrame,
    scalers: DataFrame,
    model_version: str = "v1",
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep each series' next-hour forecast current as deliveries arrive; returns the forecasts."""
    st = EpochStore(spark, store, store)
    params = models.load_params(weights, [model_version])
    run_available(deliveries(spark, source, files_per_batch), forecast_handler(st, scalers, params, model_version), checkpoint)
    return st.read("forecasts_live").select("series_id", "ts", "yhat", "model_version")


def stream_score(
    spark: SparkSession, source: str, store: str, checkpoint: str, forecasts: DataFrame, files_per_batch: int = 1
) -> DataFrame:
    """Score one-hour forecasts as actuals arrive (late and corrected ones too); returns the point scores."""
    st = EpochStore(spark, store, store)
    f = one_hour_forecasts(forecasts)
    try:
        run_available(deliveries(spark, source, files_per_batch), score_handler(st, f), checkpoint)
    finally:
        f.unpersist()
    return st.read("point_scores").where("n_points > 0").select(
        "series_id", "evaluation_ts", "model_version", "mae", "rmse", "ape", "n_points"
    )


def stream_rolling_errors(
    spark: SparkSession, source: str, store: str, checkpoint: str, forecasts: DataFrame, files_per_batch: int = 1
) -> DataFrame:
    """Keep trailing 24-hour MAE and MAPE per series and version current as actuals arrive."""
    st = EpochStore(spark, store, store)
    f = one_hour_forecasts(forecasts)
    try:
        run_available(deliveries(spark, source, files_per_batch), rolling_handler(st, f), checkpoint)
    finally:
        f.unpersist()
    return st.read("rolling_errors").where("n_in_window > 0").select(
        "series_id", "model_version", "ts", "n_in_window", "rolling_mae", "rolling_mape_pct"
    )
