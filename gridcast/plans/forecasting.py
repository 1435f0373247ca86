"""Forecasting jobs: apply stored recurrent networks to lag windows.

Rows are joined to their series' scaler for every version in use (a bounded
list from the weights table) and scored with the weights broadcast once. Jobs
over all history cut each series into chunks and build the windows in the
tasks; the others pass single windows in Arrow batches to a pandas UDF. Jobs that store forecasts merge them into the
forecasts table by key and score them into metrics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.current import CURRENT_READINGS_SQL, current_forecasts, current_readings
from gridcast.operators import evaluation, merges, models, ordered, scaling, series, windows
from gridcast.session import pin_utc
from gridcast.sources.store import stage
from gridcast.sources.tables import read_table, reader
from gridcast.plans.tables import AS_OF, open_store

SEQ_LEN = windows.SEQ_LEN
BATCH = 32


def _params(spark: SparkSession, folder: str, versions: list[str] | None = None, read: Callable[[str], DataFrame] | None = None):
    weights = (read or reader(spark, folder))("weights")
    return models.load_params(weights) if versions is None else models.stored_params(weights, versions)


def _scored(spark, cur, scalers, rows: DataFrame, params, unscale: bool = True) -> DataFrame:
    """Join window rows to per-version scalers and add ``yhat``."""
    sc = scaling.scalers_for_versions(cur, scalers, sorted(params))
    joined = scaling.join_scalers(rows, sc)
    return models.score_windows(spark, joined, params, unscale)


def history_forecasts(
    spark: SparkSession,
    cur: DataFrame,
    scalers: DataFrame,
    params,
    length: int = SEQ_LEN,
    only: DataFrame | None = None,
    but: DataFrame | None = None,
) -> DataFrame:
    """Forecast every current row that has a complete window: ``(series_id, ts, value, model_version, yhat)``.

    Targets can be narrowed to those in ``only``, or to those not in ``but``
    (distinct ``series_id, ts``); windows still reach over all rows.
    """
    rows, own = cur.select("series_id", "ts", "value"), F.col("own")
    listed = only if but is None else but
    if listed is not None:
        rows = rows.join(listed.select("series_id", "ts", F.lit(True).alias("listed")), ["series_id", "ts"], "left")
        own = own & (F.col("listed").isNotNull() if but is None else F.col("listed").isNull())
    chunks = ordered.with_chunks(ordered.with_positions(rows), length).withColumn("own", own)
    sc = scaling.scalers_for_versions(cur, scalers, sorted(params))
    return models.score_chunks(spark, scaling.join_scalers(chunks, sc), params, length)


def lstm_score(spark: SparkSession, folder: str, length: int = SEQ_LEN) -> DataFrame:
    """Every stored network applied to every complete window of every series (next-row forecast)."""
    pin_utc(spark)
    cur = current_readings(read_table(spark, folder, "readings"))
    params = _params(spark, folder)
    scored = history_forecasts(spark, cur, read_table(spark, folder, "scalers"), params, length)
    return scored.select("series_id", "ts", "model_version", "yhat")


def newest_window_forecasts(
    spark: SparkSession,
    cur: DataFrame,
    scalers: DataFrame | None,
    params,
    length: int = SEQ_LEN,
    scalers_resolved: DataFrame | None = None,
) -> DataFrame:
    """Forecast after the newest ``length`` current rows of each series: ``(series_id, ts, model_version, yhat)``.

    ``ts`` is the newest row's hour plus one. Series with fewer rows, or
    with NULL or NaN among those rows, get no forecast. Scalers come from
    ``scalers`` (saved, else fitted on ``cur``) unless ``scalers_resolved``
    already gives ``(series_id, model_version, lo, hi)``.
    """
    newest = series.latest_readings(cur, length)
    win = (
        newest.groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct("ts", "value"))).alias("rows"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n") == length)
        .select("series_id", "last_ts", F.transform("rows", lambda r: r["value"]).alias("features"))
        .where(F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    )
    if scalers_resolved is None:
        scored = _scored(spark, cur, scalers, win, params)
    else:
        scored = models.score_windows(spark, scaling.join_scalers(win, scalers_resolved), params)
    target = F.col("last_ts") + F.make_dt_interval(F.lit(0), F.lit(1))
    return scored.select("series_id", target.alias("ts"), "model_version", "yhat")


def next_forecasts(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    as_of: str = AS_OF,
    length: int = SEQ_LEN,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """One next-hour forecast per series from its newest ``length`` current readings at ``as_of``."""
    pin_utc(spark)
    read = read or reader(spark, folder)
    cur = current_readings(read("readings")).where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    params = _params(spark, folder, [model_version], read)
    fc = newest_window_forecasts(spark, cur, read("scalers"), params, length)
    return merges.forecast_rows(fc.select("series_id", "ts", "yhat"), model_version, as_of)


def forecast_next(
    spark: SparkSession, folder: str, model_version: str = "v1", as_of: str = AS_OF, store: str | None = None
) -> DataFrame:
    """Live hourly forecast: forecast the next hour, upsert it and add its pending metrics row."""
    ts = open_store(spark, folder, store, "forecast_next")
    rows = stage(next_forecasts(spark, folder, model_version, as_of, read=ts.read), ts.staging("next"))
    ts.merge("forecasts", rows, merges.replace_forecasts)
    pending = stage(merges.pending_rows(rows, ts.read("metrics"), as_of), ts.staging("pending"))
    ts.append("metrics", pending, "evaluation_ts")
    return rows


def backfill_rows(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    as_of: str = AS_OF,
    only_missing: bool = False,
    length: int = SEQ_LEN,
    read: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """One-step forecasts for every row with a complete previous window.

    With ``only_missing``, targets that already have a horizon-1 forecast of
    the version are skipped. ``read`` gives the tables, by default the folder's.
    """
    pin_utc(spark)
    read = read or reader(spark, folder)
    cur = current_readings(read("readings"))
    params = _params(spark, folder, [model_version], read)
    done = stored_targets(read("forecasts"), model_version) if only_missing else None
    scored = history_forecasts(spark, cur, read("scalers"), params, length, but=done)
    return merges.forecast_rows(scored.select("series_id", "ts", "yhat"), model_version, as_of)


def stored_targets(forecasts: DataFrame, model_version: str) -> DataFrame:
    return (
        forecasts.where((F.col("model_version") == F.lit(model_version)) & (F.col("horizon") == 1))
        .select("series_id", "ts")
        .distinct()
    )


def backfill_forecasts(
    spark: SparkSession,
    folder: str,
    model_version: str = "v1",
    as_of: str = AS_OF,
    only_missing: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Forecast every historical hour one step ahead, upsert the forecasts and score them at once.

    Also writes per-series counts of windows made and skipped. Scoring uses
    zero delay, so every target with an actual is scored now.
    """
    ts = open_store(spark, folder, store, "backfill_forecasts")
    rows = stage(
        backfill_rows(spark, folder, model_version, as_of, only_missing, read=ts.read),
        ts.staging("backfill"),
    )
    ts.merge("forecasts", rows, merges.replace_forecasts)
    cur = current_readings(ts.read("readings"))
    windows.window_quality_gate(cur).write.mode("overwrite").parquet(ts.path("backfill_counts"))
    scores = stage(
        merges.point_metric_rows(current_forecasts(ts.read("forecasts")), cur, as_of, model_version, 1, 0),
        ts.staging("scores"),
    )
    ts.merge("metrics", scores, lambda old, new: merges.merge_point_metrics(old, new, as_of), "evaluation_ts")
    return rows


def backfill_missing_targets(spark: SparkSession, folder: str, model_version: str = "v1", length: int = SEQ_LEN) -> DataFrame:
    """Backfill targets with a complete window but no stored horizon-1 forecast of the version."""
    pin_utc(spark)
    cur = current_readings(read_table(spark, folder, "readings"))
    cand = windows.with_windows(cur, length).where((F.col("position") >= length) & F.col("complete"))
    return cand.select("series_id", "ts").join(
        stored_targets(read_table(spark, folder, "forecasts"), model_version), ["series_id", "ts"], "left_anti"
    )


# Complete-window targets (24 present previous values) per series, as DuckDB SQL.
WINDOW_TARGETS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
w AS (
  SELECT series_id, ts, row_number() OVER win - 1 AS pos,
         sum(CASE WHEN value IS NOT NULL AND (isfinite(value) OR isinf(value)) THEN 1 ELSE 0 END)
           OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS np
  FROM cur WINDOW win AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, ts FROM w WHERE pos >= 24 AND np = 24
"""

BACKFILL_MISSING_TARGETS_SQL = f"""
SELECT t.series_id, t.ts FROM ({WINDOW_TARGETS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM forecasts f WHERE f.series_id = t.series_id AND f.ts = t.ts
                  AND f.model_version = 'v1' AND f.horizon = 1)
"""


def affected_windows(spark: SparkSession, folder: str, since: str = "2024-12-01 00:00:00", length: int = SEQ_LEN) -> DataFrame:
    """Targets whose window or actual holds a reading changed after ``since`` (a UTC wall-clock time).

    One window pass: each row counts the changed keys among itself and its
    ``length`` predecessors; rows with a nonzero count at position >= ``length``
    are the targets to re-forecast and re-score.
    """
    pin_utc(spark)
    return affected_targets(read_table(spark, folder, "readings"), since, length)


def affected_targets(readings: DataFrame, since: str, length: int = SEQ_LEN) -> DataFrame:
    """:func:`affected_windows` of given deliveries."""
    changed = F.coalesce("updated_at", "created_at") > F.lit(since).cast("timestamp_ntz")
    keys = readings.groupBy("series_id", "ts").agg(F.max(changed).alias("changed"))
    chunks = ordered.with_chunks(ordered.with_positions(keys), length)
    w = ordered.chunk_window()
    counted = chunks.select(
        "series_id",
        "ts",
        "position",
        "own",
        F.sum(F.coalesce(F.col("changed"), F.lit(False)).cast("int")).over(w.rowsBetween(-length, 0)).alias("n"),
    ).where("own")
    return counted.where((F.col("position") >= length) & (F.col("n") > 0)).select(
        "series_id", "ts", F.col("n").cast("int").alias("n_changed_inputs")
    )


AFFECTED_WINDOWS_SQL = """
WITH k AS (SELECT series_id, ts, bool_or(coalesce(updated_at, created_at) > TIMESTAMP '2024-12-01 00:00:00') AS ch
           FROM readings GROUP BY 1, 2),
w AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos,
             sum(CASE WHEN ch THEN 1 ELSE 0 END) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS n
      FROM k)
SELECT series_id, ts, n::INTEGER AS n_changed_inputs FROM w WHERE pos >= 24 AND n > 0
"""


def _examples_with_scaler(spark, folder, versions, split: str, read: Callable[[str], DataFrame] | None = None):
    read = read or reader(spark, folder)
    cur = current_readings(read("readings"))
    ex = windows.examples(cur).where(F.col("split") == split)
    params = _params(spark, folder, versions, read)
    sc = scaling.scalers_for_versions(cur, read("scalers"), sorted(params))
    return cur, scaling.join_scalers(ex, sc), params


def predict_holdout(spark: SparkSession, folder: str, model_version: str = "v1") -> DataFrame:
    """Forecasts of each series' chronological test split beside the actuals, in original units."""
    pin_utc(spark)
    _, rows, params = _examples_with_scaler(spark, folder, [model_version], "test")
    scored = models.score_windows(spark, rows, params)
    return scored.select("series_id", "ts", F.col("value").alias("y"), "yhat")


def holdout_metrics(spark: SparkSession, folder: str, model_version: str = "v1") -> DataFrame:
    """MAE, MSE, RMSE, mean actual and MAE over mean actual on each series' test split."""
    return evaluation.holdout_aggregates(predict_holdout(spark, folder, model_version))


def scaled_validation_errors(
    spark: SparkSession, folder: str, versions: list[str] | None = None, read: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """Squared scaled errors of validation examples per version, with the example's index in its split."""
    pin_utc(spark)
    _, rows, params = _examples_with_scaler(spark, folder, versions, "validation", read)
    scored = models.score_windows(spark, rows, params, unscale=False)
    d = scaling.scale_range()
    label = (F.col("value") - F.col("lo")) / d
    start = F.floor(F.col("n_examples") * F.lit(windows.TRAIN_RATIO))
    return scored.select(
        "series_id",
        "ts",
        "model_version",
        (F.col("position") - start).cast("bigint").alias("j"),
        ((F.col("yhat") - label) * (F.col("yhat") - label)).alias("se"),
    )


def validation_loss(spark: SparkSession, folder: str, batch: int = BATCH) -> DataFrame:
    """Per series and stored version: mean of per-batch scaled MSE over ordered batches of 32."""
    err = scaled_validation_errors(spark, folder)
    batches = err.groupBy("series_id", "model_version", F.floor(F.col("j") / batch).alias("b")).agg(
        F.avg("se").alias("batch_loss"), F.sum("se").alias("sse"), F.count(F.lit(1)).alias("n")
    )
    return batches.groupBy("series_id", "model_version").agg(
        F.sum("n").cast("bigint").alias("n_examples"),
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.avg("batch_loss").alias("val_loss"),
        (F.sum("sse") / F.sum("n")).alias("mse"),
    )


def pooled_validation_loss(err: DataFrame, batch: int = BATCH) -> DataFrame:
    """Loss per version over all series' validation examples in ``(series_id, ts)`` order, batches of 32.

    Global positions are per-series offsets (a running sum over one row per
    series) plus the index within the series, so no task sees all examples.
    """
    counts = err.groupBy("model_version", "series_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "model_version",
        "series_id",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy("model_version").orderBy("series_id").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    placed = err.join(offsets, ["model_version", "series_id"]).select(
        "model_version", F.floor((F.col("offset") + F.col("j")) / batch).alias("b"), "se"
    )
    return (
        placed.groupBy("model_version", "b")
        .agg(F.avg("se").alias("batch_loss"))
        .groupBy("model_version")
        .agg(F.avg("batch_loss").alias("loss"))
    )


def champion(losses: DataFrame, incumbent: str, candidate: str) -> DataFrame:
    """One row comparing two versions' losses; the candidate wins only with a strictly lower loss."""
    pivot = losses.agg(
        F.max(F.when(F.col("model_version") == incumbent, F.col("loss"))).alias("incumbent_loss"),
        F.max(F.when(F.col("model_version") == candidate, F.col("loss"))).alias("candidate_loss"),
    )
    inc, cand = F.col("incumbent_loss"), F.col("candidate_loss")
    winner = F.when(inc.isNull() | (cand < inc), F.lit(candidate)).otherwise(F.lit(incumbent))
    return pivot.select(
        F.lit(incumbent).alias("incumbent"),
        F.lit(candidate).alias("candidate"),
        "incumbent_loss",
        "candidate_loss",
        winner.alias("winner"),
        F.when(inc != 0, 100.0 * (inc - cand) / inc).alias("improvement_pct"),
    )


def select_champion(
    spark: SparkSession,
    folder: str,
    incumbent: str = "v1",
    candidate: str = "lstm-202303-c02",
    store: str | None = None,
) -> DataFrame:
    """Promote the candidate only if its pooled validation loss is strictly below the incumbent's.

    Readings, weights and scalers come from ``store`` where it has them, so a version trained into it can win.
    """
    ts = open_store(spark, folder, store, "select_champion")
    stored = set(models.load_params(ts.read("weights"), [incumbent, candidate]))
    if candidate not in stored:
        raise ValueError(f"candidate {candidate!r} has no stored weights")
    versions = [v for v in (incumbent, candidate) if v in stored]
    losses = pooled_validation_loss(scaled_validation_errors(spark, folder, versions, ts.read))
    result = stage(champion(losses, incumbent, candidate), ts.staging("champion"))
    chosen = result.first()["winner"]
    loser = incumbent if chosen == candidate else candidate
    updated = stage(models.set_active(ts.read("models"), chosen, loser), ts.staging("models"))
    updated.write.mode("overwrite").parquet(ts.path("models"))
    return result
