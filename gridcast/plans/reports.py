"""Report jobs over the readings table (the quality report also writes a quarantine table).

Each job takes ``(spark, folder)`` (the folder holding the tables as
Parquet) plus keyword parameters, and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.current import CURRENT_READINGS_SQL, current_readings
from gridcast.operators import scaling, series, windows
from gridcast.sources.tables import read_table


def readings_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def current_of(spark: SparkSession, folder: str) -> DataFrame:
    return current_readings(readings_of(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hours, first and last hour and delivery count of each series."""
    return series.series_extent(readings_of(spark, folder))


SERIES_EXTENT_SQL = """
SELECT series_id, count(DISTINCT ts)::BIGINT AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*)::BIGINT AS n_deliveries
FROM readings GROUP BY series_id
"""


def describe_series(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each series' current, present values."""
    return series.describe_series(current_of(spark, folder))


DESCRIBE_SERIES_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT series_id, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM cur WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY series_id
"""


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaler per series over its whole history."""
    return scaling.fit_scaler(current_of(spark, folder))


FIT_SCALER_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT series_id, min(value) AS lo, max(value) AS hi, count(*)::BIGINT AS n_values
FROM cur WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY series_id
"""


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and local (Europe/Istanbul) day: mean, peak, trough, deviation, trend."""
    return series.daily_profile(current_of(spark, folder))


DAILY_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
loc AS (
  SELECT series_id, ts, value, CAST(timezone('Europe/Istanbul', ts) AS DATE) AS day,
         hour(timezone('Europe/Istanbul', ts))::INTEGER AS hr
  FROM cur WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value))),
agg AS (
  SELECT series_id, day, count(*)::INTEGER AS n_hours, avg(value) AS mean, max(value) AS peak,
         arg_min(hr, (-value, ts)) AS peak_hour, min(value) AS trough, arg_min(hr, (value, ts)) AS trough_hour,
         stddev_pop(value) AS std_pop, arg_min(value, ts) AS first_v, arg_max(value, ts) AS last_v
  FROM loc GROUP BY series_id, day)
SELECT series_id, day, n_hours, mean, peak, peak_hour, trough, trough_hour, std_pop,
       CASE WHEN first_v <> 0 THEN 100.0 * (last_v - first_v) / first_v END AS trend_pct
FROM agg
"""


def order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based time position of each current reading."""
    return series.order_series(current_of(spark, folder))


ORDER_SERIES_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT series_id, ts, value, (row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1)::BIGINT AS position
FROM cur
"""


def latest_readings(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """The newest ``length`` current readings per series, oldest first."""
    return series.latest_readings(current_of(spark, folder), length)


LATEST_READINGS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
top AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM cur)
SELECT series_id, ts, value, (row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1)::INTEGER AS rank_asc
FROM top WHERE rn <= 24
"""


def head_tail(spark: SparkSession, folder: str, head: int = 5, tail: int = 24) -> DataFrame:
    """First ``head`` and last ``tail`` current readings of each series, marked."""
    return series.head_tail(current_of(spark, folder), head, tail)


HEAD_TAIL_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS a,
             row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS d FROM cur)
SELECT series_id, ts, value, 'head' AS part FROM r WHERE a <= 5
UNION ALL
SELECT series_id, ts, value, 'tail' AS part FROM r WHERE d <= 24
"""


def forecast_times(spark: SparkSession, folder: str, horizon: int = 1) -> DataFrame:
    """Next target hour of each series and the evaluation period ending at it."""
    return series.forecast_times(readings_of(spark, folder), horizon)


FORECAST_TIMES_SQL = """
SELECT series_id, max(ts) AS last_ts, max(ts) + INTERVAL 1 HOUR AS target_ts,
       max(ts) AS period_start, max(ts) + INTERVAL 1 HOUR AS period_end
FROM readings GROUP BY series_id
"""


def min_history_gate(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Which series hold at least ``length`` distinct hours."""
    return series.min_history_gate(readings_of(spark, folder), length)


MIN_HISTORY_GATE_SQL = """
SELECT series_id, count(DISTINCT ts)::BIGINT AS n_rows, count(DISTINCT ts) >= 24 AS eligible
FROM readings GROUP BY series_id
"""


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing hours, gap runs and gap-free windows per series."""
    return series.gap_report(readings_of(spark, folder))


GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT series_id, ts FROM readings),
s AS (
  SELECT series_id, ts,
         (epoch(ts) - epoch(lag(ts) OVER w)) / 3600 - 1 AS miss,
         epoch(ts) - epoch(lag(ts, 24) OVER w) = 24 * 3600 AS contig
  FROM p WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, count(*)::BIGINT AS n_present,
       ((epoch(max(ts)) - epoch(min(ts))) / 3600 + 1)::BIGINT AS span_hours,
       ((epoch(max(ts)) - epoch(min(ts))) / 3600 + 1 - count(*))::BIGINT AS n_missing,
       count(*) FILTER (WHERE miss > 0)::BIGINT AS n_gaps,
       coalesce(max(miss), 0)::BIGINT AS longest_gap_hours,
       count(*) FILTER (WHERE contig)::BIGINT AS n_contiguous_windows
FROM s GROUP BY series_id
"""


def late_arrivals(spark: SparkSession, folder: str, late_after_minutes: int = 120) -> DataFrame:
    """How late deliveries arrive after their hour starts, per series."""
    return series.late_arrivals(readings_of(spark, folder), late_after_minutes)


LATE_ARRIVALS_SQL = """
WITH l AS (SELECT series_id, (epoch_us(created_at) - epoch_us(ts::TIMESTAMP))::BIGINT AS lag_us FROM readings)
SELECT series_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE lag_us > 7200000000::BIGINT)::BIGINT AS n_late,
       trunc(max(lag_us) / 1000000)::BIGINT AS max_lag_s,
       avg(lag_us) / 1e6 AS mean_lag_s,
       count(*) FILTER (WHERE lag_us < 3600000000::BIGINT)::BIGINT AS n_before_close
FROM l GROUP BY series_id
"""


def reading_quality(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Data-quality counts of raw deliveries per series; current rows with NULL or NaN go to a quarantine table."""
    from gridcast.session import new_work_dir

    target = (store or new_work_dir(spark, "reading_quality")).rstrip("/")
    series.missing_value_rows(current_of(spark, folder)).write.mode("overwrite").parquet(
        f"{target}/readings_quarantine.parquet"
    )
    return series.reading_quality(readings_of(spark, folder))


READING_QUALITY_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
k AS (
  SELECT series_id, ts, count(*) AS n_del,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM readings GROUP BY series_id, ts),
d AS (SELECT series_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM readings) GROUP BY series_id),
c AS (
  SELECT series_id,
         count(*) FILTER (WHERE value IS NULL) AS n_null,
         count(*) FILTER (WHERE (NOT isfinite(value) AND NOT isinf(value))) AS n_nan,
         count(*) FILTER (WHERE value <= 0 AND (isfinite(value) OR isinf(value))) AS n_nonpositive,
         count(*) FILTER (WHERE abs(value) > 0 AND abs(value) <= 1e-6) AS n_tiny
  FROM cur GROUP BY series_id)
SELECT k.series_id, sum(n_del)::BIGINT AS n_deliveries, count(*)::BIGINT AS n_keys,
       (sum(n_del) - any_value(d.n_distinct))::BIGINT AS n_exact_repeats,
       count(*) FILTER (WHERE n_values >= 2)::BIGINT AS n_corrected_keys,
       any_value(c.n_null)::BIGINT AS n_null, any_value(c.n_nan)::BIGINT AS n_nan,
       any_value(c.n_nonpositive)::BIGINT AS n_nonpositive, any_value(c.n_tiny)::BIGINT AS n_tiny
FROM k JOIN d USING (series_id) JOIN c USING (series_id) GROUP BY k.series_id
"""


def restated_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected hours with first and current value and the point scores they make stale."""
    return series.restated_actuals(readings_of(spark, folder), read_table(spark, folder, "metrics"))


RESTATED_ACTUALS_SQL = """
WITH o AS (
  SELECT series_id, ts, value,
         row_number() OVER (PARTITION BY series_id, ts
           ORDER BY coalesce(updated_at, created_at) ASC NULLS FIRST, created_at ASC NULLS FIRST, value ASC NULLS FIRST) AS a,
         row_number() OVER (PARTITION BY series_id, ts
           ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, created_at DESC NULLS LAST, value DESC NULLS LAST) AS d
  FROM readings),
k AS (
  SELECT series_id, ts, count(*)::BIGINT AS n_deliveries,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
         any_value(value) FILTER (WHERE a = 1) AS first_value,
         any_value(value) FILTER (WHERE d = 1) AS current_value
  FROM o GROUP BY series_id, ts),
m AS (SELECT series_id, evaluation_ts AS ts, count(*) AS n FROM metrics WHERE n_points = 1 GROUP BY 1, 2)
SELECT k.series_id, k.ts, n_deliveries, first_value, current_value,
       CASE WHEN first_value IS NOT NULL AND (isfinite(first_value) OR isinf(first_value)) AND current_value IS NOT NULL
                 AND (isfinite(current_value) OR isinf(current_value)) AND first_value <> 0
            THEN 100.0 * (current_value - first_value) / abs(first_value) END AS change_pct,
       coalesce(m.n, 0)::BIGINT AS n_versions_scored
FROM k LEFT JOIN m ON k.series_id = m.series_id AND k.ts = m.ts
WHERE n_values >= 2
"""


def approx_reporting_series(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of series with a usable reading in each hour."""
    return series.approx_reporting_series(readings_of(spark, folder))


def lag_windows(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Scaled examples: every row after the first ``length`` with the previous ``length`` values."""
    cur = current_of(spark, folder)
    return windows.lag_windows(cur, scaling.fit_scaler(cur), length)


LAG_WINDOWS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
sc AS (SELECT series_id, min(value) AS lo, CASE WHEN max(value) = min(value) THEN 1.0 ELSE max(value) - min(value) END AS d
       FROM cur WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)) GROUP BY series_id),
w AS (
  SELECT series_id, ts, value, row_number() OVER win - 1 AS pos,
         list(value) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS feats,
         lag(ts, 24) OVER win AS first_ts
  FROM cur WINDOW win AS (PARTITION BY series_id ORDER BY ts))
SELECT w.series_id, ts, list_transform(feats, lambda x: (x - lo) / d) AS features, (value - lo) / d AS label,
       coalesce(epoch(ts) - epoch(first_ts) = 24 * 3600, false) AS contiguous
FROM w JOIN sc USING (series_id) WHERE pos >= 24
"""


def window_quality_gate(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Windows possible, made and skipped (NULL or NaN inside) per series."""
    return windows.window_quality_gate(current_of(spark, folder), length)


WINDOW_QUALITY_GATE_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
w AS (
  SELECT series_id, row_number() OVER win - 1 AS pos,
         sum(CASE WHEN value IS NOT NULL AND (isfinite(value) OR isinf(value)) THEN 1 ELSE 0 END)
           OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS np
  FROM cur WINDOW win AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, count(*)::BIGINT AS n_windows, count(*) FILTER (WHERE np = 24)::BIGINT AS n_made,
       count(*) FILTER (WHERE np < 24)::BIGINT AS n_skipped
FROM w WHERE pos >= 24 GROUP BY series_id
"""

# Complete examples (window of 24 and label present) numbered per series, with their split.
EXAMPLES_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
w AS (
  SELECT series_id, ts, value, row_number() OVER win - 1 AS pos,
         sum(CASE WHEN value IS NOT NULL AND (isfinite(value) OR isinf(value)) THEN 1 ELSE 0 END)
           OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS np
  FROM cur WINDOW win AS (PARTITION BY series_id ORDER BY ts)),
e AS (SELECT series_id, ts, value FROM w WHERE pos >= 24 AND np = 24 AND value IS NOT NULL AND (isfinite(value) OR isinf(value))),
n AS (SELECT series_id, ts, value, (row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1)::BIGINT AS position,
             (count(*) OVER (PARTITION BY series_id))::BIGINT AS n_examples FROM e)
SELECT series_id, ts, value, position, n_examples,
       CASE WHEN position < floor(n_examples * 0.7::DOUBLE) THEN 'train'
            WHEN position < floor(n_examples * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM n
"""


def chronological_split(spark: SparkSession, folder: str, length: int = 24) -> DataFrame:
    """Train, validation and test split of every complete example at 70% and 85%."""
    return windows.chronological_split(current_of(spark, folder), length)


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT series_id, ts, position, split, n_examples FROM ({EXAMPLES_SQL})
"""


def stale_series(
    spark: SparkSession, folder: str, as_of: str = "2025-01-01 00:00:00", stale_after_hours: int = 3
) -> DataFrame:
    """Series that stopped delivering usable readings: hours since the last present value at ``as_of``."""
    from pyspark.sql import functions as F

    from gridcast.functions.current import is_present

    cur = current_of(spark, folder).where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    last = cur.groupBy("series_id").agg(
        F.max("ts").alias("last_ts"),
        F.max(F.when(is_present("value"), F.col("ts"))).alias("last_present_ts"),
    )
    behind = (F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds("last_present_ts")) / 3600.0
    return last.select(
        "series_id",
        "last_ts",
        "last_present_ts",
        behind.alias("hours_behind"),
        F.coalesce(behind > stale_after_hours, F.lit(True)).alias("stale"),
    )


STALE_SERIES_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
l AS (SELECT series_id, max(ts) AS last_ts,
             max(ts) FILTER (WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value))) AS last_present_ts
      FROM cur WHERE ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY series_id)
SELECT series_id, last_ts, last_present_ts,
       (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(last_present_ts)) / 3600.0 AS hours_behind,
       coalesce((epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(last_present_ts)) / 3600.0 > 3, true) AS stale
FROM l
"""
