"""File ingestion, approximate aggregates, table census and the JDBC round trip.

File contents below are made up for the tests, including the broken lines.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from gridcast.functions.current import current_readings
from gridcast.operators import evaluation, quality, series

JSON_LINES = [
    '{"series_id": "north-1", "datetime": "2024-05-21T12:00:00Z", "consumption_mwh": 1026.99}',
    '{"series_id": "north-1", "datetime": "2024-05-21T16:00:00+03:00", "consumption_mwh": 970, "unit": "MWh"}',
    '{"series_id": "north-1", "datetime": "2024-05-21 14:00:00", "consumption_mwh": 1e3}',
    "",
    '{"series_id": "north-1", "datetime": "2024-05-21T15:00:00Z", "consumption_mwh": "12.345,67"}',
    '{"series_id": "north-1", "datetime": "2024-02-30T10:00:00Z", "consumption_mwh": 5.0}',
    '{"series_id": "north-1", "datetime": "2024-05-21T17:00:00Z", "consumption_mwh": null}',
    '{"series_id": "", "datetime": "2024-05-21T18:00:00Z", "consumption_mwh": 5.0}',
    '{"series_id": "north-1", "datetime": "2024-05-21T19:00:00Z", "consum',
    '{"series_id": "k\\u00f6y-2", "datetime": "2024-05-21T20:00:00Z", "consumption_mwh": 7.5}',
]

CSV_LINES = [
    "﻿Tarih;Saat;Tüketim Miktarı(MWh)",
    "28.08.2025;00:00;43.788,46\r",
    "28.08.2025;01:00;41234,5",
    " 28.08.2025 ; 02:00 ; 40.000,00 ",
    "28.08.2025;03:00;",
    "28.08.2025;04:00;-",
    "",
]


def write_files(root, name_lines):
    for name, lines in name_lines.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_approximate_aggregates_hold_their_bounds(spark):
    rows = [(f"s{i % 40}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 30), float(i % 13)) for i in range(2000)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, value double")
    exact = {r["ts"]: r["n"] for r in df.groupBy("ts").agg(F.count_distinct("series_id").alias("n")).collect()}
    for r in series.approx_reporting_series(df).collect():
        n = exact[r["ts"]]
        assert abs(r["n_series_approx"] - n) <= max(0.05 * n, 0) if n > 10 else r["n_series_approx"] == n
    errs = spark.createDataFrame([("v", float(i) / 1000.0) for i in range(1, 5001)], "model_version string, ape double")
    q = evaluation.approx_ape_quantiles(errs).first()
    vals = sorted(float(i) / 1000.0 for i in range(1, 5001))
    for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        rank = vals.index(q[col]) + 1
        assert abs(rank - math.ceil(p * 5000)) <= 0.01 * 5000


def test_table_census_counts_only_when_complete(spark):
    df = spark.range(3)
    full = quality.table_census(spark, {"a": df, "b": df}, ("a", "b")).collect()
    assert {r["table_name"]: r["n_rows"] for r in full} == {"a": 3, "b": 3}
    part = quality.table_census(spark, {"a": df}, ("a", "b")).collect()
    assert {r["table_name"]: (r["exists"], r["n_rows"]) for r in part} == {"a": (True, None), "b": (False, None)}


def test_reporting_series_on_odd_tables(spark, odd):
    from gridcast.functions.current import is_present
    from gridcast.plans import reports

    r = spark.read.parquet(f"{odd}/readings.parquet")
    exact = (
        r.groupBy("ts")
        .agg(
            F.count_distinct(F.when(is_present("value"), F.col("series_id"))).alias("n"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("n > 0")
    )
    joined = reports.approx_reporting_series(spark, odd).join(exact, "ts", "full_outer")
    bad = joined.where(
        "n IS NULL OR n_series_approx IS NULL OR n_rows != rows "
        "OR (n <= 10 AND n_series_approx != n) OR (n > 10 AND abs(n_series_approx - n) > 0.05 * n)"
    )
    assert bad.count() == 0
