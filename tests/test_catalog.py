"""Creating, counting and dropping the job tables in the catalog."""

from __future__ import annotations

import tempfile

from gridcast.sources import catalog


def test_create_census_drop_are_idempotent(spark):
    location = tempfile.mkdtemp(prefix="gridcast-catalog-")
    assert catalog.create_tables(spark, "gridcast_test", location) == ["readings", "forecasts", "metrics", "models"]
    assert catalog.create_tables(spark, "gridcast_test", location) == []
    spark.sql(
        "INSERT INTO gridcast_test.forecasts (series_id, ts, yhat, model_version, confidence, month) "
        "VALUES ('a', TIMESTAMP '2024-01-01 00:00:00', 1.0, 'v1', NULL, '2024-01')"
    )
    row = spark.table("gridcast_test.forecasts").first()
    assert row["horizon"] == 1 and row["generated_at"] is not None
    counts = {r["table_name"]: r["n_rows"] for r in catalog.catalog_census(spark, "gridcast_test").collect()}
    assert counts == {"readings": 0, "forecasts": 1, "metrics": 0, "models": 0}
    spark.sql("DROP TABLE gridcast_test.models")
    partial = catalog.catalog_census(spark, "gridcast_test").collect()
    assert all(r["n_rows"] is None for r in partial)
    assert {r["table_name"]: r["exists"] for r in partial}["models"] is False
    assert catalog.drop_tables(spark, "gridcast_test") == ["readings", "forecasts", "metrics"]
    assert catalog.drop_tables(spark, "gridcast_test") == []
