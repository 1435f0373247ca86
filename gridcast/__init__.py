"""gridcast: forecasting and forecast evaluation of many hourly series on Spark.

The package turns raw deliveries of hourly readings (for example electricity
consumption per region) into current series, lag windows and scaled training
examples; applies and trains a two-layer recurrent forecaster; backfills and
stores forecasts; and scores every forecast against its actual as the data
arrives. Every operator is a function from DataFrames to DataFrames, so Spark
plans, partitions and shuffles the work.

Layout:

- ``functions``: column expressions and small helpers (current-row rules,
  error formulas, the recurrent cell in NumPy).
- ``sources``: table loading, file ingestion (JSON lines, market CSV), JDBC.
- ``operators``: relational building blocks (series statistics, windows,
  scalers, joins, merges, quality checks, the model registry).
- ``plans``: jobs that read tables from a folder and compose operators, one
  function per job taking ``(spark, folder)``.
- ``streaming``: Structured Streaming versions of ingestion, forecasting and
  scoring.
"""

__version__ = "0.1.0"
