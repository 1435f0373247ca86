"""Structured Streaming jobs: ingest, forecast and score as readings arrive."""
