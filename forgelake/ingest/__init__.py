"""Ingest fetched or archived JSON into typed Parquet, tracking every rejected record."""
