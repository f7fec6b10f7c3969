"""Catalog table loading from ingested Parquet files, and table definitions for a SQL warehouse."""
