"""Data quality tests for the models and audits of the raw tables."""
