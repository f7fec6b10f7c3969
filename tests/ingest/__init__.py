"""Tests for `forgelake.ingest`."""
