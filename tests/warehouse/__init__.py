"""Tests for `forgelake.warehouse`."""
