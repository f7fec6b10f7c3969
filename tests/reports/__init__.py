"""Tests for `forgelake.reports`."""
