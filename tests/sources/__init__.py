"""Tests for `forgelake.sources`."""
