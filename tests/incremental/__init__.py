"""Tests for `forgelake.incremental`."""
