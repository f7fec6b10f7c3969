"""Tests for `forgelake.functions`."""
