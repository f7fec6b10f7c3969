"""Tests for `forgelake.learning`."""
