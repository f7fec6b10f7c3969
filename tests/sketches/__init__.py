"""Tests for `forgelake.sketches`."""
