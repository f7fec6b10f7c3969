"""Tests for `forgelake.quality`."""
