"""Tests for `forgelake.streaming`."""
