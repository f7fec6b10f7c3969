"""Tests for `forgelake.plans`."""
