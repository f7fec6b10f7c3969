"""Tests of `forgelake.network`."""
