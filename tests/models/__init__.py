"""Tests of `forgelake.models`."""
