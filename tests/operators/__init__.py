"""Tests of `forgelake.operators`."""
