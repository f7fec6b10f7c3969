"""Synthetic input tables and result comparison helpers for the tests."""
