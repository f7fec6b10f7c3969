"""Analytical reports on repository activity data."""
