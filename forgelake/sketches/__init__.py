"""Approximate aggregations with bounded error, computed from mergeable sketches."""
