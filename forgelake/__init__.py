"""Spark jobs that turn activity on a code-hosting service into tested analytics tables."""

__version__ = "0.1.0"
