"""Staging, dimension, fact and aggregate models, implemented as DataFrame transformations."""
