"""Multi-step pipelines: model publishing and the end-to-end refresh."""
