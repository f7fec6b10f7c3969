"""Machine learning models for scoring, clustering, recommendation and forecasting."""
