"""Analytics beyond the standard reports: records, ratings, estimates and ML models."""
