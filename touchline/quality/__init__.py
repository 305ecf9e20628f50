"""Data-quality checks. Each returns its findings, so that one failure never masks another."""
