"""Structured Streaming jobs that keep tables up to date while an edition is in progress."""
