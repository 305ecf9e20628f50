"""Measures and datasets for the seven report pages, all computed from a model."""
