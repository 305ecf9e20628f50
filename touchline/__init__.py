"""Touchline: a football tournament warehouse and its reports, built on Spark."""

__version__ = "0.1.0"
