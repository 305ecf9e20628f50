"""Exploratory queries for inspecting a new data delivery or a single pipeline step."""
