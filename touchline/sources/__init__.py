"""Readers and writers for raw inputs, CSV files, stored tables and relational databases."""
