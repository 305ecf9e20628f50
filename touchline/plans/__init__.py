"""Batch jobs that land, build, verify, publish and maintain a warehouse."""
