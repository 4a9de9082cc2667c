"""Vectorised text processing within a Spark task, using Arrow and NumPy."""
