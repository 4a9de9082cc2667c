"""Layered analytics on a financial regulator's complaint statistics, built on Spark."""

__version__ = "0.1.0"
