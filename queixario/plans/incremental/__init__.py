"""Incremental updates that apply a new batch to existing tables without a full rebuild."""
