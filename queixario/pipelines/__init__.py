"""Resumable pipelines that build multiple tables in dependency order."""
