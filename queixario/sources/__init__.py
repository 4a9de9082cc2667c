"""Readers for landed tables, web responses and drop folders, and parsers for their CSV, JSON and PDF content."""
