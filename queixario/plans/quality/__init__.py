"""Data quality reports on the completeness and consistency of the loaded data."""
