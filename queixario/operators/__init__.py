"""Skew-tolerant DataFrame operators, for data where one key or group holds a large share of the rows."""
