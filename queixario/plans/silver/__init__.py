"""The silver layer: typed rows, deduplicated by business key."""
