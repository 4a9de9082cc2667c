"""Document scoring: quality, toxicity and likelihood."""
