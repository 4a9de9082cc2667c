"""Document deduplication, passage deduplication and benchmark decontamination."""
