"""Table storage: the warehouse, its catalog entries, and scratch space on shared storage."""
