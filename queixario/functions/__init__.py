"""Column expressions for the data formats and business rules of the published statistics."""
