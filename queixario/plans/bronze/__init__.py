"""Bronze layer: raw rows as published, ingested from API responses, drop folder files and documents."""
