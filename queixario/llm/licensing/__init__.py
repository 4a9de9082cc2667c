"""License detection for each file in a directory tree."""
