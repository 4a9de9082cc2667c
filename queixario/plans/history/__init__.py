"""Institution history: restatements, rank changes and name changes."""
