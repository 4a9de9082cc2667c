"""Structured Streaming jobs that update tables as files arrive in the landing directory.

Restatements can arrive years late, so the streams use no watermarks and never drop late data. Every
micro-batch update is idempotent: results do not depend on batch boundaries, arrival order or restarts.
"""
