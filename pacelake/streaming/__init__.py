"""Structured Streaming jobs that update tables incrementally and handle arbitrarily late data."""
