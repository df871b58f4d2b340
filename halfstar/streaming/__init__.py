"""Structured Streaming jobs that update tables as ratings and requests arrive."""
