"""Structured Streaming jobs over the request tables."""
