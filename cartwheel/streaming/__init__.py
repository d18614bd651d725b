"""Structured Streaming jobs over the raw feed."""
