"""Structured Streaming jobs over the pipeline tables."""
