"""Structured Streaming jobs: the current results table and request scoring."""
