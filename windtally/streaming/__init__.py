"""Structured Streaming jobs: the statistics store and its variants."""
