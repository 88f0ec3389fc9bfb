"""Structured Streaming jobs and the helpers that start, drain and restart them."""
