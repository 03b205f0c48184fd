"""Structured Streaming jobs over newly saved responses and entries."""
