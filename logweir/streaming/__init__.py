"""Structured Streaming jobs and shared support for restarts, metrics and deduplication."""
