"""Structured Streaming jobs that process records as they land."""
