"""Structured Streaming jobs over arriving upload files."""
