"""Structured Streaming jobs over arriving sales-line files."""
