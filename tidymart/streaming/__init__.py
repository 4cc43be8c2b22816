"""Structured Streaming jobs over the landing feed and CSV extract folders."""
