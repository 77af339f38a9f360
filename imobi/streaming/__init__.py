"""Structured Streaming jobs over the listing change feed and export files."""
