"""Structured Streaming jobs over the page change feed and the category lookup requests."""
