"""Relational operators over the raw and curated wiki tables."""
