"""Structured Streaming forms of the import, the link extraction and the daily counts."""
