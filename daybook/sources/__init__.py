"""Declared schemas and readers for landed records and stored tables."""
