"""Declared schemas and readers for the raw and stored tables."""
