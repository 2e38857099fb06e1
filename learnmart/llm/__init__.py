"""Operators that prepare training text: filtering, deduplication, scoring and packing."""
