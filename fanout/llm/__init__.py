"""Operators for preparing text corpora: archives, deduplication, filtering, formatting and packing."""
