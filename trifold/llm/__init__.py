"""Operators for preparing text corpora: sharding, extraction, filtering, deduplication, packing and search."""
