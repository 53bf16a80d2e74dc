"""Operators for preparing text corpora: sharding, deduplication, scoring, mixing and output."""
