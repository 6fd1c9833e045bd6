"""Deduplication, list overlap and table version comparison."""
