"""Audited table cleaning, rebuilds and repairs."""
