"""Operators: generic DataFrame transformations that work on any table."""
