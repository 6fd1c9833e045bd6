"""Data profiling and data quality checks."""
