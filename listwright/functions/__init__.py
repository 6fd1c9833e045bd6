"""Column expressions. Each data quality check is defined once here and shared by profiling, cleaning and streaming."""
