"""Jobs that apply the operators to the contact tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
also take `output`, the directory for their tables and reports, and return the data read back from it.

The `.sql` file next to a job contains the equivalent DuckDB query. The tests compare the two results.
"""
