"""Sources and sinks. Writes either append or target a new location; they never overwrite or delete data."""
