"""Apply the batch rules incrementally to incoming data with Structured Streaming."""
