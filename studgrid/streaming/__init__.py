"""Structured Streaming jobs over the report log and arriving inventory lines."""
