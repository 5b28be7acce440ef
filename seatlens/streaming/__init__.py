"""Structured Streaming jobs over the event logs."""
