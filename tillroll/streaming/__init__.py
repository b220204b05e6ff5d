"""Structured Streaming jobs over the event log and order versions."""
