"""Structured Streaming jobs over the event log and the message corpus."""
