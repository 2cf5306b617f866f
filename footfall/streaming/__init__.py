"""Structured Streaming jobs on the message queue."""
