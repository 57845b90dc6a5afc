"""Structured Streaming jobs that consume the change feeds."""
