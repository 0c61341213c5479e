"""Structured Streaming versions of the log-run jobs."""
