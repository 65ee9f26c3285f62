"""Structured Streaming consumers with exactly-once semantics across restarts."""
