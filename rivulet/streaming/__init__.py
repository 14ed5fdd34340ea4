"""Structured Streaming forms of the jobs, idempotent sinks and state."""
