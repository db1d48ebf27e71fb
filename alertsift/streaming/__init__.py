"""Structured Streaming jobs. All sinks are idempotent, so replaying a batch has no effect."""
