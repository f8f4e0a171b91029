"""Structured Streaming jobs that update tables incrementally, one micro-batch at a time."""
