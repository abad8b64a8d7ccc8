"""Structured Streaming jobs over the action log read as a stream."""
