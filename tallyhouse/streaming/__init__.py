"""Structured Streaming jobs over a stream of sale lines."""
