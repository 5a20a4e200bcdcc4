"""Structured Streaming queries over the tick topic."""
