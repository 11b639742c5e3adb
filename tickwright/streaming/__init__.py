"""Structured Streaming jobs taking source, sink and checkpoint locations."""
