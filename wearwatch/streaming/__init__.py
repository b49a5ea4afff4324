"""Structured Streaming jobs that process live sensor messages and incoming files."""
