"""Structured Streaming jobs over landing arrival records."""
