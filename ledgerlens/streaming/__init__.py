"""Structured Streaming jobs that keep sales results current as rows arrive."""
