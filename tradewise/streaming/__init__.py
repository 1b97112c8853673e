"""Structured Streaming jobs that keep dashboard tables current as rows arrive."""
