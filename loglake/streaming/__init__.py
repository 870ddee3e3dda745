"""Structured Streaming jobs that consume the connection topic."""
