"""Structured Streaming jobs over landed sales files."""
