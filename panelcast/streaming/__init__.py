"""Structured Streaming jobs over landed sales export files."""
