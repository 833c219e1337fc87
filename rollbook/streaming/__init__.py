"""Structured Streaming jobs over uploads, marks and change requests."""
