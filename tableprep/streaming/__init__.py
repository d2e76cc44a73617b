"""Structured Streaming jobs over arriving staff lines."""
