"""Structured Streaming versions of the consumption and validation jobs."""
