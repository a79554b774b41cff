"""Structured Streaming versions of the canvas jobs."""
