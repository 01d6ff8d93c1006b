"""Structured Streaming versions of the edge, count and report jobs."""
