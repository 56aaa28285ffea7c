"""Streaming queries that update tables incrementally as readings arrive."""
