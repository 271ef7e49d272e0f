"""Incremental staging as ride files stream in (Structured Streaming)."""
