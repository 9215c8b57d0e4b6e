"""Structured Streaming queries that reuse the batch operators to update tables incrementally."""
