"""Structured Streaming versions of the sync jobs."""
