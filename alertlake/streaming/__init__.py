"""Structured Streaming versions of ingest and curate."""
