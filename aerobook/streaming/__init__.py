"""Structured Streaming versions of booking ingest and check-in."""
